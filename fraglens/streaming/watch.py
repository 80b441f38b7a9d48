"""Path-based entry points for the streaming jobs. Each watches a folder for new Parquet files.

A job processes all new files and returns its table; with `follow` it runs continuously.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from fraglens.plans.ingest import read_labels
from fraglens.sources.tables import SCHEMAS
from fraglens.streaming import monitors
from fraglens.streaming.arrivals import read_parquet_stream
from fraglens.streaming.ingest import ingest_lines
from fraglens.streaming.runner import create_stateful_session

READ_MONITORS = {
    "insert-sizes": monitors.monitor_insert_sizes,
    "methylation": monitors.monitor_methylation,
    "top-motifs": monitors.monitor_top_motifs,
    "daily-yield": monitors.monitor_daily_yield,
}


def watch_lines(
    spark: SparkSession, folder: str, output: str, follow: bool = False
) -> DataFrame:
    """Append incoming SAM lines to the alignment and quarantine tables."""
    return ingest_lines(
        read_parquet_stream(spark, folder, SCHEMAS["sam_lines"]), output, follow
    )


def watch_reads(
    spark: SparkSession,
    folder: str,
    output: str,
    table: Literal[
        "insert-sizes", "methylation", "top-motifs", "daily-yield"
    ] = "daily-yield",
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the selected feature or yield table from incoming alignment records."""
    return READ_MONITORS[table](
        read_parquet_stream(
            create_stateful_session(spark), folder, SCHEMAS["alignments"]
        ),
        output,
        follow,
    )


def watch_coverage(
    spark: SparkSession, folder: str, sheet: str, output: str, follow: bool = False
) -> DataFrame:
    """Incrementally update the case and control coverage tracks from incoming alignment records."""
    alignments = read_parquet_stream(
        create_stateful_session(spark), folder, SCHEMAS["alignments"]
    )
    return monitors.monitor_coverage(
        alignments, read_labels(spark, sheet), output, follow
    )


def watch_sheet(
    spark: SparkSession, folder: str, output: str, follow: bool = False
) -> DataFrame:
    """Incrementally update the label table from incoming sample sheet rows."""
    return monitors.monitor_labels(
        read_parquet_stream(
            create_stateful_session(spark), folder, SCHEMAS["sample_sheet"]
        ),
        output,
        follow,
    )
