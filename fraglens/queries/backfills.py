"""Backfill the streaming jobs by replaying stored tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraglens.queries import _study_folder as folder
from fraglens.sources.tables import SCHEMAS, table_path
from fraglens.streaming import ingest, monitors
from fraglens.streaming.arrivals import replay_table
from fraglens.streaming.runner import create_stateful_session
from fraglens.workspace import new_folder, staging


def _replay_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    return replay_table(
        create_stateful_session(spark),
        table_path(tables, table_name),
        SCHEMAS[table_name],
    )


def _replay_alignments(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    full_schema = StructType.fromDDL(SCHEMAS["alignments"])
    read_schema = StructType(
        [full_schema[name] for name in ("sample_id", "flag", *columns)]
    )
    return replay_table(
        create_stateful_session(spark), table_path(tables, "alignments"), read_schema
    )


@staging()
def stream_sam_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest SAM lines in micro-batches and return the stored and rejected counts per file."""
    return ingest.ingest_lines(
        _replay_table(spark, tables, "sam_lines"), new_folder(spark, "sam-stream")
    )


@staging()
def stream_insert_size_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Update each sample's insert-size features after every micro-batch of reads."""
    return monitors.monitor_insert_sizes(
        _replay_alignments(spark, tables, "tlen"), new_folder(spark, "size-stream")
    )


@staging()
def stream_methylation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Update each sample's methylation features after every micro-batch of reads."""
    return monitors.monitor_methylation(
        _replay_alignments(spark, tables, "tags"),
        new_folder(spark, "methylation-stream"),
    )


@staging()
def stream_top_motifs(spark: SparkSession, tables: str) -> DataFrame:
    """Write the 20 most frequent motifs per side after every micro-batch of reads."""
    return monitors.monitor_top_motifs(
        _replay_alignments(spark, tables, "tlen", "seq"),
        new_folder(spark, "motif-stream"),
    )


@staging()
def stream_class_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Write updated case and control coverage tracks after every micro-batch of reads."""
    alignments_df = _replay_alignments(spark, tables, "tlen", "pos")
    return monitors.monitor_coverage(
        alignments_df,
        folder.labels(spark, tables),
        new_folder(spark, "coverage-stream"),
    )


@staging()
def stream_label_upserts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label table after applying all upserts and deletes, regardless of arrival order."""
    return monitors.monitor_labels(
        _replay_table(spark, tables, "sample_sheet"), new_folder(spark, "label-stream")
    )


@staging()
def stream_daily_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Compute record count, fragment count and mean length per sample and sequencing day, including late data."""
    alignments_df = _replay_alignments(spark, tables, "tlen", "sequenced_at")
    return monitors.monitor_daily_yield(
        alignments_df, new_folder(spark, "yield-stream")
    )
