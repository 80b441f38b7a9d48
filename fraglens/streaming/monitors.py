"""Streaming jobs that incrementally update feature and cohort tables from reads and sample sheet rows.

The jobs apply the batch operators to a stream, so their final results match the batch results. None uses a
watermark, so late records are never dropped. State stays small because it holds per-group counts, not records.
Each job processes the available input and returns its table; with `follow` it runs continuously.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, to_date, when

from fraglens.functions.reads import is_fragment, is_proper_pair
from fraglens.operators import insert_sizes, methylation, motifs, positions, samples
from fraglens.sources.versioned import UpsertTable
from fraglens.streaming.runner import (
    write_report_stream,
    upsert_aggregate_stream,
    run_stream,
)
from fraglens.workspace import materialize

HISTOGRAM_BUCKETS = 256


def monitor_insert_sizes(
    alignments: DataFrame, output: str, follow: bool = False
) -> DataFrame:
    """Maintain per-sample insert-size features and the length histogram used to compute exact quartiles.

    The histogram table is the only state. Each micro-batch adds its counts to the previous totals for its samples.
    """
    spark = alignments.sparkSession
    counts = insert_sizes.count_fragments_by_size(alignments)
    keys = ("sample_id", "insert_size")
    histograms = UpsertTable(
        spark, f"{output}/insert_size_counts", counts.schema, keys, HISTOGRAM_BUCKETS
    )
    summary_schema = insert_sizes.summarize_sizes(counts).schema
    summaries = UpsertTable(
        spark, f"{output}/insert_size_summary", summary_schema, ("sample_id",)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = materialize(insert_sizes.count_fragments_by_size(batch_df))
        prior_counts = histograms.read(
            matching=new_counts.select("sample_id").distinct(), before=batch_id
        )
        histograms.write(
            new_counts.unionByName(prior_counts)
            .groupBy(*keys)
            .agg(F.sum("n").alias("n")),
            batch_id,
        )
        summaries.write(
            insert_sizes.summarize_sizes(histograms.read_version(batch_id)), batch_id
        )

    fragments = alignments.filter(is_fragment()).select("sample_id", "flag", "tlen")
    run_stream(fragments, "append", upsert_batch, output, "insert_sizes", follow)
    return summaries.read()


def monitor_methylation(
    alignments: DataFrame, output: str, follow: bool = False
) -> DataFrame:
    """Maintain per-sample methylation features."""
    summary = methylation.summarize_methylation(alignments)
    return upsert_aggregate_stream(
        summary, ("sample_id",), output, "methylation_summary", follow
    )


def monitor_top_motifs(
    alignments: DataFrame, output: str, follow: bool = False
) -> DataFrame:
    """Maintain the cohort's most frequent motifs. All motifs are counted, so totals stay exact as ranks change."""
    return write_report_stream(
        motifs.count_cohort_motifs(alignments),
        motifs.top_motifs,
        output,
        "top_motifs",
        follow,
    )


def monitor_coverage(
    alignments: DataFrame, labels: DataFrame, output: str, follow: bool = False
) -> DataFrame:
    """Maintain the case and control coverage tracks. Each read uses its sample's class as of arrival time."""
    counts = positions.count_fragments_by_class_and_bin(
        alignments, materialize(samples.select_coverage_samples(labels))
    )
    return write_report_stream(
        counts, positions.class_track, output, "class_coverage", follow
    )


def monitor_daily_yield(
    alignments: DataFrame, output: str, follow: bool = False
) -> DataFrame:
    """Maintain record counts, usable fragment counts and mean insert size per sample and sequencing day."""
    daily_yield = alignments.groupBy(
        to_date("sequenced_at").alias("sequenced_on"), "sample_id"
    ).agg(
        count("*").alias("n_records"),
        count_if(is_proper_pair()).alias("n_proper"),
        count_if(is_fragment()).alias("n_fragments"),
        avg(when(is_fragment(), col("tlen"))).alias("insert_mean"),
    )
    return upsert_aggregate_stream(
        daily_yield, ("sequenced_on", "sample_id"), output, "daily_yield", follow
    )


def monitor_labels(sheet: DataFrame, output: str, follow: bool = False) -> DataFrame:
    """Maintain the label table. A late-arriving row never overwrites one that follows it in the sample sheet."""
    entries = samples.get_latest_entries(sheet).select(
        "sample_id", "row_id", "disease_status", "label", "n_rows"
    )
    return upsert_aggregate_stream(
        entries, ("sample_id",), output, "current_labels", follow
    )
