"""Build cohort summaries and the combined feature matrix from per-sample stage files, without the raw reads."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraglens.features import FeatureMatrix
from fraglens.operators.insert_sizes import summarize_sizes
from fraglens.operators.motifs import TOP_MOTIFS, build_motif_matrix
from fraglens.operators.positions import detect_coverage_artifacts
from fraglens.operators.samples import audit_samples
from fraglens.plans import layout
from fraglens.plans.extraction import write_cohort_summary
from fraglens.plans.ingest import read_labels
from fraglens.sources import stage_files
from fraglens.sources.matrix import write_feature_matrix, read_matrix
from fraglens.sources.sinks import publish_table
from fraglens.workspace import materialize, run_concurrently, staging

# File kinds required to include a sample in the combined matrix, keyed by audit column.
REQUIRED_FILES = {
    "has_insert": stage_files.INSERT_SUMMARY.kind,
    "has_methylation": stage_files.METHYLATION_SUMMARY.kind,
    "has_motifs": stage_files.END_MOTIFS,
    "has_positions": stage_files.POSITION_SUMMARY.kind,
}

log = logging.getLogger(__name__)


def summarize_size_lists(
    spark: SparkSession, source: str, output: str, legacy_headers: bool = False
) -> DataFrame:
    """Publish the insert-size summary of per-sample length lists. Returns it with unreadable lines counted."""
    counts = stage_files.parse_size_lists(
        stage_files.read_lines(spark, source, stage_files.INSERT_SIZES)
    )
    summary = materialize(
        summarize_sizes(counts, totals=["n_skipped"]).filter(col("n_fragments") > 0)
    )
    write_cohort_summary(summary, stage_files.INSERT_SUMMARY, output, legacy_headers)
    return summary


def collect_summaries(
    spark: SparkSession, source: str, output: str, legacy_headers: bool = False
) -> DataFrame:
    """Merge the single-line stage files into three cohort summaries and return all values in long format.

    Invalid files are reported in a separate table.
    """
    summary_files = materialize(stage_files.read_summary_files(spark, source))
    invalid_files = summary_files.filter(col("problem").isNotNull()).drop("fields")
    tables = {
        summary: stage_files.to_wide_summary(summary_files, summary, "string")
        for summary in stage_files.SUMMARIES
    }
    run_concurrently(
        spark,
        partial(publish_table, invalid_files, f"{output}/{layout.INVALID_STAGE_FILES}"),
        *(
            partial(write_cohort_summary, table, summary, output, legacy_headers)
            for summary, table in tables.items()
        ),
    )
    return stage_files.to_long_summary(summary_files)


def build_motif_features(
    spark: SparkSession, source: str, output: str, top_n: int = TOP_MOTIFS
) -> FeatureMatrix:
    """Publish the frequencies of the most common start and end motifs, with one row per motif count file."""
    files = stage_files.read_files(spark, source, stage_files.END_MOTIFS)
    matrix = build_motif_matrix(
        materialize(stage_files.parse_motif_files(files)), files, top_n
    )
    return write_feature_matrix(matrix, f"{output}/{layout.MOTIF_FEATURES}")


def combine_features(
    spark: SparkSession,
    insert_sizes: str,
    methylation: str,
    motifs: str,
    positions: str,
    sheet: str,
    output: str,
) -> FeatureMatrix:
    """Join the three cohort summaries and the motif features into the labelled matrix, and publish it.

    Only samples present in all four feature families are kept. A sample sheet entry is not required.
    """
    feature_families = run_concurrently(
        spark,
        partial(read_matrix, spark, insert_sizes, " "),
        partial(read_matrix, spark, methylation, " "),
        partial(read_matrix, spark, motifs),
        partial(read_matrix, spark, positions, " "),
    )
    matrix = FeatureMatrix.side_by_side(*feature_families).labelled(
        read_labels(spark, sheet)
    )
    matrix = write_feature_matrix(matrix, f"{output}/{layout.FEATURE_MATRIX}")
    log.info(
        "Combined %d samples with %d features",
        matrix.rows.count(),
        len(matrix.features),
    )
    return matrix


def combine_published_features(
    spark: SparkSession, sheet: str, output: str
) -> FeatureMatrix:
    """Run `combine_features` on the summaries and motif features already published to `output`."""
    names = (
        layout.INSERT_SIZE_SUMMARY,
        layout.METHYLATION_SUMMARY,
        layout.MOTIF_FEATURES,
        layout.POSITION_SUMMARY,
    )
    return combine_features(
        spark, *(f"{output}/{name}" for name in names), sheet, output
    )


def assemble_matrix(
    spark: SparkSession,
    source: str,
    sheet: str,
    output: str,
    motif_count: int = TOP_MOTIFS,
    legacy_headers: bool = False,
) -> FeatureMatrix:
    """Build the labelled matrix from stage files, also publishing the intermediate summaries and motif features."""
    run_concurrently(
        spark,
        partial(collect_summaries, spark, source, output, legacy_headers),
        partial(build_motif_features, spark, source, output, motif_count),
    )
    return combine_published_features(spark, sheet, output)


def audit_sample_set(
    spark: SparkSession, source: str, sheet: str, output: str
) -> DataFrame:
    """Publish and return an audit table showing which samples a merge would drop or leave unlabelled, and why."""
    files = stage_files.read_files(spark, source, *REQUIRED_FILES.values())
    audit = audit_samples(files, read_labels(spark, sheet), REQUIRED_FILES)
    audit = publish_table(audit, f"{output}/{layout.SAMPLE_AUDIT}")
    for verdict, n_samples in sorted(audit.groupBy("verdict").count().collect()):
        log.info("Audit verdict %s: %d samples", verdict, n_samples)
    return audit


@staging()
def scan_coverage(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish each sample's deviation from the cohort coverage profile, to detect artifacts and enrichment bias."""
    counts = stage_files.parse_bin_files(
        stage_files.read_files(spark, source, stage_files.POSITION_BINS)
    )
    return publish_table(
        detect_coverage_artifacts(counts), f"{output}/{layout.COVERAGE_QUALITY}"
    )
