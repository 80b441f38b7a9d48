"""Analyses of stage files from previous extraction runs, for samples whose reads are no longer available."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.features import LONG_FORMAT_COLUMNS
from fraglens.operators import motifs, reconciliation
from fraglens.plans import assembly, charts
from fraglens.sources import stage_files
from fraglens.sources.tables import table_path
from fraglens.workspace import new_folder


def _files(tables: str) -> str:
    return table_path(tables, "stage_files")


def _sample_sheet_path(tables: str) -> str:
    return table_path(tables, "sample_sheet")


def insert_stats_from_size_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compute insert-size features for each size file and count the lines that are not valid lengths."""
    return assembly.summarize_size_lists(
        spark, _files(tables), new_folder(spark, "insert-summary")
    )


def collect_stage_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Return all values from the valid single-row insert-size, methylation and position summary files."""
    return assembly.collect_summaries(
        spark, _files(tables), new_folder(spark, "summaries")
    )


def motif_file_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all motif files into counts by sample, side and motif."""
    return stage_files.parse_motif_files(
        stage_files.read_files(spark, _files(tables), stage_files.END_MOTIFS)
    )


def motif_features_from_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the frequencies of the top 20 start motifs and top 20 end motifs for each archived sample."""
    return motifs.unpivot_motif_matrix(
        assembly.build_motif_features(
            spark, _files(tables), new_folder(spark, "motifs")
        )
    )


def combine_stage_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the labelled feature matrix in long format for archived samples that have all four feature families."""
    matrix = assembly.assemble_matrix(
        spark, _files(tables), _sample_sheet_path(tables), new_folder(spark, "matrix")
    )
    return matrix.to_cells().select(*LONG_FORMAT_COLUMNS)


def class_coverage_track(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the proportions of case and control fragments per chromosome window, including empty windows."""
    return charts.publish_coverage_track(
        spark, _files(tables), _sample_sheet_path(tables), new_folder(spark, "coverage")
    )


def region_proportion_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Run a case/control t-test on the proportion of fragments in each third of the chromosome."""
    return charts.publish_region_comparison(
        spark, _files(tables), _sample_sheet_path(tables), new_folder(spark, "regions")
    )


def sample_set_audit(spark: SparkSession, tables: str) -> DataFrame:
    """List each ID in the stage files or sample sheet, with any reason for exclusion from the labelled matrix."""
    return assembly.audit_sample_set(
        spark, _files(tables), _sample_sheet_path(tables), new_folder(spark, "audit")
    )


def stage_file_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile fragment totals across each sample's files. A mismatch indicates a stale or truncated file."""
    summary_df = stage_files.to_long_summary(
        stage_files.read_summary_files(spark, _files(tables))
    )
    bins_df = stage_files.parse_bin_files(
        stage_files.read_files(spark, _files(tables), stage_files.POSITION_BINS)
    )
    return reconciliation.reconcile_totals(
        summary_df, motif_file_counts(spark, tables), bins_df
    )


def coverage_artifact_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each archived sample's deviation from the cohort coverage profile and find the window where it peaks."""
    return assembly.scan_coverage(
        spark, _files(tables), new_folder(spark, "coverage-quality")
    )
