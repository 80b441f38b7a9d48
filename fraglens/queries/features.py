"""Analyses of the feature matrix and the feature sets selected from it."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.features import LONG_FORMAT_COLUMNS
from fraglens.operators import combinations, matrix
from fraglens.plans import consumers, extraction, genome_wide, ingest, layout
from fraglens.queries import _study_folder as folder
from fraglens.sources import feature_sets
from fraglens.sources.tables import read_table, table_path
from fraglens.workspace import new_folder


def feature_matrix_from_reads(spark: SparkSession, tables: str) -> DataFrame:
    """Build the labelled feature matrix directly from alignment records and return it in long format."""
    return _build_matrix_cells(
        spark, table_path(tables, "alignments"), tables, new_folder(spark, "matrix")
    )


def feature_matrix_from_bam(spark: SparkSession, tables: str) -> DataFrame:
    """Build the labelled feature matrix from BAM files and return it in long format."""
    output = new_folder(spark, "bam-matrix")
    ingest.ingest_bam(spark, table_path(tables, "bam_files"), output)
    return _build_matrix_cells(spark, f"{output}/{layout.ALIGNMENTS}", tables, output)


def _build_matrix_cells(
    spark: SparkSession, alignments: str, tables: str, output: str
) -> DataFrame:
    feature_matrix = extraction.build_feature_matrix(
        spark, alignments, table_path(tables, "sample_sheet"), output
    )
    return feature_matrix.to_cells().select(*LONG_FORMAT_COLUMNS)


def genome_wide_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Return a long-format feature matrix per contig, using its length and its 30 most frequent 5-mer motifs."""
    input_paths = (
        table_path(tables, name)
        for name in ("alignments", "genome_bins", "sample_sheet")
    )
    return genome_wide.extract_by_contig(
        spark,
        *input_paths,
        new_folder(spark, "contigs"),
        motif_length=5,
        motif_count=30,
    )


def publish_for_consumers(spark: SparkSession, tables: str) -> DataFrame:
    """Write the size summary, feature matrix and final metrics with legacy headers, then read back all values."""
    table_names = (
        "alignments",
        "sample_sheet",
        "fold_predictions",
        "cohort_features",
        "feature_combinations",
    )
    *input_paths, combinations_path = (table_path(tables, name) for name in table_names)
    return consumers.publish_legacy_tables(
        spark, *input_paths, new_folder(spark, "legacy"), combinations_path
    )


def feature_long_table(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per sample and feature, with the group, display name and class mean for dashboards."""
    return matrix.annotate_cells(folder.matrix(spark, tables))


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the z-scores used as classifier input, with each feature's mean and scale."""
    return matrix.standardize_cells(folder.matrix(spark, tables))


def combination_features(spark: SparkSession, tables: str) -> DataFrame:
    """List each combination's features in order and identify any earlier combination it duplicates."""
    combinations_df = read_table(spark, tables, "feature_combinations")
    return combinations.expand_combinations(
        combinations_df, folder.matrix(spark, tables).features
    )


def feature_config_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each saved feature set is valid JSON, is complete and references only features in the matrix."""
    configs_df = feature_sets.read_configs(spark, table_path(tables, "feature_configs"))
    return feature_sets.validate_configs(
        configs_df, folder.matrix(spark, tables).features
    )
