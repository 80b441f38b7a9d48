"""Per-feature comparisons of cases and controls."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.models import permutation
from fraglens.operators import comparison, significance
from fraglens.operators.matrix import build_matrix_from_reads
from fraglens.plans import charts
from fraglens.queries import _study_folder as folder
from fraglens.sources.tables import table_path
from fraglens.workspace import new_folder


def comparison_report_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the six source tables for the case/control charts and list them with their row counts."""
    return charts.publish_comparisons(
        spark, table_path(tables, "cohort_features"), f"{new_folder(spark, 'charts')}/"
    )


def methylation_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class box-plot statistics and a t-test for each of the four methylation rates."""
    return comparison.compare_methylation(folder.matrix(spark, tables))


def insert_size_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class box-plot statistics and a t-test for the mean, median and spread of fragment length."""
    return comparison.compare_insert_sizes(folder.matrix(spark, tables))


def discriminative_motifs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten motif features with the largest absolute case/control difference in mean frequency."""
    return comparison.select_top_differential_motifs(folder.matrix(spark, tables))


def feature_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find values outside the box-plot fences for their feature and class, to identify failed samples."""
    return comparison.find_outliers(folder.matrix(spark, tables))


def feature_tests_adjusted(spark: SparkSession, tables: str) -> DataFrame:
    """Run a t-test on each feature, with Bonferroni and Benjamini-Hochberg corrections."""
    return significance.adjust_p_values(
        significance.run_feature_t_tests(folder.matrix(spark, tables))
    )


def read_feature_class_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Extract features from the alignment records and run a t-test on each feature in a single job."""
    matrix = build_matrix_from_reads(folder.alignments(spark, tables))
    return significance.run_feature_t_tests(
        matrix.labelled(folder.labels(spark, tables))
    )


def sample_size_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the per-class sample size a follow-up study needs to detect each feature's observed effect."""
    return significance.estimate_sample_sizes(folder.matrix(spark, tables))


def permutation_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a nonparametric p-value for each feature's class difference from 1,000 random label permutations."""
    return permutation.run_permutation_tests(folder.matrix(spark, tables))
