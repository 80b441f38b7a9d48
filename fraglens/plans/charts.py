"""Jobs that publish the data tables for a study's charts. Rendering is left to external plotting tools."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fraglens.features import FeatureMatrix
from fraglens.models import forest, validation
from fraglens.models.cohort import Cohort
from fraglens.operators import comparison, positions, significance
from fraglens.operators.samples import select_coverage_samples
from fraglens.plans import layout
from fraglens.plans.ingest import read_labels
from fraglens.sources import stage_files
from fraglens.sources.delimited import read_csv_strict
from fraglens.sources.matrix import read_matrix
from fraglens.sources.sinks import write_and_reload_csv, write_csv
from fraglens.sources.storage import is_parquet
from fraglens.workspace import materialize, run_concurrently

N_HISTOGRAM_FEATURES = 6
COMPARISON_TABLES = (
    "feature_importances",
    "top_feature_histograms",
    "forest_confusion_matrix",
    "methylation_comparison",
    "insert_size_comparison",
    "discriminative_motifs",
)


def compute_top_feature_histograms(
    matrix: FeatureMatrix, ranking: list[tuple[str, float]]
) -> DataFrame:
    """Compute per-class histograms for the top features in an importance ranking."""
    return comparison.compute_class_histograms(
        matrix, [feature for feature, _ in ranking[:N_HISTOGRAM_FEATURES]]
    )


def publish_importances(spark: SparkSession, matrix: str, prefix: str) -> DataFrame:
    """Write a matrix's random forest importances, the greatest first, as `<prefix>feature_importances.csv`."""
    importances = forest.build_importance_table(
        spark, forest.rank_features(Cohort.of(read_matrix(spark, matrix)))
    )
    write_csv(importances, f"{prefix}feature_importances.csv")
    return importances


def publish_comparisons(spark: SparkSession, matrix: str, prefix: str) -> DataFrame:
    """Write the six case/control comparison tables to `<prefix><name>.csv` and return their names and row counts."""
    samples = read_matrix(spark, matrix)
    # Building the tables scans the matrix about a dozen times, so materialize text input to parse it only once.
    samples = (
        samples if is_parquet(matrix) else samples.with_rows(materialize(samples.rows))
    )
    cohort = Cohort.of(samples, n_replicates=1)

    def build_importance_tables() -> dict[str, DataFrame]:
        ranking = forest.rank_features(cohort)
        return {
            "feature_importances": forest.build_importance_table(spark, ranking),
            "top_feature_histograms": compute_top_feature_histograms(samples, ranking),
        }

    def publish_tables(builder: Callable[[], dict[str, DataFrame]]) -> list[DataFrame]:
        return [
            _write_and_count(df, name, f"{prefix}{name}.csv")
            for name, df in builder().items()
        ]

    builders = (
        build_importance_tables,
        lambda: {"forest_confusion_matrix": validation.forest_confusion_matrix(cohort)},
        lambda: {"methylation_comparison": comparison.compare_methylation(samples)},
        lambda: {"insert_size_comparison": comparison.compare_insert_sizes(samples)},
        lambda: {
            "discriminative_motifs": comparison.select_top_differential_motifs(samples)
        },
    )
    counts_per_builder = run_concurrently(
        spark, *(partial(publish_tables, builder) for builder in builders)
    )
    return reduce(
        DataFrame.unionByName,
        (count_df for count_dfs in counts_per_builder for count_df in count_dfs),
    )


def _write_and_count(df: DataFrame, table_name: str, path: str) -> DataFrame:
    write_csv(df, path)
    written_df = read_csv_strict(df.sparkSession, path, df.schema)
    return written_df.agg(
        lit(table_name).alias("table_name"), count("*").alias("n_rows")
    )


def publish_coverage_track(
    spark: SparkSession, source: str, sheet: str, output: str
) -> DataFrame:
    """Publish case and control coverage tracks from the position bin files in `source`."""
    counts = stage_files.parse_bin_files(
        stage_files.read_files(spark, source, stage_files.POSITION_BINS)
    )
    track = positions.class_track(
        positions.sum_counts_by_class(
            counts, select_coverage_samples(read_labels(spark, sheet))
        )
    )
    return write_and_reload_csv(
        track.sortWithinPartitions("class_name", "bin_no"),
        f"{output}/{layout.COVERAGE_TRACK}",
    )


def publish_region_comparison(
    spark: SparkSession, source: str, sheet: str, output: str
) -> DataFrame:
    """Publish case/control t-tests on the proportion of fragments in each third of the chromosome."""
    family = stage_files.POSITION_SUMMARY
    summary = stage_files.to_wide_summary(
        stage_files.read_summary_files(spark, source, [family]), family
    )
    moments = significance.compute_feature_moments(
        positions.compute_region_proportions(summary).labelled(
            read_labels(spark, sheet)
        )
    )
    t_tests = significance.run_t_tests(moments, [col("feature_no").alias("region_no")])
    return write_and_reload_csv(
        t_tests.sortWithinPartitions("region_no"),
        f"{output}/{layout.REGION_COMPARISON}",
    )
