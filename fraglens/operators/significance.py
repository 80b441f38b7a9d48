"""Two-sample tests of cases against controls, computed for any number of groups from per-class moments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from fraglens.features import FeatureMatrix
from fraglens.functions.labels import CLASSES, comparison_class
from fraglens.functions.scalars import snap_to_zero
from fraglens.functions.student_t import MIN_P_VALUE, two_sided_p_value
from fraglens.operators.running import RunningAggregate, with_running_aggregates
from fraglens.workspace import materialize

TEST_COLUMNS = ("n_als", "n_ctrl", "als_mean", "ctrl_mean", "t_stat", "p_value")

# Standard normal quantiles for a two-sided test at 5%, and for 80% power.
Z_SIGNIFICANCE = 1.959964
Z_POWER = 0.841621

MAX_TESTS_RANKED_IN_ONE_TASK = 100_000


def compute_class_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean and sum of squared deviations of non-null `value`s per group and `class_name`."""
    moments = []
    for name in CLASSES:
        value = when(col("class_name") == name, col("value"))
        # Compare min and max so that rounding error is not mistaken for variance.
        sum_squares = when(
            F.min(value) < F.max(value), var_pop(value) * count(value)
        ).otherwise(0.0)
        moments += [
            count(value).alias(f"n_{name}"),
            avg(value).alias(f"{name}_mean"),
            sum_squares.alias(f"{name}_squares"),
        ]
    return df.groupBy(*keys).agg(*moments)


def compute_feature_moments(matrix: FeatureMatrix) -> DataFrame:
    """Apply `compute_class_moments` to every feature of a labelled matrix, even if it has no samples."""
    placeholder_row = matrix.rows.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(None).cast("double"), len(matrix.features)).alias("values")
    )
    rows = matrix.rows.select(comparison_class().alias("class_name"), "values")
    cells = matrix.with_rows(
        rows.unionByName(placeholder_row, allowMissingColumns=True)
    ).to_cells()
    return compute_class_moments(cells, ["feature_no"]).withColumn(
        "feature", matrix.feature_of_cell()
    )


def _pooled_stddev() -> Column:
    """Return the pooled standard deviation, or null if either class is empty or both have zero variance."""
    n_als = col("n_als")
    n_ctrl = col("n_ctrl")
    sum_squares = col("als_squares") + col("ctrl_squares")
    return when(
        (n_als > 0) & (n_ctrl > 0) & (sum_squares > 0),
        sqrt(sum_squares / (n_als + n_ctrl - 2)),
    )


def run_t_tests(moments: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Run a two-sided pooled-variance t-test (controls minus cases) on each row from `compute_class_moments`."""
    n_als, n_ctrl = col("n_als"), col("n_ctrl")
    t_stat = (col("ctrl_mean") - col("als_mean")) / (
        _pooled_stddev() * sqrt(n_als**-1 + n_ctrl**-1)
    )
    return (
        moments.withColumn("t_stat", snap_to_zero(t_stat))
        .withColumn("p_value", two_sided_p_value("t_stat", "n_als + n_ctrl - 2"))
        .select(*keys, *TEST_COLUMNS)
    )


def adjust_p_values(tests: DataFrame) -> DataFrame:
    """Add `p_bonferroni` and the Benjamini-Hochberg `q_value`, both computed over rows with a non-null `p_value`."""
    tests = materialize(tests)
    p_value = col("p_value")
    valid_tests = tests.filter(p_value.isNotNull())
    n_tests = valid_tests.count()
    bucket = (
        -floor(log(p_value + MIN_P_VALUE) * 128)
        if n_tests > MAX_TESTS_RANKED_IN_ONE_TASK
        else None
    )

    p_counts = valid_tests.groupBy("p_value").agg(count("*").alias("n"))
    p_counts = with_running_aggregates(
        p_counts,
        [],
        [p_value.desc()],
        bucket,
        n_larger=RunningAggregate(F.sum, col("n")),
    )
    p_counts = p_counts.withColumn(
        "scaled", p_value * (n_tests / (n_tests - zeroifnull("n_larger")))
    )
    p_counts = with_running_aggregates(
        p_counts,
        [],
        [p_value.desc()],
        bucket,
        least_above=RunningAggregate(F.min, col("scaled")),
    )
    adjusted = p_counts.select(
        "p_value",
        least(p_value * n_tests, lit(1.0)).alias("p_bonferroni"),
        least("scaled", "least_above").alias("q_value"),
    )
    return tests.join(adjusted, "p_value", "left").select(
        *tests.columns, "p_bonferroni", "q_value"
    )


def run_feature_t_tests(matrix: FeatureMatrix) -> DataFrame:
    """Run a t-test per feature with equally weighted samples. Missing and non-finite values are skipped."""
    return run_t_tests(compute_feature_moments(matrix), ["feature"])


def estimate_sample_sizes(matrix: FeatureMatrix) -> DataFrame:
    """Estimate each feature's standardized effect size and the class size needed for 80% power at 5% significance."""
    effect_size = snap_to_zero((col("als_mean") - col("ctrl_mean")) / _pooled_stddev())
    return (
        compute_feature_moments(matrix)
        .select("feature", "n_als", "n_ctrl", effect_size.alias("effect_size"))
        .withColumn(
            "needed_per_class",
            2 * try_divide(lit(Z_SIGNIFICANCE + Z_POWER), "effect_size") ** 2,
        )
        .withColumn(
            "enough",
            coalesce(least("n_als", "n_ctrl") >= col("needed_per_class"), lit(False)),
        )
    )


def run_window_density_tests(contig_counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Run a t-test per contig and bin on the proportion of each sample's fragments that start in that bin.

    A sample with no fragments in a bin contributes a proportion of 0. These zeros are never materialized as rows.
    Instead, the moments of the other samples are corrected to account for them.
    """
    keys = ["rname", "bin_no"]
    proportion = col("n") / F.sum("n").over(Window.partitionBy("sample_id"))
    proportions = materialize(
        contig_counts.withColumn("value", proportion).join(classes, "sample_id")
    )
    class_sizes = dict(
        proportions.groupBy("class_name").agg(count_distinct("sample_id")).collect()
    )

    corrected = {}
    for name, size in class_sizes.items():
        n_present = col(f"n_{name}")
        mean = zeroifnull(f"{name}_mean")
        corrected[f"n_{name}"] = lit(size).cast("long")
        corrected[f"{name}_mean"] = mean * n_present / size
        corrected[f"{name}_squares"] = (
            col(f"{name}_squares") + mean * mean * n_present * (size - n_present) / size
        )
    return run_t_tests(
        compute_class_moments(proportions, keys).withColumns(corrected), keys
    )


def run_region_methylation_tests(
    region_methylation: DataFrame, classes: DataFrame, min_per_class: int = 2
) -> DataFrame:
    """Run a methylation t-test for each region with enough covered samples in both classes, and add q-values."""
    keys = ["region_id", "kind"]
    values = region_methylation.withColumnRenamed("meth_rate", "value").join(
        classes, "sample_id"
    )
    moments = compute_class_moments(values, keys).filter(
        least("n_als", "n_ctrl") >= min_per_class
    )
    return adjust_p_values(run_t_tests(moments, keys)).drop("p_bonferroni")
