"""Summary tables for case/control charts: box plots, histograms and class means of a feature matrix.

Per-class statistics have at most two rows per matrix column, so they are safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fraglens.features import (
    METHYLATION_RATES,
    MOTIF_PREFIXES,
    SHORT_SIZE_NAMES,
    FeatureMatrix,
)
from fraglens.functions.display import format_motif_label
from fraglens.functions.labels import comparison_class
from fraglens.operators.order_statistics import compute_exact_quantiles
from fraglens.operators.significance import compute_feature_moments, run_feature_t_tests

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
INSERT_SIZE_COMPARISON_FEATURES = ("insert_mean", "insert_median", "insert_stddev")

_GROUP_KEYS = ["feature", "class_name"]


def get_class_feature_values(matrix: FeatureMatrix) -> DataFrame:
    """Return the finite feature values of cases and controls in long format, with their `class_name`."""
    labelled_df = matrix.rows.select(
        "sample_id", comparison_class().alias("class_name"), "values"
    )
    return (
        matrix.with_rows(labelled_df.dropna(subset="class_name"))
        .to_cells()
        .filter(col("value").isNotNull())
    )


def _with_fences(values: DataFrame) -> DataFrame:
    """Add each group's quartiles and Tukey fences, and each value's outlier `direction` (null for inliers)."""
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = compute_exact_quantiles(values, _GROUP_KEYS, QUARTILES).withColumns(
        {"fence_low": col("q1") - fence_offset, "fence_high": col("q3") + fence_offset}
    )
    value = col("value")
    direction = when(value < col("fence_low"), "low").when(
        value > col("fence_high"), "high"
    )
    return values.join(broadcast(fences), _GROUP_KEYS).withColumn(
        "direction", direction
    )


def find_outliers(matrix: FeatureMatrix) -> DataFrame:
    """Return the values strictly outside the Tukey fences of their feature and class."""
    return (
        _with_fences(get_class_feature_values(matrix))
        .filter(col("direction").isNotNull())
        .select(
            "sample_id", *_GROUP_KEYS, "direction", "value", "fence_low", "fence_high"
        )
    )


def compute_boxplot_comparison(matrix: FeatureMatrix) -> DataFrame:
    """Compute box-plot statistics per feature and class, joined with each feature's t-test result."""
    inlier = when(col("direction").isNull(), col("value"))
    box_stats = (
        _with_fences(get_class_feature_values(matrix))
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("n"),
            *(F.max(quartile).alias(quartile) for quartile in QUARTILES),
            F.min(least(inlier, "q1")).alias("whisker_low"),
            F.max(greatest(inlier, "q3")).alias("whisker_high"),
            count("direction").alias("n_outliers"),
        )
    )
    return box_stats.join(
        broadcast(run_feature_t_tests(matrix).select("feature", "t_stat", "p_value")),
        "feature",
    )


def compare_methylation(matrix: FeatureMatrix) -> DataFrame:
    """Run `compute_boxplot_comparison` on the four methylation rates."""
    return compute_boxplot_comparison(matrix.select(METHYLATION_RATES))


def compare_insert_sizes(matrix: FeatureMatrix) -> DataFrame:
    """Run `compute_boxplot_comparison` on the mean, median and standard deviation of fragment length."""
    names = [
        name if name in matrix.features else SHORT_SIZE_NAMES[name]
        for name in INSERT_SIZE_COMPARISON_FEATURES
    ]
    return compute_boxplot_comparison(matrix.select(names))


def compute_class_histograms(
    matrix: FeatureMatrix, ranked_features: Sequence[str], n_bins: int = 15
) -> DataFrame:
    """Compute equal-width histograms per feature and class over that class's range, including empty bins.

    The last bin is closed on the right, and a zero-width range is padded by 0.5 on each side.
    """
    values = get_class_feature_values(matrix.select(ranked_features))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy(*_GROUP_KEYS).agg(
        F.max("feature_no").alias("importance_rank"),
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
        avg("value").alias("class_mean"),
    )
    low = col("low")
    span = col("high") - col("low")
    bin_no = col("bin_no")
    counts = (
        values.join(broadcast(ranges), _GROUP_KEYS)
        .withColumn(
            "bin_no",
            least(floor((col("value") - low) * n_bins / span), lit(n_bins - 1)).cast(
                "int"
            ),
        )
        .groupBy(*_GROUP_KEYS, "bin_no")
        .agg(count("*").alias("n"))
    )
    return (
        ranges.withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
        .join(counts, [*_GROUP_KEYS, "bin_no"], "left")
        .select(
            *_GROUP_KEYS,
            "bin_no",
            "importance_rank",
            (low + bin_no * span / n_bins).alias("bin_low"),
            (low + (bin_no + 1) * span / n_bins).alias("bin_high"),
            zeroifnull("n").alias("n"),
            "class_mean",
        )
    )


def select_top_differential_motifs(matrix: FeatureMatrix, top_n: int = 10) -> DataFrame:
    """Return the motif features whose class means differ most, breaking ties by column order."""
    motifs = matrix.select(
        [name for name in matrix.features if name.startswith(MOTIF_PREFIXES)]
    )
    difference = F.abs(col("als_mean") - col("ctrl_mean"))
    entry = struct(
        (-difference).alias("closeness"),
        "feature_no",
        "feature",
        "als_mean",
        "ctrl_mean",
    )
    # The collected list is bounded: at most one entry per matrix column.
    top_entries = F.slice(
        sort_array(collect_list(when(difference.isNotNull(), entry))), 1, top_n
    )
    return (
        compute_feature_moments(motifs)
        .agg(top_entries.alias("leading"))
        .select(posexplode("leading").alias("place", "entry"))
        .select("place", "entry.*")
        .select(
            "feature",
            format_motif_label(col("feature")).alias("display_name"),
            (col("place") + 1).alias("motif_rank"),
            "als_mean",
            "ctrl_mean",
            difference.alias("abs_difference"),
        )
    )
