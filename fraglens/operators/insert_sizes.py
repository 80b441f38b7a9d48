"""Fragment length distributions.

Fragments are pre-aggregated by length before any shuffle. Window functions therefore run over a histogram of a
few thousand rows regardless of sequencing depth, and the statistics remain exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    percentile_approx,
    sqrt,
    try_divide,
)

from fraglens.functions.reads import is_fragment
from fraglens.operators.order_statistics import (
    interpolated_quantile,
    value_at_rank,
    with_cumulative_counts,
)

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def get_fragment_sizes(alignments: DataFrame) -> DataFrame:
    """Return the `sample_id` and `insert_size` of each fragment."""
    return alignments.filter(is_fragment()).select(
        "sample_id", col("tlen").alias("insert_size")
    )


def count_fragments_by_size(alignments: DataFrame) -> DataFrame:
    """Return the fragment count `n` per sample and insert size. Supports streaming input."""
    return (
        get_fragment_sizes(alignments)
        .groupBy("sample_id", "insert_size")
        .agg(count("*").alias("n"))
    )


def summarize_sizes(
    counts: DataFrame, keys: Sequence[str] = ("sample_id",), totals: Sequence[str] = ()
) -> DataFrame:
    """Compute the eight insert-size features and the sums of any `totals` columns per group.

    `counts` is a histogram as returned by `count_fragments_by_size`. Uses the population standard deviation.
    Quartiles are the sizes at ranks floor(n/4) and floor(3n/4), without interpolation, and are null if that rank
    is 0. Rows with n = 0 only contribute to the totals.
    """
    size = col("insert_size")
    n = col("n")
    total_n = col("total_n")
    mean = try_divide(F.sum(size * n).over(Window.partitionBy(*keys)), total_n)
    return (
        with_cumulative_counts(counts, keys, "insert_size")
        .withColumn("mean", mean)
        .groupBy(*keys)
        .agg(
            F.max("mean").alias("insert_mean"),
            interpolated_quantile("insert_size", 0.5).alias("insert_median"),
            sqrt(try_divide(F.sum(n * (size - col("mean")) ** 2), F.sum(n))).alias(
                "insert_stddev"
            ),
            F.min(size).alias("insert_min"),
            F.max(size).alias("insert_max"),
            value_at_rank("insert_size", floor(total_n * 0.25)).alias("insert_q25"),
            value_at_rank("insert_size", floor(total_n * 0.75)).alias("insert_q75"),
            F.sum(n).alias("n_fragments"),
            *(F.sum(column).alias(column) for column in totals),
        )
    )


def compute_size_distribution(counts: DataFrame) -> DataFrame:
    """Compute each sample's insert-size histogram with relative and cumulative frequencies."""
    return with_cumulative_counts(counts, ["sample_id"], "insert_size").selectExpr(
        "sample_id",
        "insert_size",
        "n",
        "cumulative_n",
        "n / total_n AS share",
        "cumulative_n / total_n AS cumulative_share",
    )


def compute_class_size_distribution(counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each class's histogram, both pooled over fragments and averaged with equal weight per sample."""
    class_counts = (
        with_cumulative_counts(counts, ["sample_id"], "insert_size")
        .join(classes, "sample_id")
        .groupBy("class_name", "insert_size")
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("n") / col("total_n")).alias("summed_share"),
            # Each sample has exactly one maximum insert size, so these counts sum to the number of samples.
            count_if(col("cumulative_n") == col("total_n")).alias("n_longest"),
        )
    )
    n_samples = F.sum("n_longest").over(Window.partitionBy("class_name"))
    return with_cumulative_counts(class_counts, ["class_name"], "insert_size").select(
        "class_name",
        "insert_size",
        "n",
        (col("n") / col("total_n")).alias("pooled_share"),
        (col("cumulative_n") / col("total_n")).alias("cumulative_share"),
        (col("summed_share") / n_samples).alias("mean_sample_share"),
    )


def estimate_percentiles(alignments: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate five insert-size percentiles per sample with a mergeable sketch, to within `rank_error` * n ranks."""
    approx_percentiles = percentile_approx(
        "insert_size", list(PERCENTILES.values()), round(1 / rank_error)
    )
    percentile_cols = [
        col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)
    ]
    return (
        get_fragment_sizes(alignments)
        .groupBy("sample_id")
        .agg(count("*").alias("n_fragments"), approx_percentiles.alias("estimates"))
        .select("sample_id", "n_fragments", *percentile_cols)
    )
