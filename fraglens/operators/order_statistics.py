"""Exact ranks and quantiles from value counts, so that no task has to sort a group's raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    greatest,
    percentile_approx,
    when,
)

SKETCH_ACCURACY = 10_000
# The sketch's relative rank error is at most 1 / accuracy; brackets are several times wider than that.
BRACKET_MARGIN = 5 / SKETCH_ACCURACY
# Smaller groups don't need bracketing, and their brackets could be narrower than the gap between adjacent ranks.
MIN_BRACKETED_VALUES = SKETCH_ACCURACY


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `cumulative_n` and `total_n` to a histogram with one count `n` per group and distinct value."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    return histogram.withColumns(
        {
            "cumulative_n": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total_n": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate `with_cumulative_counts` rows to the value at an ascending 1-based rank, or null for rank 0."""
    return F.min(when(rank.between(1, col("cumulative_n")), col(value_col)))


def interpolated_quantile(value_col: str, probability: float) -> Column:
    """Aggregate `with_cumulative_counts` rows to a quantile.

    Uses linear interpolation at the 0-based position `probability` * (n - 1).
    """
    position = (col("total_n") - 1) * probability
    lower = value_at_rank(value_col, floor(position) + 1)
    upper = value_at_rank(value_col, ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - floor(position))


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact interpolated quantiles of a continuous, non-null `value` column, one column per named probability.

    The first pass uses approximate percentiles to find a narrow bracket around each quantile. The second clamps
    values outside the brackets to a bracket edge. This preserves the ordering and the values inside the brackets,
    and leaves only a few thousandths of the distinct values to count and rank.

    Brackets are broadcast, so the number of groups must be bounded, e.g. one per matrix column.
    """
    margins = (-BRACKET_MARGIN, BRACKET_MARGIN)
    bounds = [
        min(max(p + margin, 0.0), 1.0)
        for p in sorted(probabilities.values())
        for margin in margins
    ]
    approx_edges = percentile_approx("value", bounds, SKETCH_ACCURACY)
    brackets = df.groupBy(*keys).agg(
        when(count("*") >= MIN_BRACKETED_VALUES, approx_edges).alias("edges")
    )

    value, edges = col("value"), col("edges")
    clamped = when(edges.isNull(), value)
    for i in range(0, len(bounds), 2):
        clamped = clamped.when(value <= edges[i + 1], greatest(value, edges[i]))
    clamped = clamped.otherwise(edges[len(bounds) - 1])

    bracketed = df.join(broadcast(brackets), list(keys))
    histogram = bracketed.groupBy(*keys, clamped.alias("value")).agg(
        count("*").alias("n")
    )
    quantiles = [
        interpolated_quantile("value", p).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        with_cumulative_counts(histogram, keys, "value").groupBy(*keys).agg(*quantiles)
    )
