"""Running aggregates over groups that are too large for one task.

A plain window sorts a whole group in one task, so each group is split into consecutive range buckets instead.
A window over one summary row per bucket aggregates all preceding buckets. That prefix row is then prepended to
its bucket, so each bucket can be scanned independently.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit


class RunningAggregate(NamedTuple):
    """An `aggregate` over `value` that can also merge its own partial results, such as sum, min or max."""

    aggregate: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column | None,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows in each group. The first row gets null.

    `bucket` gives each row's bucket number and must be non-decreasing along `order_by`. Pass None for groups
    known to be small. `df` is read twice, so it should be cheap, materialized or the direct result of a shuffle.
    """

    def aggregate_preceding(
        input_df: DataFrame,
        partition_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {
                name: spec.aggregate(name).over(window)
                for name, spec in aggregates.items()
            }
        )

    df = df.withColumns({name: spec.value for name, spec in aggregates.items()})
    if bucket is None:
        return aggregate_preceding(df, keys, order_by)

    df = df.withColumns({"_stretch": bucket, "_is_row": lit(True)})
    bucket_keys = [*keys, "_stretch"]
    summaries = df.groupBy(*bucket_keys).agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
    )
    prefix_rows = aggregate_preceding(summaries, keys, ["_stretch"]).withColumn(
        "_is_row", lit(False)
    )
    prefixed = df.unionByName(prefix_rows, allowMissingColumns=True)
    return (
        aggregate_preceding(prefixed, bucket_keys, ["_is_row", *order_by])
        .filter("_is_row")
        .drop("_stretch", "_is_row")
    )
