"""Deterministic hash-based sampling, and consecutive row numbering for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from fraglens.operators.running import RunningAggregate, with_running_aggregates
from fraglens.workspace import get_shuffle_partitions

RANGES_PER_PARTITION = 4


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic uniform sample: the `max_rows` rows with the smallest hashes of `key`."""
    # Prefilter so that the final sort sees on the order of `max_rows` rows, regardless of the partition count.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_to_unit_interval(key) < fraction)
        .orderBy(hash_to_unit_interval(key))
        .limit(max_rows)
    )


def with_row_numbers(
    df: DataFrame,
    output_column: str,
    key_columns: Sequence[str],
    group: Column | None = None,
    section: Column | None = None,
) -> DataFrame:
    """Add zero-based row numbers within each `group`, ordered by `section` and then by a hash of `key_columns`.

    Without a `group`, rows are numbered globally. Sections must be small non-negative integers. Only the columns
    referenced here are read twice. Rows that tie on all of them get consecutive numbers in arbitrary order.
    """
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    packed_df = df.select(
        struct("*").alias("row"),
        (lit(0) if group is None else group).alias("group"),
        (lit(0) if section is None else section).cast("bigint").alias("section"),
        hash_to_unit_interval(lit(output_column), *key_columns).alias("draw"),
    )
    range_id = col("section") * n_ranges + floor(col("draw") * n_ranges)
    order_by = ["draw", *(col("row")[column] for column in key_columns)]
    numbered_df = with_running_aggregates(
        packed_df, ["group"], order_by, range_id, number=RunningAggregate(F.sum, lit(1))
    )
    return numbered_df.select(
        col("row").withField(output_column, zeroifnull("number")).alias("row")
    ).select("row.*")
