"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)

from fraglens.workspace import get_broadcast_limit, get_shuffle_partitions

MAX_LISTED_KEYS = 10_000
NUM_SALT_BUCKETS = 32
NUM_GRID_BUCKETS = 16


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's size, erring high: 8 bytes per field plus each value's byte length as a string."""
    row_text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    return (
        rows.agg(F.sum(octet_length(row_text) + 8 * len(rows.columns))).first()[0] or 0
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a large, possibly skewed fact table or stream to a dimension table.

    The dimension's size is estimated first. If it is small, it is broadcast to avoid shuffling the facts.
    Otherwise the join keys are salted with the facts' input partition ID, which also distributes duplicate rows.
    """
    if estimate_size_in_bytes(dimension) <= get_broadcast_limit(facts.sparkSession):
        return facts.join(broadcast(dimension), list(join_keys), how)
    salted = facts.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def collect_keys_if_small(keys_df: DataFrame) -> list[Row] | None:
    """Collect the distinct rows of `keys_df`, or return None if there are too many for a pushdown filter."""
    key_rows = keys_df.distinct().take(MAX_LISTED_KEYS + 1)
    return key_rows if len(key_rows) <= MAX_LISTED_KEYS else None


def filter_by_samples(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Filter `rows` to the given samples, using predicate pushdown for small sample sets and a join otherwise."""
    sample_ids = samples.select("sample_id")
    key_rows = collect_keys_if_small(sample_ids)
    if key_rows is not None:
        return rows.filter(col("sample_id").isin([row.sample_id for row in key_rows]))
    return join_dimension(rows, sample_ids.distinct(), ["sample_id"]).select(
        *rows.columns
    )


def build_dense_grid(
    samples: DataFrame, cells: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Build the Cartesian product of samples and cells, so that results can include empty cells.

    Cells are hashed into buckets and each sample is replicated to every bucket, so neither side has to fit in
    one task. Samples are repartitioned first because the output is much larger than the input.
    """
    repartitioned = samples.repartition(
        get_shuffle_partitions(samples.sparkSession), "sample_id"
    )
    replicated = repartitioned.withColumn(
        "_block", explode(sequence(lit(0), lit(NUM_GRID_BUCKETS - 1)))
    )
    bucketed_cells = cells.withColumn(
        "_block", pmod(F.hash(*cell_keys), lit(NUM_GRID_BUCKETS))
    )
    return join_dimension(replicated, bucketed_cells, ["_block"]).drop("_block")
