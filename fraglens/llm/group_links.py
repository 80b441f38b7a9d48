"""Spanning links that connect exactly the related members of each group, without enumerating all pairs.

A group that fits in one block is processed in a single task. An oversized group is hash-partitioned into blocks,
with the same few seed members replicated to each. If the group is a single cluster of duplicates, nearly every member
connects to a seed and the cost stays linear. Members outside the largest component are then compared against every
block, so no link is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fraglens.llm.arrays import lengths_to_offsets
from fraglens.llm.texts import blocks
from fraglens.operators.joins import join_dimension
from fraglens.workspace import get_shuffle_partitions, stage_table

N_SEEDS = 8

# Takes a batch of members and returns a function that maps a row index and candidate indices to the related indices.
Relation = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEY_COLUMNS = ["group", "block", "visit"]


def spanning_links(
    members: DataFrame, relation: Relation, block_weight: int
) -> DataFrame:
    """Return a sparse set of (`id`, `root`) links with the same connected components as `relation` within groups.

    `members` must be a materialized table with integer columns `group`, `id` and `weight`, plus any columns the
    relation needs. Each task holds two blocks of about `block_weight` at a time.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n_members"), F.sum("weight").alias("weight")
    )
    n_blocks = ceil(least(col("weight") / block_weight, col("n_members") / N_SEEDS))
    oversized_groups = stage_table(
        group_sizes.select("group", "n_members", n_blocks.alias("n_blocks")).filter(
            "n_blocks > 1"
        )
    )

    is_seed = coalesce(_hash_bucket("n_members", "seed") < N_SEEDS, lit(False))
    own_block = zeroifnull(_hash_bucket("n_blocks", "block"))
    tiles = join_dimension(members, oversized_groups, ["group"], "left").select(
        *members.columns,
        explode(
            when(is_seed, _all_buckets("n_blocks")).otherwise(array(own_block))
        ).alias("block"),
        lit(0).alias("visit"),
        lit(True).alias("asks"),
        is_seed.alias("leads"),
    )
    links = _link_tiles(tiles, relation, block_weight)
    if oversized_groups.isEmpty():
        return links.drop("group")
    links = stage_table(links)
    residual_links = _link_tiles(
        _build_residual_tiles(members, oversized_groups, links), relation, block_weight
    )
    return links.unionByName(residual_links).drop("group")


def _hash_bucket(count_column: str, salt: str) -> Column:
    return pmod(xxhash64("id", lit(salt)), col(count_column))


def _all_buckets(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _build_residual_tiles(
    members: DataFrame, oversized_groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Build tiles that compare members outside their group's largest component against all other members.

    Each member's id is replaced by its component id, so members already known to be connected are not compared.
    """
    roots = links.groupBy("group", "id").agg(F.min("root").alias("root"))
    labelled = join_dimension(members, oversized_groups, ["group"]).join(
        roots, ["group", "id"], "left"
    )
    labelled = stage_table(labelled.withColumn("root", coalesce("root", "id")))
    n_probe_blocks = ceil(
        col("n_blocks") * (col("n_members") - col("core.count")) / col("n_members")
    )
    largest_components = stage_table(
        labelled.groupBy(*oversized_groups.columns, "root")
        .count()
        .groupBy(*oversized_groups.columns)
        .agg(F.max(struct("count", "root")).alias("core"))
        .select(
            "group", col("core.root").alias("core"), n_probe_blocks.alias("n_visits")
        )
        .filter("n_visits > 0")
    )
    labelled = join_dimension(labelled, largest_components, ["group"])

    def assign_tiles(
        rows: DataFrame, block: Column, probe_block: Column, is_probe: bool
    ) -> DataFrame:
        member_columns = [
            col("root").alias("id") if name == "id" else name
            for name in members.columns
        ]
        flag_columns = lit(is_probe).alias("asks"), lit(is_probe).alias("leads")
        return rows.select(
            *member_columns,
            block.alias("block"),
            probe_block.alias("visit"),
            *flag_columns,
        )

    residual_members = labelled.filter("root != core")
    probes = assign_tiles(
        residual_members,
        explode(_all_buckets("n_blocks")),
        _hash_bucket("n_visits", "visit"),
        True,
    )
    return probes.unionByName(
        assign_tiles(
            labelled,
            _hash_bucket("n_blocks", "block"),
            explode(_all_buckets("n_visits")),
            False,
        )
    )


def _link_tiles(tiles: DataFrame, relation: Relation, block_weight: int) -> DataFrame:
    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY_COLUMNS
    )
    sorted_tiles = partitioned_tiles.sortWithinPartitions(
        *_TILE_KEY_COLUMNS, desc("leads"), "id"
    )
    return sorted_tiles.mapInArrow(
        partial(_link_partition, relation, block_weight),
        "group bigint, id bigint, root bigint",
    )


def _link_partition(
    relation: Relation, weight: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in blocks(lengths_to_offsets(batch["weight"].to_numpy()), weight)
    )
    for rows, bounds in _align_batches_to_tiles(chunks):
        ids = rows["id"].to_numpy()
        is_probe = rows["asks"].to_numpy(zero_copy_only=False)
        find_related = relation(rows)
        roots = ids.copy()
        for start, stop in pairwise(bounds):
            _union_tile_rows(
                roots[start:stop], start, int(is_probe[start:stop].sum()), find_related
            )
        yield pa.record_batch(
            {"group": rows["group"], "id": ids, "root": roots}
        ).filter(ids != roots)


def _union_tile_rows(
    roots: np.ndarray, row_offset: int, n_probes: int, find_related: Callable
) -> None:
    """Union a tile's first `n_probes` rows with related later rows, skipping those already in the same component."""
    for row in range(n_probes):
        candidates = np.flatnonzero(roots[row:] != roots[row])
        if not len(candidates):
            return
        matches = (
            find_related(row_offset + row, row_offset + row + candidates) - row_offset
        )
        if len(matches):
            merge_mask = np.isin(roots, roots[matches]) | (roots == roots[row])
            roots[merge_mask] = roots[merge_mask.argmax()]


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rechunk sorted batches so that no tile spans two, and yield each batch with its tile boundary offsets."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        key_changed = np.logical_or.reduce(
            [np.diff(rows[name].to_numpy()) != 0 for name in _TILE_KEY_COLUMNS]
        )
        bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        remainder = [rows[bounds[-1] :]]
    for rows in remainder:
        yield rows, [0, len(rows)]
