"""Shard assignment by weighted rendezvous hashing over a hierarchy of regions, racks and bays. Uses no Python UDFs.

At each level, every child derives an exponential variate from a hash of the row's key, with its weight as the
rate, and the child with the smallest value is selected. A child's value is independent of its siblings, so a
weight change only moves rows into, out of or within the subtrees whose weights changed.

A bay may be vacant. A row that maps to one retries from the root with new hashes. Adding a shard to a vacant bay
changes no weights: the new shard takes its share evenly from all other shards, and no other rows move.
"""

import hashlib
import json
import math
from collections.abc import Sequence
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    log,
    sequence,
    struct,
    transform,
)

from fraglens.llm.numbering import hash_to_unit_interval, with_row_numbers

# Upper bound on the probability that every attempt hits a vacant bay and the row falls back to the lowest shard.
FALLBACK_PROBABILITY = 2.0**-64

_BAYS_SCHEMA = "array<struct<seed: bigint, weight: double, below: int>>"
_RACKS_SCHEMA = f"array<struct<seed: bigint, weight: double, below: {_BAYS_SCHEMA}>>"
_REGIONS_SCHEMA = f"array<struct<seed: bigint, weight: double, below: {_RACKS_SCHEMA}>>"
_N_LEVELS = 3


class Bay(NamedTuple):
    """A location for one shard, identified by the path (`region`, `rack`, `name`). Vacant if `shard` is None."""

    region: str
    rack: str
    name: str
    shard: int | None
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 2, bays_per_rack: int = 4
) -> list[Bay]:
    """Assign shards 0, 1, ... to equal-weight bays, round-robin across regions and racks. Spare bays stay vacant."""
    locations = list(
        product(range(bays_per_rack), range(racks_per_region), range(n_regions))
    )
    if not 0 < n_shards <= len(locations):
        raise ValueError(
            f"This layout holds 1 to {len(locations)} shards, not {n_shards}"
        )
    return [
        Bay(
            f"region-{region}",
            f"rack-{rack}",
            f"bay-{bay}",
            shard_id if shard_id < n_shards else None,
        )
        for shard_id, (bay, rack, region) in enumerate(locations)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Bay]) -> Column:
    """Return the shard for a key. Keys are distributed in proportion to shard weights, and null is a valid key."""
    bays = sorted(
        (bay for bay in layout if bay.weight > 0), key=lambda bay: bay[:_N_LEVELS]
    )
    shards = [bay.shard for bay in bays if bay.shard is not None]
    if not shards or len({bay[:_N_LEVELS] for bay in bays}) < len(bays):
        raise ValueError(
            "A layout needs a shard of positive weight, and may list each bay only once"
        )
    vacant_fraction = sum(bay.weight for bay in bays if bay.shard is None) / sum(
        bay.weight for bay in bays
    )
    n_attempts = (
        math.ceil(math.log(FALLBACK_PROBABILITY, vacant_fraction))
        if vacant_fraction
        else 1
    )
    regions = from_json(lit(json.dumps(_build_subtrees(bays, 1))), _REGIONS_SCHEMA)

    def try_select_shard(selected_shard: Column, attempt: Column) -> Column:
        racks = _select_subtree(regions, key, attempt)
        rack_bays = _select_subtree(racks, key, attempt)
        return coalesce(selected_shard, _select_subtree(rack_bays, key, attempt))

    attempts = sequence(lit(1), lit(n_attempts))
    return coalesce(
        aggregate(attempts, lit(None).cast("int"), try_select_shard), lit(min(shards))
    )


def _build_subtrees(bays: Sequence[Bay], level: int) -> list[dict]:
    """Build the subtrees rooted at `level` from sorted bays. A node's seed depends only on its path."""
    nodes = []
    for path, members in groupby(bays, lambda bay: bay[:level]):
        members = list(members)
        seed = int.from_bytes(
            hashlib.sha256(json.dumps(path).encode()).digest()[:8], signed=True
        )
        shard_or_children = (
            members[0].shard
            if level == _N_LEVELS
            else _build_subtrees(members, level + 1)
        )
        nodes.append(
            {
                "seed": seed,
                "weight": float(sum(bay.weight for bay in members)),
                "below": shard_or_children,
            }
        )
    return nodes


def _select_subtree(nodes: Column, key: Column | str, attempt: Column) -> Column:
    def score_node(node: Column) -> Column:
        score = -log(hash_to_unit_interval(key, node["seed"], attempt)) / node["weight"]
        return struct(score.alias("wait"), node["below"].alias("below"))

    return array_min(transform(nodes, score_node))["below"]


def assign_shards(
    rows: DataFrame, layout: Sequence[Bay], key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, a zero-based row number per shard in pseudorandom `row_id` order.

    Rows with equal keys, including nulls, share a shard. Numbering stays distributed even when keys are skewed.
    Rows that also have equal ids get adjacent slots. All rows are preserved, and empty input gives empty output.
    Existing `shard` and `slot` columns are overwritten; other columns pass through unchanged.
    """
    return with_row_numbers(
        rows.withColumn("shard", shard_for_key(key, layout)),
        "slot",
        [row_id],
        group=col("shard"),
    )


def write_shards(
    rows: DataFrame, layout: Sequence[Bay], output_dir: str, **columns: str
) -> None:
    """Write `assign_shards` output to a new `output_dir` as Parquet partitioned by `shard`, using many tasks per shard."""
    sharded_df = assign_shards(rows, layout, **columns)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
