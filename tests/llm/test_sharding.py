import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from fraglens.llm import queries
from fraglens.llm.sharding import (
    Bay,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

N_KEYS = 18_000


def count_shard_reassignments(
    spark, old_layout: list[Bay], new_layout: list[Bay]
) -> Counter:
    """Count the keys for each (old shard, new shard) pair when the layout changes."""
    shards_df = spark.range(N_KEYS).select(
        shard_for_key("id", old_layout), shard_for_key("id", new_layout)
    )
    return Counter(collect_sorted_rows(shards_df.toDF("before", "after")))


@pytest.mark.parametrize("n_shards", [1, 8, 15])
def test_adding_shard_moves_keys_evenly_and_only_to_new_shard(spark, n_shards):
    reassignments = count_shard_reassignments(
        spark, build_uniform_layout(n_shards), build_uniform_layout(n_shards + 1)
    )
    assert all(after in (before, n_shards) for before, after in reassignments)
    for shard in range(n_shards):
        assert reassignments[shard, shard] == pytest.approx(
            N_KEYS / (n_shards + 1), rel=0.1
        )
        assert reassignments[shard, n_shards] == pytest.approx(
            N_KEYS / (n_shards + 1) / n_shards, rel=0.4
        )


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    layout = build_uniform_layout(16)
    reweighted_layout = [
        bay._replace(weight={0: 1.5, 4: 0.5}.get(bay.shard, 1.0)) for bay in layout
    ]
    affected_shards = {
        shard
        for pair in count_shard_reassignments(spark, layout, reweighted_layout)
        if len(set(pair)) == 2
        for shard in pair
    }
    assert {layout[shard][:2] for shard in affected_shards} == {("region-0", "rack-0")}


def test_upweighted_shard_gets_proportional_share_and_keys_move_only_to_its_region(
    spark,
):
    layout = build_uniform_layout(16)
    reassignments = count_shard_reassignments(
        spark,
        layout,
        [
            bay._replace(weight=5.0) if bay.shard == 0 else bay
            for bay in reversed(layout)
        ],
    )
    assert {
        layout[after].region for before, after in reassignments if before != after
    } == {"region-0"}
    assert sum(
        count for (_, after), count in reassignments.items() if after == 0
    ) == pytest.approx(N_KEYS / 4, rel=0.05)


def test_edge_case_rows_get_contiguous_slots(spark, output):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "x" * 1_000_000),
        *((doc_id, "b") for doc_id in range(3, 60)),
    ]
    write_shards(
        with_conflicting_columns(documents(spark, rows)),
        build_uniform_layout(3),
        output,
    )
    sharded_df = spark.read.parquet(output)
    assert_conflicting_columns_preserved(sharded_df)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        documents(spark, rows)
    )
    assert len(set(collect_sorted_rows(sharded_df, "doc_id", "shard"))) == 60
    shard_sizes = Counter(
        shard for (shard,) in collect_sorted_rows(sharded_df, "shard")
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert (
        collect_sorted_rows(
            assign_shards(documents(spark, []), build_uniform_layout(3))
        )
        == []
    )


def test_hot_key_maps_to_one_shard_but_spans_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(2_000).selectExpr("id AS doc_id", "'hot' AS source")
    assignments = collect_sorted_rows(
        assign_shards(skewed_df, build_uniform_layout(8), key="source").select(
            "slot", "shard", spark_partition_id()
        )
    )
    slots, shards, partition_ids = zip(*assignments, strict=True)
    assert slots == tuple(range(2_000)) and len(set(shards)) == 1
    assert max(Counter(partition_ids).values()) < 700


def test_rejects_invalid_layouts():
    with pytest.raises(ValueError, match="1 to 16"):
        build_uniform_layout(17)
    with pytest.raises(ValueError, match="positive weight"):
        shard_for_key(
            "id",
            [Bay("north", "a", "top", None), Bay("north", "a", "bottom", 0, weight=0)],
        )


def test_shards_sample_corpus_without_python_udfs(spark, tables):
    sharded_df = queries.document_shards(spark, tables)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(sharded_df)
    )
    texts = collect_sorted_rows(
        queries.read(spark, tables, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert all(
        new_shard in (shard, 8)
        for shard, new_shard in collect_sorted_rows(sharded_df, "shard", "grown_shard")
    )
