import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fraglens.llm.arrays import RaggedArray, is_ascii_space, find_runs, hash_spans
from fraglens.llm.components import connected_components, union_components
from fraglens.llm.numbering import hash_sample, with_row_numbers
from fraglens.llm.texts import blocks
from fraglens.llm.training import sample_labelled_documents
from fraglens.workspace import create_literal_df
from tests.llm.support import documents, find_connected_components
from tests.support import collect_sorted_rows


@given(st.lists(st.text("ab é\n\0", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    data = RaggedArray.from_binary(pa.array(["skipped", *texts])[1:])
    spans = find_runs(~is_ascii_space(data.values), data.offsets)
    expected = [text.encode().split() for text in texts]
    assert np.diff(spans.offsets).tolist() == list(map(len, expected))

    words = [word for text_words in expected for word in text_words]
    hashes = hash_spans(data.values, spans.starts, spans.ends).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_blocks_cover_all_rows_and_split_on_row_boundaries():
    offsets = np.cumsum([0, 0, 3, 50, 0, 4, 4, 4, 0])
    assert [(block.start, block.stop) for block in blocks(offsets, 8)] == [
        (0, 3),
        (3, 6),
        (6, 8),
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_components_matches_reference_union_find(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert union_components(np.arange(20), left, right).tolist() == list(
        find_connected_components(range(20), edges).values()
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (7000, 7000),
        (801, 800),
        (800, 801),
    ]
    actual = connected_components(
        create_literal_df(spark, [*edges, (None, 5)], "id bigint, root bigint")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_row_numbers_are_contiguous_and_independent_of_shuffle_partitions(
    spark, configure
):
    def collect_numbered_rows() -> list[tuple]:
        return collect_sorted_rows(
            with_row_numbers(
                spark.range(300), "number", ["id"], col("id") % 2, col("id") % 3
            )
        )

    rows = collect_numbered_rows()
    for group in (0, 1):
        sorted_rows = sorted(
            (row_number, row_id % 3)
            for row_id, row_number in rows
            if row_id % 2 == group
        )
        assert sorted_rows == list(enumerate([0] * 50 + [1] * 50 + [2] * 50))
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_numbered_rows() == rows


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_sorted_rows(hash_sample(spark.range(5000), "id", 40))
    assert len(sample) == 40
    assert (
        collect_sorted_rows(hash_sample(spark.range(5000).repartition(3), "id", 40))
        == sample
    )


def test_training_sample_has_one_row_per_id_with_valid_label(spark):
    docs = documents(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e"), (5, "f")],
    )
    labels = create_literal_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)],
        "doc_id long, y int",
    )
    assert collect_sorted_rows(sample_labelled_documents(docs, labels, "y", 10)) == [
        (1, 1, "a"),
        (2, 0, None),
    ]
    assert sample_labelled_documents(docs, labels, "y", 1).count() == 1
