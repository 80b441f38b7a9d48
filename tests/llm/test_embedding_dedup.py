import numpy as np
import pytest

from fraglens.llm import embedding_dedup, queries, sql
from fraglens.llm.embedding_dedup import (
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    create_embeddings_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def make_clustered_embeddings() -> list[tuple]:
    """Generate low-dimensional vectors, so many pairs fall near the threshold and across cell boundaries.

    A third of the rows form one dense cluster.
    """
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(500, 6)) * rng.lognormal(size=(500, 1))
    vectors = np.vstack(
        [
            scattered,
            1 + 0.2 * rng.normal(size=(300, 6)),
            scattered[rng.integers(20, size=100)],
        ]
    )
    labels = rng.choice(3, len(vectors), p=[0.7, 0.2, 0.1])
    ids = rng.permutation(2000)[: len(vectors)]
    return list(
        zip(
            ids.tolist(),
            vectors.astype(np.float32).tolist(),
            labels.tolist(),
            strict=True,
        )
    )


def brute_force_dedup(rows: list[tuple], by_label: bool) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_mask = (ids[:, None] != ids) & (
        (labels[:, None] == labels) | (not by_label)
    )
    adjacency = candidate_mask & (vectors @ vectors.T >= 0.93)
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, int(degree), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(
    ("within", "n_cells", "block_size"), [("label", 25, 4096), (None, 7, 60)]
)
def test_edges_and_groups_match_brute_force(spark, within, n_cells, block_size):
    rows = make_clustered_embeddings()
    actual = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows),
        within=within,
        n_cells=n_cells,
        block_size=block_size,
    )
    assert_same_rows(actual, brute_force_dedup(rows, within is not None))


def test_dense_cluster_is_grouped_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(1)
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles
    vectors = np.vstack(
        [1 + 0.05 * rng.normal(size=(3_000, 32)), rng.normal(size=(100, 32))]
    )

    def tiles_spy(*args):
        tile_row_counts.append((tiles := original_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    df = create_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    expected = [
        (vec_id, 2_999, 0, vec_id == 0) if vec_id < 3_000 else (vec_id, 0, vec_id, True)
        for vec_id in range(len(vectors))
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(df, block_size=100)) == expected
    )
    assert tile_row_counts[0] < 2 * len(vectors)


def test_zero_reach_misses_only_cross_cell_edges(spark):
    rows = make_clustered_embeddings()
    actual_counts = dict(
        collect_sorted_rows(
            find_near_duplicate_vectors(
                create_embeddings_df(spark, rows), n_cells=7, reach=0
            ),
            "vec_id",
            "n_links",
        )
    )
    exact_counts = {
        vec_id: n_links for vec_id, n_links, *_ in brute_force_dedup(rows, False)
    }
    assert all(actual_counts[vec_id] <= exact_counts[vec_id] for vec_id in exact_counts)
    assert (
        0.3 * sum(exact_counts.values())
        < sum(actual_counts.values())
        < sum(exact_counts.values())
    )


def test_handles_invalid_vectors_nulls_and_duplicate_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 1.0, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 1.0], 1),
        (20, [1.0, 1.0], 1),
        (21, [3e30, 3e30], 1),
        (22, [-1.0, -1.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    rows += [(24, [1.0, 1.0], None), (25, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    df = with_conflicting_columns(
        create_embeddings_df(
            spark,
            rows
            + [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)],
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 22, 23, 24, 25, None]
    ]
    duplicates = [(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    assert_same_rows(
        find_near_duplicate_vectors(df, within="label"), singletons + duplicates
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(2, [1.0, 0.0], 0), (1, [1.0, 0.1], 5), (3, [0.0, 1.0], 0)]
    deduplicated = drop_near_duplicate_vectors(
        with_conflicting_columns(create_embeddings_df(spark, rows))
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert collect_sorted_rows(deduplicated, "vec_id") == [(1,), (3,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(create_embeddings_df(spark, []), within="label")
        )
        == []
    )


def test_query_matches_reference_sql(spark, tmp_path):
    create_embeddings_df(spark, make_clustered_embeddings()).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = run_sql(str(tmp_path), sql.get_query_sql("embedding_groups"))
    assert_same_rows(queries.embedding_groups(spark, str(tmp_path)), expected)
