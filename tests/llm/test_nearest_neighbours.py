import numpy as np
import pytest

from fraglens.llm import nearest_neighbours, queries
from fraglens.llm.nearest_neighbours import (
    GraphIndex,
    build_index,
    exhaustive_search,
    recall,
    search,
)
from fraglens.llm.proximity_graph import robust_prune
from tests.llm.support import create_embeddings_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def make_point_cloud(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(6000, 32))
    distributions = {
        "shapeless": noise,
        "unequal_lengths": noise * rng.lognormal(0, 0.5, (len(noise), 1)),
        "clusters": rng.normal(size=(30, 32))[rng.integers(30, size=len(noise))]
        + 0.2 * noise,
        "one_clump": np.where(
            rng.random((len(noise), 1)) < 1 / 3, 1 + 0.05 * noise, noise
        ),
    }
    return distributions[kind].astype(np.float32)


def points_to_df(spark, points: np.ndarray):
    return create_embeddings_df(
        spark, [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    )


def brute_force_knn(points: np.ndarray, k: int = 20) -> list[tuple]:
    points_f64, result = points.astype(float), []
    for query_id in range(0, len(points), 20):
        scores = (points_f64 * points_f64[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        result += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return result


@pytest.mark.parametrize(
    "kind", ["shapeless", "unequal_lengths", "clusters", "one_clump"]
)
def test_recall_against_brute_force(spark, kind):
    points = make_point_cloud(kind)
    embeddings_df = points_to_df(spark, points)
    actual = collect_sorted_rows(
        search(build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"))
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(points)
    }
    hits = [
        (score, expected[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in expected
    ]
    assert len(actual) == len(expected)
    assert len(hits) >= 0.95 * len(expected)
    np.testing.assert_allclose(*zip(*hits), rtol=1e-12)


def test_duplicate_vectors_break_ties_by_id_across_shards_and_query_blocks(
    spark, monkeypatch, output
):
    monkeypatch.setattr(nearest_neighbours, "QUERIES_PER_BLOCK", 7)
    points = make_point_cloud("shapeless")[:600]
    points[::3] = points[0]
    embeddings_df = points_to_df(spark, points)
    build_index(embeddings_df, shard_size=100).nodes.write.parquet(output)
    index = GraphIndex.of(spark.read.parquet(output))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")

    assert sorted(
        vec_id
        for (vec_ids,) in collect_sorted_rows(index.nodes, "vec_ids")
        for vec_id in vec_ids
    ) == list(range(600))
    actual_df = search(index, queries_df)
    expected_df = exhaustive_search(index, queries_df)
    assert_same_rows(expected_df, brute_force_knn(points))
    assert_same_rows(actual_df, expected_df)
    assert recall(actual_df.filter("rank <= 15"), expected_df) == pytest.approx(0.75)


def test_robust_prune_prefers_diverse_over_occluded_neighbours():
    angles = np.radians([0, 10, 12, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 0, 1, 1]]), 3, 1.2
    ).tolist() == [[1, 3, 0]]
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 0, 1, 1]]), 3, 10
    ).tolist() == [[1, 3, 2]]


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *[(20, [1.0, 0.0], None)] * 2,
        (21, [2.0, 1.0], 1),
        (22, [-1.0, 4.0], 1),
        (None, [9.0, 9.0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(
            spark, rows + [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
        )
    )
    expected = [
        (20, 1, 21, 2),
        (20, 2, 22, -1),
        (21, 1, 20, 2),
        (21, 2, 22, 2),
        (22, 1, 21, 2),
        (22, 2, 20, -1),
    ]
    assert (
        collect_sorted_rows(search(build_index(embeddings_df), embeddings_df))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert collect_sorted_rows(search(build_index(embeddings_df), embeddings_df)) == []


def test_recall_on_sample_embeddings(spark, data_root):
    tables = str(data_root / "sf0.1")
    points = np.array(
        [
            point
            for _, point in collect_sorted_rows(
                queries.read(spark, tables, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    expected = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(points)
    }
    assert len(
        expected
        & set(
            collect_sorted_rows(
                queries.nearest_vectors(spark, tables), "query_id", "vec_id"
            )
        )
    ) >= 0.95 * len(expected)
