"""Approximate maximum inner product search over a sharded index of robust-pruned directed graphs.

Vectors are hash-partitioned into shards by id, and each shard's graph is built by a single task. Queries are
grouped into blocks. A beam search runs for every block on every shard, and the per-shard top results are merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fraglens.llm.arrays import RaggedArray, mix64, lengths_to_offsets, concat_ranges
from fraglens.llm.proximity_graph import MAX_QUERIES_PER_BATCH, beam_search, build_graph
from fraglens.llm.vectors import (
    as_matrix,
    get_most_common_dimension,
    is_valid_vector,
    normalize_rows,
)
from fraglens.workspace import stage_table

N_NEIGHBOURS = 20
SHARD_SIZE = 8192
MIN_SHARDS = 4
DEGREE = 32
BUILD_BEAM_WIDTH = 64
RELAXATION = 1.2
SEARCH_BEAM_WIDTH = 128
QUERIES_PER_BLOCK = 16_384

_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded proximity graph index.

    `nodes` has one row per distinct vector in each shard: `shard`, `node`, `vec_ids`, `edges` and `embedding`.
    """

    nodes: DataFrame
    n_shards: int
    dimension: int

    @classmethod
    def of(cls, nodes: DataFrame) -> Self:
        """Restore an index from its previously saved `nodes`."""
        max_shard, dimension = nodes.agg(
            F.max("shard"), F.max(size("embedding"))
        ).first()
        return cls(nodes, (max_shard or 0) + 1, dimension or 0)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))


def build_index(
    vectors: DataFrame,
    shard_size: int = SHARD_SIZE,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
    relaxation: float = RELAXATION,
) -> GraphIndex:
    """Index each row's `embedding` by its integer `vec_id`. Larger shards use more memory but are faster to search.

    Rows are skipped if the id is null, or if the vector is null, zero, non-finite, contains a null, or does not
    have the most common dimension. Rows are deduplicated, and identical vectors in a shard share a node. Other
    columns are ignored. Empty input gives an index that returns no results.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension, n_rows = get_most_common_dimension(valid_df)
    n_shards = max(math.ceil(n_rows / shard_size), MIN_SHARDS)
    schema = StructType.fromDDL(
        "shard int, node int, vec_ids array<bigint>, edges array<int>"
    )
    nodes_df = (
        valid_df.filter(size("embedding") == dimension)
        .withColumn("shard", pmod(xxhash64("vec_id"), lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard(shard, degree, beam_width, relaxation),
            schema.add(valid_df.schema["embedding"]),
        )
    )
    return GraphIndex(stage_table(nodes_df), n_shards, dimension)


def _build_shard(
    rows: pa.Table, degree: int, beam_width: int, relaxation: float
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = as_matrix(rows["embedding"])
    _, unique_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    ids_by_vector = RaggedArray(
        ids[np.argsort(inverse_idx, kind="stable")],
        lengths_to_offsets(np.bincount(inverse_idx)),
    )
    unit_vectors = normalize_rows(vectors[unique_idx])
    # High-norm vectors score best for most queries, so put them first as entry points. Shuffle those of similar norm.
    log_norms = np.log((vectors[unique_idx] * unit_vectors).sum(axis=1)).round(2)
    order = np.lexsort((mix64(ids[unique_idx].view(np.uint64)), -log_norms))
    edges = build_graph(
        unit_vectors[order].astype(np.float32), degree, beam_width, relaxation
    )
    return pa.table(
        {
            "shard": rows["shard"][: len(order)],
            "node": np.arange(len(order), dtype=np.int32),
            "vec_ids": ids_by_vector.take(order).to_lists(),
            "edges": RaggedArray(
                edges.ravel(), np.arange(len(edges) + 1) * edges.shape[1]
            ).to_lists(),
            "embedding": rows["embedding"].take(unique_idx[order]),
        }
    )


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int = N_NEIGHBOURS,
    beam_width: int = SEARCH_BEAM_WIDTH,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    Queries need a `vec_id` and an `embedding`, and are filtered as in `build_index`. A query's own id is excluded
    from its results. The score is the double-precision inner product of the original vectors, with ties broken by
    the smaller id. Queries with the same id share one ranking.
    """
    return _search_all_shards(
        index, queries, k, partial(_make_beam_searcher, max(beam_width, 2 * k))
    )


def exhaustive_search(
    index: GraphIndex, queries: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return the exact results that `search` approximates, by comparing each query with every vector."""
    return _search_all_shards(
        index, queries, k, partial(_make_brute_force_searcher, 2 * k + 1)
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `exhaustive_search` rows that `search` also returned, or 1 if there is no ground truth."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth.select(*join_keys).join(
        results.select(*join_keys, lit(1.0).alias("is_found")), join_keys, "left"
    )
    return joined_df.agg(coalesce(avg(zeroifnull("is_found")), lit(1.0))).first()[0]


def _make_beam_searcher(
    width: int, nodes: pa.Table, vectors: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    edges = as_matrix(nodes["edges"], np.int32)
    return lambda queries: beam_search(
        points, edges, normalize_rows(queries).astype(np.float32), width
    ).nodes


def _make_brute_force_searcher(
    width: int, nodes: pa.Table, vectors: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    ids = RaggedArray.from_lists(nodes["vec_ids"].combine_chunks())
    id_order = np.argsort(ids.values[ids.offsets[:-1]])
    return lambda queries: id_order[
        np.argsort(-queries @ vectors[id_order].T, axis=1, kind="stable")[:, :width]
    ]


def _search_all_shards(
    index: GraphIndex, queries: DataFrame, k: int, searcher_factory: Callable
) -> DataFrame:
    queries = stage_table(
        _filter_valid_vectors(queries)
        .filter(size("embedding") == index.dimension)
        .distinct()
    )
    n_blocks = max(math.ceil(queries.count() / QUERIES_PER_BLOCK), 1)
    n_cogroups = n_blocks * index.n_shards

    # The cogroup key `visit` is `shard * n_blocks + block`, which pairs one query block with one shard.
    first_key = col("shard").cast("bigint") * n_blocks
    shards_df = index.nodes.withColumn(
        "visit", explode(sequence(first_key, first_key + n_blocks - 1))
    )
    block_id = pmod(xxhash64("vec_id"), lit(n_blocks))
    blocks_df = queries.withColumn(
        "visit", explode(sequence(block_id, lit(n_cogroups - 1), lit(n_blocks)))
    )
    shard_results_df = (
        shards_df.groupBy("visit")
        .cogroup(blocks_df.groupBy("visit"))
        .applyInArrow(
            lambda nodes, block: _search_shard(nodes, block, k, searcher_factory),
            _SEARCH_RESULT_SCHEMA,
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shard_results_df.select(
            "query_id", inline(arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, searcher_factory: Callable
) -> pa.Table:
    """Rerank each query's candidate nodes and return the top `k` `vec_ids` with their exact `scores`."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_ids": pa.list_(pa.int64()),
            "scores": pa.list_(pa.float64()),
        }
    )
    if not len(nodes) or not len(queries):
        return schema.empty_table()
    nodes = nodes.sort_by("node")
    vectors = as_matrix(nodes["embedding"])
    ids = RaggedArray.from_lists(nodes["vec_ids"].combine_chunks())
    # A node's ids are sorted and tie on score, so only the first k + 1 matter (one may be the query's own id).
    n_ids = np.minimum(ids.lengths, k + 1)
    ids = RaggedArray(
        ids.values[concat_ranges(ids.offsets[:-1], n_ids)], lengths_to_offsets(n_ids)
    )
    find_candidates = searcher_factory(nodes, vectors)
    components = np.ascontiguousarray(vectors.T)

    results = []
    for batch in queries.to_batches(MAX_QUERIES_PER_BATCH):
        query_vectors = as_matrix(batch["embedding"])
        candidates = np.sort(find_candidates(query_vectors), axis=1)
        query_idx, candidate_idx = np.nonzero(np.diff(candidates, axis=1, prepend=-1))
        node_idx = candidates[query_idx, candidate_idx]
        # Sum the products in a fixed order so that identical vectors get identical scores in every shard.
        scores = sum(
            q[query_idx] * v[node_idx]
            for q, v in zip(query_vectors.T, components, strict=True)
        )

        candidate_ids = ids.take(node_idx)
        query_idx, scores, vec_ids = (
            np.repeat(query_idx, candidate_ids.lengths),
            np.repeat(scores, candidate_ids.lengths),
            candidate_ids.values,
        )
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[vec_ids[order] != batch["vec_id"].to_numpy()[query_idx[order]]]
        n_found = np.bincount(query_idx[order], minlength=len(batch))
        top_k = order[concat_ranges(0, n_found) < k]
        offsets = lengths_to_offsets(np.minimum(n_found, k))
        columns = [
            batch["vec_id"],
            RaggedArray(vec_ids[top_k], offsets).to_lists(),
            RaggedArray(scores[top_k], offsets).to_lists(),
        ]
        results.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(results)
