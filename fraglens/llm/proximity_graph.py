"""Proximity graph construction and batched beam search for one shard of a vector index.

The graph is built on unit vectors, for which the maximum inner product identifies the nearest neighbour. A search
may traverse it with unnormalized vectors. `edges[node]` is a node's adjacency list. Unused slots are padded with
self-loops, which the search skips like any other visited node.
"""

from functools import partial
from typing import NamedTuple

import numpy as np

# Searches start from this many leading nodes, plus the same number evenly spaced across the shard.
N_ENTRY_POINTS = 16
# Nodes form a cluster if their cosine similarity to their mean direction exceeds this threshold.
CLUSTER_COSINE_THRESHOLD = 0.8
# Number of top-scoring unexpanded nodes in the beam to expand per iteration.
STRIDE = 4
# Limit each search batch by its number of queries and by the size of its visited mask.
MAX_QUERIES_PER_BATCH = 256
MAX_VISITED_FLAGS = 1 << 24
# The first nodes expanded by a search are also neighbour candidates. They provide the graph's long-range edges.
SEARCH_PATH_LENGTH = 24


class BeamSearchResult(NamedTuple):
    """The top-scoring `nodes` and the search path (`trail`) for each query. Both may contain duplicates."""

    nodes: np.ndarray
    trail: np.ndarray


def _inner_products(batched_points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the inner products of each row's points with that row's vector."""
    return (batched_points @ vectors[:, :, None])[:, :, 0]


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, relaxation: float
) -> np.ndarray:
    """Build the graph in batches that double in size: search for candidates, prune them, and add reverse edges.

    Each node's first edge points to the next node, so every node stays reachable regardless of pruning.
    """
    nodes = np.arange(len(points), dtype=np.int32)
    # Spare slots let a node accumulate reverse edges before it has to be pruned again.
    edges = np.repeat(nodes[:, None], degree + degree // 2, axis=1)
    n_inserted = 1
    while n_inserted < len(points):
        batch = nodes[n_inserted : n_inserted + min(n_inserted, MAX_QUERIES_PER_BATCH)]
        search_result = beam_search(
            points[:n_inserted], edges, points[batch], beam_width
        )
        # The search cannot reach other nodes in this batch, which may contain an entire cluster.
        batch_neighbours = batch[
            np.argsort(-points[batch] @ points[batch].T, axis=1)[:, :degree]
        ]
        edges[batch, :degree] = robust_prune(
            points,
            batch,
            np.hstack([*search_result, batch_neighbours]),
            degree,
            relaxation,
        )
        _add_reverse_edges(points, edges, batch, degree, relaxation)
        n_inserted += len(batch)
    return np.column_stack([np.roll(nodes, -1), edges])


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    batch: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add each new node to its neighbours' adjacency lists. On overflow, prune old and new edges together."""
    sources = np.repeat(batch, degree)
    targets = edges[batch, :degree].ravel()
    order = np.flatnonzero(sources != targets)
    order = order[np.argsort(targets[order], kind="stable")]
    unique_targets, n_incoming = np.unique(targets[order], return_counts=True)
    reverse_edges = np.repeat(unique_targets[:, None], n_incoming.max(), axis=1)
    reverse_edges[np.arange(reverse_edges.shape[1]) < n_incoming[:, None]] = sources[
        order
    ]

    merged = np.hstack([edges[unique_targets], reverse_edges])
    merged = np.take_along_axis(
        merged,
        np.argsort(merged == unique_targets[:, None], axis=1, kind="stable"),
        axis=1,
    )
    n_edges = (merged != unique_targets[:, None]).sum(axis=1)
    n_slots = edges.shape[1]
    edges[unique_targets] = merged[:, :n_slots]

    # Prune rows of similar length together, so that one high-degree node doesn't increase the padding for all.
    widths = np.where(n_edges > n_slots, -(-n_edges // degree) * degree, 0)
    for width in np.unique(widths[widths > 0]):
        overflow_nodes = unique_targets[widths == width]
        edges[overflow_nodes] = overflow_nodes[:, None]
        edges[overflow_nodes, :degree] = robust_prune(
            points, overflow_nodes, merged[widths == width, :width], degree, relaxation
        )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node from its row of candidates.

    Greedily select the nearest candidate and prune all candidates closer to it than to the node. When none remain,
    reconsider the pruned candidates, excluding only those `relaxation` times closer to a selected neighbour than
    to the node.
    """
    rows = np.arange(len(nodes))
    candidate_points = points[candidates]
    dist_to_node = np.maximum(
        2 - 2 * _inner_products(candidate_points, points[nodes]), 0
    )
    dist_to_node[candidates == nodes[:, None]] = np.inf
    dist_to_selected = np.full_like(dist_to_node, np.inf)
    selected = np.repeat(nodes[:, None], degree, axis=1)
    for slot in range(degree):
        # Squared distances on the unit sphere are at most 4, so adding 8 ranks candidates that need relaxation last.
        cost = np.where(
            dist_to_selected > dist_to_node,
            dist_to_node,
            np.where(
                dist_to_selected * relaxation**2 > dist_to_node,
                dist_to_node + 8,
                np.inf,
            ),
        )
        best_idx = cost.argmin(axis=1)
        has_candidate = np.isfinite(cost[rows, best_idx])
        if not has_candidate.any():
            break
        selected[has_candidate, slot] = candidates[rows, best_idx][has_candidate]
        dist_to_selected = np.minimum(
            dist_to_selected,
            2 - 2 * _inner_products(candidate_points, candidate_points[rows, best_idx]),
        )
        dist_to_node[candidates == selected[:, slot, None]] = np.inf
    return selected


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> BeamSearchResult:
    """Search the graph by expanding the best unexpanded nodes among the top `width` visited, until none remain.

    A cluster of near-duplicates can fill the beam and evict lower-scoring nodes that lead to better results.
    Affected queries are searched a second time with that cluster excluded.
    """
    norms = np.maximum(np.linalg.norm(points, axis=1), np.finfo(np.float32).tiny)
    batch_size = max(min(MAX_QUERIES_PER_BATCH, MAX_VISITED_FLAGS // len(points)), 1)
    results = []
    search = partial(_search_batch, points, norms, edges, max(width, STRIDE))
    for batch in (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ):
        nodes, path = search(batch)
        centroids = (points[nodes] / norms[nodes][:, :, None]).mean(axis=1)
        mean_cosine = np.linalg.norm(centroids, axis=1)
        retry_nodes = nodes.copy()
        if (needs_retry := mean_cosine > CLUSTER_COSINE_THRESHOLD).any():
            retry_nodes[needs_retry] = search(
                batch[needs_retry],
                avoided=centroids[needs_retry] / mean_cosine[needs_retry, None],
            ).nodes
        results.append((np.hstack([nodes, retry_nodes]), path))
    return BeamSearchResult(*map(np.vstack, zip(*results, strict=True)))


def _search_batch(
    points: np.ndarray,
    lengths: np.ndarray,
    edges: np.ndarray,
    width: int,
    queries: np.ndarray,
    avoided: np.ndarray | None = None,
) -> BeamSearchResult:
    n_queries = len(queries)
    rows = np.arange(len(queries))[:, None]
    nodes = np.zeros((n_queries, width), np.int32)
    scores = np.full((n_queries, width), -np.inf, np.float32)
    is_open = np.zeros((n_queries, width), bool)
    is_visited = np.zeros(n_queries * len(points), bool)
    entry_points = np.append(
        np.arange(N_ENTRY_POINTS) % len(points),
        np.linspace(0, len(points) - 1, N_ENTRY_POINTS),
    )
    candidates = np.tile(entry_points.astype(np.int32), (n_queries, 1))
    path = np.zeros((n_queries, 0), np.int32)

    while True:
        candidates.sort(axis=1)
        flat_idx = rows * len(points) + candidates
        is_new = ~is_visited.take(flat_idx)
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        is_visited[flat_idx] = True
        candidate_points = points.take(candidates, axis=0)
        if avoided is not None:
            is_new &= (
                _inner_products(candidate_points, avoided)
                <= CLUSTER_COSINE_THRESHOLD * lengths[candidates]
            )
        candidate_scores = np.where(
            is_new, _inner_products(candidate_points, queries), -np.inf
        )

        nodes = np.hstack([nodes, candidates])
        scores = np.hstack([scores, candidate_scores])
        is_open = np.hstack([is_open, is_new])
        best_idx = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        nodes = nodes[rows, best_idx]
        scores = scores[rows, best_idx]
        is_open = is_open[rows, best_idx]
        if not is_open.any():
            return BeamSearchResult(
                nodes, np.pad(path, ((0, 0), (0, SEARCH_PATH_LENGTH - path.shape[1])))
            )

        expand_idx = np.argpartition(
            np.where(is_open, -scores, np.inf), STRIDE - 1, axis=1
        )[:, :STRIDE]
        is_open[rows, expand_idx] = False
        path = np.hstack([path, nodes[rows, expand_idx]])[:, :SEARCH_PATH_LENGTH]
        candidates = edges[nodes[rows, expand_idx]].reshape(n_queries, -1)
