"""Vectorized NumPy random forest for the thousand or so small fits of a repeated cross-validation grid.

Uses the same hyperparameters as `fraglens.models.forest`. Trees are grown level by level, in batches. The
children of node n are 2n and 2n + 1, and a node that doesn't split routes all its samples to the left child.
Binned data has shape (n_features, n_samples).
"""

from typing import NamedTuple

import numpy as np

from fraglens.models.forest import MAX_BINS, MAX_DEPTH, N_TREES, features_per_split

# Trees are grown in batches small enough for their samples and histograms to fit in the CPU cache.
SAMPLES_PER_GROUP = 40_000
MAX_TREES_PER_GROUP = 20

# Multiplying a histogram by this matrix gives its cumulative sums.
_CUMULATIVE_BIN_MATRIX = np.triu(np.ones((MAX_BINS, MAX_BINS), np.float32))


class Forest(NamedTuple):
    """Each node's split feature and threshold (the last bin routed left) by level, and each leaf's case fraction."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def probabilities(self, bins: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for binned samples, averaged over all trees."""
        bins, (node, sample) = np.ascontiguousarray(bins), np.indices(
            (N_TREES, bins.shape[1]), sparse=True
        )
        for feature, threshold in zip(self.features, self.thresholds, strict=True):
            node = _route_to_child_nodes(
                bins, feature.astype(np.intp), threshold, node, sample
            )
        return _take_flat(self.leaves, node).mean(axis=0, dtype=float)


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the bin edges of each feature, padded with infinity."""
    edges = np.full((values.shape[1], MAX_BINS - 1), np.inf)
    for row, column_edges in zip(edges, map(_column_bin_edges, values.T), strict=True):
        row[: len(column_edges)] = column_edges
    return edges


def bin_features(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map `values` to bin indices."""
    columns = np.ascontiguousarray(values.T)
    bins = np.zeros(columns.shape, np.uint8)
    for edge in edges.T:
        bins += columns > edge[:, None]
    return bins


def _column_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return candidate thresholds: midpoints of adjacent distinct values, reduced to quantiles if too many."""
    sorted_values = np.sort(column)
    boundaries = np.flatnonzero(sorted_values[:-1] < sorted_values[1:])
    if len(boundaries) >= MAX_BINS:
        quantile_indices = np.searchsorted(
            boundaries, np.arange(1, MAX_BINS) * len(sorted_values) // MAX_BINS
        )
        boundaries = np.unique(
            boundaries[np.minimum(quantile_indices, len(boundaries) - 1)]
        )
    return (sorted_values[boundaries] + sorted_values[boundaries + 1]) / 2


def train_forest(bins: np.ndarray, labels: np.ndarray, seed: int) -> Forest:
    """Train a random forest on binned samples."""
    rng, bins = np.random.default_rng(seed), np.ascontiguousarray(bins)
    batch_size = min(max(SAMPLES_PER_GROUP // len(labels), 1), MAX_TREES_PER_GROUP)
    batches = [
        _grow_trees(bins, labels, min(batch_size, N_TREES - start), rng)
        for start in range(0, N_TREES, batch_size)
    ]
    features, thresholds, leaves = zip(*batches, strict=True)
    by_level = (
        [np.concatenate(level) for level in zip(*field, strict=True)]
        for field in (features, thresholds)
    )
    return Forest(*by_level, np.concatenate(leaves))


def _grow_trees(
    bins: np.ndarray, labels: np.ndarray, n_trees: int, rng: np.random.Generator
) -> Forest:
    n_features, n_samples = bins.shape
    bootstrap_indices = (
        rng.integers(n_samples, size=(n_trees, n_samples))
        + np.arange(n_trees)[:, None] * n_samples
    )
    bootstrap_counts = np.bincount(bootstrap_indices.ravel())
    in_bag = np.flatnonzero(bootstrap_counts > 0)
    node = in_bag // n_samples
    sample = in_bag - node * n_samples
    weight = _take_flat(bootstrap_counts, in_bag).astype(float)
    label = _take_flat(labels, sample)

    features, thresholds = [], []
    for depth in range(MAX_DEPTH):
        n_nodes = n_trees << depth
        candidate_features = (
            rng.random((n_nodes, n_features))
            .argsort()[:, : features_per_split(n_features)]
            .T
        )
        bin_offset = (label * n_nodes + node) * MAX_BINS
        histograms = np.empty(
            (len(candidate_features), 2 * n_nodes * MAX_BINS), np.float32
        )
        for histogram, feature in zip(histograms, candidate_features, strict=True):
            histogram[:] = np.bincount(
                bin_offset + _lookup_feature_bins(bins, feature, node, sample),
                weight,
                len(histogram),
            )
        best_candidate, threshold = _find_best_splits(histograms)
        feature = candidate_features[best_candidate, np.arange(n_nodes)]
        node = _route_to_child_nodes(bins, feature, threshold, node, sample)
        features.append(feature.astype(np.min_scalar_type(n_features)))
        thresholds.append(threshold)

    n_cases, n_total = (
        np.bincount(node, weights, n_trees << MAX_DEPTH)
        for weights in (weight * label, weight)
    )
    return Forest(
        features, thresholds, (n_cases / np.maximum(n_total, 1)).astype(np.float32)
    )


def _take_flat(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `array.flat[indices]`. Indices are always in range, and wrap mode is twice as fast as bounds checking."""
    return array.take(indices, mode="wrap")


def _lookup_feature_bins(
    bins: np.ndarray, feature_by_node: np.ndarray, node: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    return _take_flat(bins, _take_flat(feature_by_node * bins.shape[1], node) + sample)


def _route_to_child_nodes(
    bins: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    node: np.ndarray,
    sample: np.ndarray,
) -> np.ndarray:
    return (
        node
        + node
        + (
            _lookup_feature_bins(bins, feature, node, sample)
            > _take_flat(threshold, node)
        )
    )


def _find_best_splits(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node, return the candidate feature that reduces Gini impurity most and the last bin routed left.

    `histograms` has one row per candidate feature, each ordered by label, node and bin.
    """
    cumulative = (histograms.reshape(-1, MAX_BINS) @ _CUMULATIVE_BIN_MATRIX).reshape(
        len(histograms), 2, -1, MAX_BINS
    )
    n_left_cases = cumulative[:, 1]
    n_left = cumulative[:, 0] + cumulative[:, 1]
    n_cases = n_left_cases[..., -1:]
    n_total = n_left[..., -1:]
    # For two classes this is proportional to the impurity decrease; it is 0 when either child is empty.
    gain = (n_left_cases * n_total - n_cases * n_left) ** 2 / np.maximum(
        n_left * (n_total - n_left), 1
    )
    best_candidate = np.take_along_axis(gain, gain.argmax(axis=-1)[..., None], axis=-1)[
        ..., 0
    ].argmax(axis=0)

    nodes = np.arange(len(best_candidate))
    gain = gain[best_candidate, nodes]
    n_left = n_left[best_candidate, nodes]
    best_bin = gain.argmax(axis=-1)
    # Empty bins after the best one give the same split, so put the threshold in the middle of that gap.
    middle_bin = (
        best_bin + ((n_left == n_left[nodes, best_bin, None]).sum(axis=-1) - 1) // 2
    )
    return best_candidate, np.where(
        gain[nodes, best_bin] > 0, middle_bin, MAX_BINS
    ).astype(np.uint8)
