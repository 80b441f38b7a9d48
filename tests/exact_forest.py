"""Reference random forest with exhaustive split search, used as a baseline for the binned forests."""

import math
from typing import NamedTuple

import numpy as np


class ForestResult(NamedTuple):
    probabilities: np.ndarray
    importances: np.ndarray


def run_exact_forest(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, n_trees: int = 100
) -> ForestResult:
    rng = np.random.default_rng(0)
    n_features = x_train.shape[1]
    votes = np.zeros(len(x_test))
    gains = np.zeros((n_trees, n_features))

    def grow_tree(
        tree: int, train_idx: np.ndarray, test_idx: np.ndarray, depth: int
    ) -> None:
        candidates = (
            rng.permutation(n_features)[: math.isqrt(n_features)] if depth < 5 else []
        )
        splits = [
            (
                *_find_best_split(x_train[train_idx, feature], y_train[train_idx]),
                feature,
            )
            for feature in candidates
        ]
        gain, threshold, feature = max(splits, default=(0, 0, 0))
        if gain <= 1e-12:
            votes[test_idx] += y_train[train_idx].mean()
            return
        gains[tree, feature] += gain
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x_train[train_idx, feature], threshold)
            test_mask = compare(x_test[test_idx, feature], threshold)
            grow_tree(tree, train_idx[train_mask], test_idx[test_mask], depth + 1)

    for tree in range(n_trees):
        grow_tree(
            tree,
            rng.integers(len(y_train), size=len(y_train)),
            np.arange(len(x_test)),
            0,
        )
    return ForestResult(
        votes / n_trees, (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the largest decrease in count-weighted Gini impurity and the threshold that achieves it."""
    order = np.argsort(values)
    values = values[order]
    cum_cases = labels[order].cumsum()
    splits = np.flatnonzero(values[:-1] < values[1:])
    if not len(splits):
        return 0, 0

    def impurity(n_cases: np.ndarray, n: np.ndarray) -> np.ndarray:
        return 2 * n_cases * (n - n_cases) / n

    child_impurity = impurity(cum_cases[splits], splits + 1) + impurity(
        cum_cases[-1] - cum_cases[splits], len(values) - splits - 1
    )
    best_split = splits[child_impurity.argmin()]
    return (
        impurity(cum_cases[-1], len(values)) - child_impurity.min(),
        (values[best_split] + values[best_split + 1]) / 2,
    )
