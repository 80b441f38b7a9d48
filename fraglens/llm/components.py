"""Distributed connected components. No task needs to hold an entire component in memory."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from fraglens.workspace import stage_table


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root `id` to its `root`, the smallest id in its connected component.

    `raw_edges` is an undirected edge list with columns `id` and `root`, and may contain duplicates. Each iteration
    hooks nodes to their smallest neighbour and then applies pointer jumping, so path lengths shrink geometrically.
    The result of each iteration is materialized.
    """
    edges = raw_edges.select(
        greatest("id", "root").alias("id"), least("id", "root").alias("root")
    )
    edges = stage_table(edges.filter(col("id") != col("root")).distinct())
    while not _is_star_forest(edges):
        min_roots = stage_table(edges.groupBy("id").agg(F.min("root").alias("lowest")))
        edges = stage_table(
            _shortcut_roots(_hook_to_min_root(edges, min_roots), min_roots).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id has exactly one root and no root has a parent."""
    endpoints = edges.select(posexplode(array("root", "id")).alias("is_member", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_member").alias("is_member"), count("*").alias("n_edges")
    )
    return (
        node_stats.agg(
            count_if((col("is_member") == 1) & (col("n_edges") > 1))
        ).first()[0]
        == 0
    )


def _hook_to_min_root(edges: DataFrame, min_roots: DataFrame) -> DataFrame:
    """Point each id and all of its other roots to its minimum root."""
    child_id = when(col("root") == col("lowest"), col("id")).otherwise(col("root"))
    return edges.join(min_roots, "id").select(
        child_id.alias("id"), col("lowest").alias("root")
    )


def _shortcut_roots(edges: DataFrame, min_roots: DataFrame) -> DataFrame:
    """Replace each root with its own minimum root (pointer jumping).

    Because `min_roots` is materialized, Spark can split skewed join partitions when a root is a hot key.
    """
    root_parents = min_roots.withColumnRenamed("id", "root")
    return edges.join(root_parents, "root", "left").select(
        "id", coalesce("lowest", "root").alias("root")
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (`left`, `right`) pair using union-find within a single task.

    `roots` maps each row to the smallest row index in its component.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
