"""Distributed connected components over a DataFrame of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each non-root `node` and its `root`, the smallest node in its component.

    A node's parent is the smallest of its lower-valued neighbours. Each iteration redirects parent edges to the
    grandparent, and all other edges to the parents of both endpoints. Path lengths halve and the edge count never
    grows, until every component is a star. Null endpoints, self-loops and duplicate edges are ignored.
    """
    edges = input_edges.where(F.col("a") != F.col("b"))
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    )
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        )
        edges_with_parents = join_skewed(edges, parents, "high")
        edges_with_parents = join_skewed(
            edges_with_parents,
            parents.toDF("low", "low_parent"),
            "low",
            "left",
            sample_from=edges,
        )

        is_parent_edge = F.col("low") == F.col("high_parent")
        new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        new_dst = F.coalesce("low_parent", "low")
        next_edges = materialize(
            edges_with_parents.where(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("root"),
            )
            .agg(
                F.bool_or(~is_parent_edge | F.col("low_parent").isNotNull()).alias(
                    "moved"
                )
            )
        )
        if not next_edges.where("moved").count():
            return next_edges.drop("moved")
        edges = next_edges.drop("moved").toDF("high", "low")


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges within a task to at most one per node while preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    node_indices = np.arange(len(nodes))
    roots = node_indices.copy()
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return nodes[roots != node_indices], nodes[roots[roots != node_indices]]
