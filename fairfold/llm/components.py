"""Connected components, computed in memory within one task or distributed over an edge table of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.llm.corpus import materialize_stage
from fairfold.sources.scratch import release


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of the nodes ``0 .. n_nodes - 1`` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with the smallest node it is connected to, as ``component``.

    Self-loops are ignored. Large-star and small-star steps alternate until only stars remain (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Each step is a min aggregation with a map-side combine, and
    a join of materialized tables that Spark splits when skewed, so no task collects all of a node's neighbours.
    """
    edges = materialize_stage(
        input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        min_max_exprs = F.expr("least(node, min(other)) AS component"), F.max(
            "other"
        ).alias("highest")
        nodes = materialize_stage(
            symmetric_edges.groupBy("node").agg(*min_max_exprs), like=edges
        )
        if nodes.filter("component < node AND component < highest").isEmpty():
            release(edges)
            return nodes.select("node", "component")
        large_star = edges.join(nodes, F.expr("low = node")).selectExpr(
            "high", "component AS low"
        )
        min_neighbours = materialize_stage(
            large_star.groupBy("high").agg(F.min("low").alias("lowest")), like=edges
        )
        small_star = large_star.join(min_neighbours, "high").selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )
        previous_edges = edges
        edges = materialize_stage(small_star.distinct(), like=edges)
        release(previous_edges, nodes, min_neighbours)
