"""Connected components of an edge list, with in-memory and distributed implementations."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tickloom.llm.joins import salted_join
from tickloom.llm.scratch import Materializer


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` and ``right[i]`` in place. ``roots`` maps each vertex to its component's smallest vertex."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("vertex"), least(src, dst).alias("leader")
    edges = df.where(src != dst).select(*endpoints, moved.alias("moved"))
    return edges.groupBy("vertex", "leader").agg(F.max("moved").alias("moved"))


def connected_components(edge_list: DataFrame, save: Materializer) -> DataFrame:
    """Map each ``vertex`` to its ``leader``, the smallest vertex of its component. Leaders themselves are omitted.

    ``edge_list`` has two columns of the same orderable type. In each iteration, a vertex keeps the edge to its smallest
    neighbour, shortcuts it by one hop (pointer jumping), and reattaches its other edges to that neighbour. The edge
    count never grows, path lengths halve, and no adjacency list is ever collected in a single task.
    """
    edges = save(_orient_edges(edge_list, *map(col, edge_list.columns), lit(True)))
    while not edges.where("moved").isEmpty():
        parents = save(edges.groupBy("vertex").agg(F.min("leader").alias("lowest")))
        hops = salted_join(edges, "vertex", parents, spread="leader")
        hops = salted_join(
            hops,
            "leader",
            parents.toDF("leader", "beyond"),
            "left",
            spread="vertex",
            counted_in=edges,
        )
        is_parent = col("leader") == col("lowest")
        src = when(is_parent, col("vertex")).otherwise(col("lowest"))
        edges = save(
            _orient_edges(
                hops,
                src,
                coalesce("beyond", "leader"),
                ~is_parent | col("beyond").isNotNull(),
            )
        )
    return edges.select("vertex", "leader")
