"""Connected components, computed on an edge DataFrame or in memory within one task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from cabledger.sources.scratch import LoopState


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node of a two-column edge list.

    The root is the smallest node of the component. Each iteration reattaches a node's other edges
    to its smallest neighbour (hooking), then applies one step of pointer jumping, as in the star
    algorithms of Kiveris et al. The edge count never grows, path lengths halve per iteration, and
    high-degree nodes only go through partial aggregates and joins that Spark can split for skew.
    """
    src, dst = edge_list.columns
    oriented_edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edge_state = LoopState()
    neighbour_state = LoopState()
    edges, metrics = edge_state.advance(
        oriented_edges.filter("node > root"), moved=count("*")
    )
    while metrics["moved"]:
        min_neighbours, _ = neighbour_state.advance(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        is_reattached = col("root") != col("lowest")
        hooked_edges = edges.join(min_neighbours, "node").select(
            when(is_reattached, col("root")).otherwise(col("node")).alias("node"),
            col("lowest").alias("root"),
            is_reattached.alias("moved"),
        )
        shortcut_edges = (
            hooked_edges.join(
                min_neighbours.withColumnRenamed("node", "root"), "root", "left"
            )
            .groupBy("node", coalesce("lowest", "root").alias("root"))
            .agg(F.max(col("moved") | col("lowest").isNotNull()).alias("moved"))
        )
        edges, metrics = edge_state.advance(shortcut_edges, moved=count_if("moved"))
    return edges.select("node", "root")


def label_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the root of its component as ``group``."""
    members = connected_components(edge_list).toDF("node", "group")
    return members.union(members.select(col("group").alias("node"), "group").distinct())


def union(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges in place to a union-find forest; ``roots[i]`` is its component's smallest index."""
    while (unmerged := np.flatnonzero(roots[src] != roots[dst])).size:
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
