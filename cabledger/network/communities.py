"""Detect communities: service areas with more internal trips than expected by chance.

Implements the Louvain method (Blondel et al., 2008) with parallel moves. Locations move to the
neighboring community with the largest modularity gain; then whole communities do, as the nodes
of a contracted graph. Both phases repeat until neither improves modularity.

A graph has one row per ``node``, with its ``degree``, ``community`` and adjacency list
(``links``), so an iteration needs no join. Each edge is listed at both endpoints, and every node
has a self-loop, possibly of weight 0.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct

from cabledger.network.graph import route_counts, explode_route_endpoints
from cabledger.sources.scratch import LoopState, materialize_with_metrics

# Gains below this are rounding error. All merges that gain more are applied, so the final
# modularity cannot be negative.
_GAIN_TOLERANCE = 1e-12

# Find each node's best move by message passing: every node sends its community to its neighbors.
# "pull" is a node's edge weight to a community minus the weight expected by chance. The self-loop
# identifies the node's current community.
_BEST_MOVES_SQL = """
WITH placed AS (SELECT *, sum(degree) OVER (PARTITION BY community) AS volume FROM {nodes}),
told AS (
    SELECT neighbor AS node, sum(weight) AS degree,
        collect_list(struct(node AS neighbor, weight, community, volume)) AS news
    FROM (SELECT node, community, volume, inline(links) FROM placed)
    GROUP BY neighbor
),
pulls AS (
    SELECT node, degree,
        collect_list(struct(neighbor, weight)) AS links,
        struct(community AS neighbor, sum(weight) AS weight) AS community_link,
        bool_or(node = neighbor) AS is_home,
        sum(IF(node = neighbor, weight, 0)) AS loop,
        struct(sum(weight) - degree / {trip_ends} * volume AS pull, volume, community) AS choice
    FROM (SELECT node, degree, inline(news) FROM told)
    GROUP BY node, degree, community, volume
),
choices AS (
    SELECT node, degree,
        flatten(collect_list(links)) AS links,
        collect_list(community_link) AS community_links,
        sum(loop) - degree / {trip_ends} * degree AS pull_on_itself,
        max(choice) FILTER (WHERE is_home) AS home,
        max(choice) FILTER (WHERE NOT is_home) AS best
    FROM pulls
    GROUP BY node, degree
)
SELECT node, degree, links, community_links, home.community, best.community AS target,
    home.pull / {trip_ends} AS modularity,
    (best.pull - home.pull + pull_on_itself) * 2 / {trip_ends} AS gain
FROM choices
"""

# Apply the moves that are safe in parallel. A community either loses or gains nodes, as decided by
# the best move involving it. Two moves then conflict only if they share a source or a target, with
# a penalty bounded by the product of their degrees. A move is applied if its gain exceeds that.
_SAFE_MOVES_SQL = """
WITH ends AS (
    SELECT node, degree, community, target, gain,
        stack(2, community, false, links, coalesce(target, community), true, NULL)
            AS (place, is_arrival, links)
    FROM {nodes}
),
judged AS (
    SELECT *, is_arrival = first(is_arrival) OVER by_gain AS fits,
        IF(
            is_arrival,
            sum(IF(is_arrival, degree, 0)) OVER by_gain,
            sum(IF(is_arrival, 0, degree)) OVER by_gain
        ) - degree AS crowd
    FROM ends
    WINDOW by_gain AS (PARTITION BY place ORDER BY gain DESC, degree, node, is_arrival)
)
SELECT node, degree, flatten(collect_list(links)) AS links,
    IF(
        bool_and(fits) AND gain - 2 * degree / {trip_ends} * sum(crowd) / {trip_ends} > {noise},
        target,
        community
    ) AS community
FROM judged
GROUP BY node, degree, community, target, gain
"""


class _CommunityAssignment(NamedTuple):
    """Nodes with their communities, the resulting modularity, and whether any node moved."""

    nodes: DataFrame
    modularity: float
    moved: bool


def communities(trips: DataFrame, min_gain: float = 2e-4) -> DataFrame:
    """Return each location's community ID (its smallest location ID) and the overall modularity.

    At convergence, no location move gains more than ``min_gain`` and no merge improves modularity.
    """
    self_loop_expr = "stack(2, neighbor, trips, location_id, 0L) AS (neighbor, weight)"
    endpoints = explode_route_endpoints(route_counts(trips, within_location=False))
    graph, metrics = materialize_with_metrics(
        _init_singleton_communities(
            endpoints.selectExpr("location_id AS node", self_loop_expr)
        ),
        trip_ends=F.sum("degree"),
    )
    total_degree = metrics["trip_ends"] or 1
    fine_state = LoopState()
    coarse_state = LoopState()
    fine = _optimize_modularity(graph, total_degree, min_gain, fine_state)
    while True:
        contracted = fine.nodes.selectExpr(
            "community AS node", "inline(community_links)"
        )
        coarse = _optimize_modularity(
            _init_singleton_communities(contracted),
            total_degree,
            _GAIN_TOLERANCE,
            coarse_state,
        )
        if coarse.moved:
            merge_mapping = coarse.nodes.selectExpr("node AS part", "community")
            merged = fine.nodes.withColumnRenamed("community", "part").join(
                merge_mapping, "part"
            )
            fine = _optimize_modularity(merged, total_degree, min_gain, fine_state)
        if not (coarse.moved and fine.moved):
            break
    return fine.nodes.select(
        col("node").alias("location_id"),
        F.min("node").over(Window.partitionBy("community")).alias("community_id"),
        lit(max(fine.modularity, 0.0)).alias("modularity"),
    )


def _optimize_modularity(
    nodes: DataFrame, total_degree: int, min_gain: float, loop_state: LoopState
) -> _CommunityAssignment:
    """Move nodes between communities until no move gains more than ``min_gain``.

    The best move overall is always safe, so every iteration raises modularity and the loop
    terminates.
    """
    spark, moved = nodes.sparkSession, False
    while True:
        nodes, metrics = loop_state.advance(
            spark.sql(_BEST_MOVES_SQL, nodes=nodes, trip_ends=total_degree),
            modularity=expr("zeroifnull(sum(modularity))"),
            best_gain=expr("zeroifnull(max(gain))"),
        )
        if metrics["best_gain"] <= max(min_gain, _GAIN_TOLERANCE):
            return _CommunityAssignment(nodes, metrics["modularity"], moved)
        nodes = spark.sql(
            _SAFE_MOVES_SQL, nodes=nodes, trip_ends=total_degree, noise=_GAIN_TOLERANCE
        )
        moved = True


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    """Build a graph with one community per node from ``(node, neighbor, weight)`` edges."""
    adjacency_list = collect_list(struct("neighbor", "weight"))
    return (
        edges.groupBy("node", "neighbor")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("degree"), adjacency_list.alias("links"))
        .withColumn("community", col("node"))
    )
