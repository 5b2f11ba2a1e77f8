"""Rank locations by PageRank on the trip-weighted route graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from cabledger.network.graph import location_totals, route_counts
from cabledger.sources.inline import inline_table
from cabledger.sources.scratch import LoopState, materialize, materialize_with_metrics

_STEPS_PER_CHECK = 6


def flow_rank(
    trips: DataFrame, follow: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each location's PageRank score, departures and arrivals.

    ``follow`` is the damping factor: the probability of following a random outgoing trip.
    Otherwise, or if there is none, the walk teleports to a random location. Power iteration
    stops once the L1 norm of the last step's change is below ``tolerance``.
    """
    if not 0 < follow < 1:
        raise ValueError("follow must lie strictly between 0 and 1")
    routes = materialize(route_counts(trips))
    locations, location_metrics = materialize_with_metrics(
        location_totals(routes), locations=count("*")
    )
    transitions = materialize(
        _build_transitions(routes, locations, location_metrics["locations"], follow)
    )

    # The walk starts at the teleport node, so this is the distribution after its first step.
    ranks = transitions.filter(col("origin").isNull()).select(
        col("destination").alias("location_id"),
        col("chance").alias("share"),
        (col("chance") - col("destination").isNull().cast("int")).alias("change"),
    )
    loop_state = LoopState()
    while True:
        for _ in range(_STEPS_PER_CHECK):
            ranks = _power_iteration_step(ranks, transitions)
        ranks, metrics = loop_state.advance(
            ranks,
            moved=F.sum(F.abs("change")),
            landed=F.sum(
                when(col("location_id").isNotNull(), col("share")).otherwise(0)
            ),
        )
        if metrics["moved"] < tolerance:
            break
    score = (col("share") / metrics["landed"]).alias("score")
    ranked_locations = locations.join(ranks, "location_id")
    return ranked_locations.select("location_id", score, "departures", "arrivals")


def _build_transitions(
    routes: DataFrame, locations: DataFrame, num_locations: int, follow: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``origin`` to ``destination``.

    Teleports pass through a virtual node with a null ID. This needs two transitions per location
    instead of one per pair, and preserves the relative scores of the real locations.
    """
    departures = F.sum("trips").over(Window.partitionBy("origin"))
    teleport_node = lit(None).cast("bigint")
    teleport_probability = when(col("departures") > 0, 1 - follow).otherwise(1.0)
    teleport_self_loop = inline_table(
        routes.sparkSession,
        [(None, None, 1 - follow)],
        origin="bigint",
        destination="bigint",
        chance="double",
    )
    route_transitions = routes.select(
        "origin", "destination", col("trips") / departures * follow
    )
    return (
        teleport_self_loop.union(route_transitions)
        .union(locations.select("location_id", teleport_node, teleport_probability))
        .union(
            locations.select(
                teleport_node, "location_id", lit(follow / max(num_locations, 1))
            )
        )
        .hint("rebalance")
    )


def _power_iteration_step(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one iteration. The update is linear, so it also maps the last ``change`` to the next."""
    return (
        ranks.join(transitions, expr("location_id <=> origin"))
        .groupBy(expr("destination AS location_id"))
        .agg(
            expr("sum(share * chance) AS share"), expr("sum(change * chance) AS change")
        )
    )
