"""Catchments: connected components formed by linking locations to their top destinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cabledger.network.graph import route_counts, explode_route_endpoints
from cabledger.sources.scratch import LoopState, materialize


def catchments(trips: DataFrame) -> DataFrame:
    """Return each location's main destination, and its catchment's smallest ID and size."""
    top_route = "min(struct(-trips, neighbor)) FILTER (WHERE is_departure)"
    edges = materialize(
        explode_route_endpoints(route_counts(trips, within_location=False))
        .groupBy("location_id")
        .agg(expr(top_route).neighbor.alias("main_destination"))
    )
    members = _with_catchment_label(edges)
    catchment_stats = members.groupBy("label").agg(
        F.min("location_id").alias("catchment_id"), count("*").alias("catchment_size")
    )
    return members.join(catchment_stats, "label").drop("label")


def _with_catchment_label(edges: DataFrame) -> DataFrame:
    """Add a ``label`` that uniquely identifies each location's catchment.

    Following main destinations leads every location in a catchment to the same cycle or sink, so
    the minimum ID in the second half of a long enough walk identifies it. Each iteration doubles
    the walk length (pointer jumping), so even a chain of a million locations takes about twenty
    iterations. The loop converges once each location has the same label as its main destination.
    """
    first_hop = "coalesce(main_destination, location_id)"
    # The "next_*" columns describe the same walk, started one hop later.
    walks = edges.selectExpr(
        "*",
        f"{first_hop} AS reached",
        "location_id AS lowest",
        f"{first_hop} AS next_lowest",
    )
    loop_state = LoopState()
    while True:
        walks, metrics = loop_state.advance(
            walks.alias("near")
            .join(walks.alias("far"), expr("near.reached = far.location_id"))
            .selectExpr(
                "near.location_id",
                "near.main_destination",
                "far.reached",
                "least(near.lowest, far.lowest) AS lowest",
                "least(near.next_lowest, far.next_lowest) AS next_lowest",
                "far.lowest AS label",
                "far.next_lowest AS next_label",
            ),
            disagreements=expr("count_if(label != next_label)"),
        )
        if not metrics["disagreements"]:
            return walks.select(*edges.columns, "label")
