"""Fit a known route matrix to new pickup and dropoff totals (iterative proportional fitting)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cabledger.network.graph import location_totals, route_counts
from cabledger.schema import DESTINATION, ORIGIN
from cabledger.sources.scratch import LoopState, materialize

_PASSES_PER_CHECKPOINT = 4


def balance_routes(
    base_trips: DataFrame, target_trips: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Scale the route counts of ``base_trips`` toward the location totals of ``target_trips``.

    Each iteration matches pickups and then dropoffs. Only routes in ``base_trips`` are returned.
    """
    totals = materialize(location_totals(route_counts(target_trips)))
    pickups = totals.select(col("location_id").alias("origin"), "departures")
    dropoffs = totals.select(col("location_id").alias("destination"), "arrivals")
    routes = (
        route_counts(base_trips)
        .join(pickups, "origin", "left")
        .join(dropoffs, "destination", "left")
        .fillna(0, ["departures", "arrivals"])
        .withColumn("balanced_trips", col("trips").cast("double"))
    )
    loop_state = LoopState()
    for iteration in range(num_iterations):
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            routes, _ = loop_state.advance(routes)
        routes = _scale_to_target(
            _scale_to_target(routes, "origin", "departures"), "destination", "arrivals"
        )
    return routes.select(
        col("origin").alias(ORIGIN),
        col("destination").alias(DESTINATION),
        col("trips").alias("base_trips"),
        "balanced_trips",
    )


def _scale_to_target(
    routes: DataFrame, endpoint_col: str, target_col: str
) -> DataFrame:
    """Scale each ``endpoint_col`` group to sum to ``target_col``. All-zero groups stay zero."""
    share = f"try_divide(balanced_trips, sum(balanced_trips) OVER (PARTITION BY {endpoint_col}))"
    return routes.withColumn(
        "balanced_trips", expr(f"coalesce({share}, 0D) * {target_col}")
    )
