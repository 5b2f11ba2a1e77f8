"""Shortest travel times between all pairs of locations over observed routes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cabledger.functions.numbers import integer_divide
from cabledger.reports.routes import route_matrix
from cabledger.schema import DESTINATION, ORIGIN
from cabledger.sources.scratch import LoopState, materialize

# Path cost is minutes * _UNITS_PER_MINUTE + legs, so a single min() orders by time, then legs.
_UNITS_PER_MINUTE = 1 << 27

_ENDPOINT_COLUMNS = ("origin_id", "destination_id")


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the shortest travel time, and the fewest legs that achieve it, per connected pair.

    A leg is a route with at least ``min_trips`` trips, weighted by their median duration. Each
    iteration extends only the paths found in the previous iteration by one leg (Bellman-Ford)
    and keeps the lowest-cost path per pair.
    """
    legs = materialize(
        route_matrix(
            trips.filter(col(ORIGIN) != col(DESTINATION)), {"direct_minutes": 50}
        )
        .filter(col("total_trips") >= min_trips)
        .select(
            col(ORIGIN).alias("origin_id"),
            col(DESTINATION).alias("destination_id"),
            "direct_minutes",
            (col("direct_minutes") * _UNITS_PER_MINUTE + 1).alias("cost"),
        )
    )
    paths = legs.select(*_ENDPOINT_COLUMNS, "cost")
    next_legs = paths.toDF("destination_id", "next_id", "next_cost")
    leg_count = col("cost") % _UNITS_PER_MINUTE
    loop_state = LoopState()
    for path_length in count(1):
        extended_paths = (
            paths.filter(leg_count == path_length)
            .join(next_legs, "destination_id")
            .filter(col("origin_id") != col("next_id"))
            .select("origin_id", "next_id", col("cost") + col("next_cost"))
        )
        paths, metrics = loop_state.advance(
            paths.union(extended_paths)
            .groupBy(*_ENDPOINT_COLUMNS)
            .agg(F.min("cost").alias("cost")),
            paths=count_if(leg_count > path_length),
        )
        if not metrics["paths"]:
            break
    return paths.join(legs.drop("cost"), list(_ENDPOINT_COLUMNS), "left").select(
        *_ENDPOINT_COLUMNS,
        integer_divide(col("cost"), lit(_UNITS_PER_MINUTE)).alias("minutes"),
        leg_count.cast("int").alias("legs"),
        "direct_minutes",
    )
