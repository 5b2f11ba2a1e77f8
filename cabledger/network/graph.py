"""Build the route edge list used by the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, when

from cabledger.schema import DESTINATION, ORIGIN, ROUTE


def route_counts(trips: DataFrame, within_location: bool = True) -> DataFrame:
    """Count ``trips`` per ``origin`` and ``destination``, dropping trips where either is null.

    ``within_location`` controls whether self-loops (trips that end where they start) are included.
    """
    valid_trips = trips.dropna(subset=ROUTE)
    if not within_location:
        valid_trips = valid_trips.filter(col(ORIGIN) != col(DESTINATION))
    endpoints = col(ORIGIN).alias("origin"), col(DESTINATION).alias("destination")
    return valid_trips.groupBy(*endpoints).agg(count("*").alias("trips"))


def explode_route_endpoints(routes: DataFrame) -> DataFrame:
    """Return one row per endpoint: ``location_id``, ``neighbor``, ``is_departure``, ``trips``."""
    endpoints = stack(
        lit(2), "origin", "destination", lit(True), "destination", "origin", lit(False)
    )
    return routes.select(
        endpoints.alias("location_id", "neighbor", "is_departure"), "trips"
    )


def location_totals(routes: DataFrame) -> DataFrame:
    """Return total ``departures`` and ``arrivals`` for every location in ``routes``."""
    is_departure = col("is_departure")
    trip_count = col("trips")
    return (
        explode_route_endpoints(routes)
        .groupBy("location_id")
        .agg(
            F.sum(when(is_departure, trip_count).otherwise(0)).alias("departures"),
            F.sum(when(~is_departure, trip_count).otherwise(0)).alias("arrivals"),
        )
    )
