"""Origin-destination reports by location and by borough."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cabledger.functions.numbers import percent
from cabledger.operators.cumulative import quantile_of_counts
from cabledger.operators.zones import with_zone
from cabledger.schema import DESTINATION, DURATION, ORIGIN, ROUTE

TRAVEL_TIME_PERCENTILES = {"median_minutes": 50, "p90_minutes": 90}


def route_matrix(
    trips: DataFrame, percentiles: Mapping[str, int] = TRAVEL_TIME_PERCENTILES
) -> DataFrame:
    """Compute the trip count, average fare and exact duration percentiles per route.

    Clean durations are whole minutes up to the duration limit, so pre-aggregating by duration
    bounds the number of rows to sort, even for the busiest route.
    """
    route_window = Window.partitionBy(*ROUTE)
    return (
        trips.groupBy(*ROUTE, DURATION)
        .agg(count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
        .withColumn(
            "running_trips", F.sum("trips").over(route_window.orderBy(DURATION))
        )
        .withColumn("all_trips", F.sum("trips").over(route_window))
        .groupBy(*ROUTE)
        .agg(
            F.sum("trips").alias("total_trips"),
            (F.sum("fares") / F.sum("trips")).alias("avg_fare_amount"),
            *(
                quantile_of_counts(DURATION, percentiles[name]).alias(name)
                for name in percentiles
            ),
        )
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, fares and airport traffic by pickup and dropoff borough.

    Trips are aggregated by route before the zone lookup join. Unmatched locations are retained.
    """
    routes = trips.groupBy(*ROUTE).agg(
        count("*").alias("trips"), F.sum("fare_amount").alias("fares")
    )
    routes = with_zone(routes, zones, ORIGIN, "pickup_")
    routes = with_zone(routes, zones, DESTINATION, "dropoff_")
    is_airport = col("pickup_is_airport") | col("dropoff_is_airport")
    is_unlisted = ~(col("pickup_is_listed") & col("dropoff_is_listed"))
    borough_pickups = F.sum("total_trips").over(Window.partitionBy("pickup_borough"))
    return (
        routes.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.sum("fares").alias("fares"),
            F.sum(when(is_airport, col("trips")).otherwise(0)).alias("airport_trips"),
            F.sum(when(is_unlisted, col("trips")).otherwise(0)).alias("unlisted_trips"),
        )
        .select(
            "pickup_borough",
            "dropoff_borough",
            "total_trips",
            percent("total_trips", borough_pickups).alias("share_pct"),
            (col("fares") / col("total_trips")).alias("avg_fare_amount"),
            "airport_trips",
            "unlisted_trips",
        )
    )
