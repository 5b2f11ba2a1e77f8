"""Fleet reports: peak concurrency, net flow per location and wait times between trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, stack, zeroifnull

from cabledger.functions import clock
from cabledger.operators.timeline import (
    compute_daily_peak_concurrency,
    compute_waits_for_next_event,
)
from cabledger.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and when it was first reached."""
    peaks = compute_daily_peak_concurrency(
        trips, [], PICKUP, DROPOFF, slots_per_day=720
    )
    return peaks.select("date", col("peak").alias("peak_trips"), "peak_at")


def zone_peak_demand(trips: DataFrame, window_seconds: int = clock.HOUR) -> DataFrame:
    """Find the busiest sliding window per location and day, identified by its last pickup.

    Each pickup is treated as an interval of ``window_seconds``, so this is peak concurrency.
    """
    pickups = trips.filter(col(ORIGIN).isNotNull()).select(
        col(ORIGIN).alias("pickup_location_id"),
        PICKUP,
        (col(PICKUP) + clock.interval(window_seconds)).alias("expiry"),
    )
    peaks = compute_daily_peak_concurrency(
        pickups,
        ["pickup_location_id"],
        PICKUP,
        "expiry",
        slots_per_day=144,
        only_at_starts=True,
    )
    return peaks.withColumnsRenamed(
        {"starts": "total_trips", "peak": "peak_trips", "peak_at": "peak_end"}
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per location and hour, with a running total per day."""
    day_window = Window.partitionBy("location_id", clock.date_of("hour_start"))
    return (
        _explode_trip_endpoints(trips)
        .groupBy("location_id", clock.time_bucket("time", clock.HOUR).alias("hour"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .select(
            "location_id",
            clock.time_bucket_start("hour", clock.HOUR).alias("hour_start"),
            "pickups",
            "dropoffs",
            (col("dropoffs") - col("pickups")).alias("net_inflow"),
        )
        .withColumn(
            "day_balance", F.sum("net_inflow").over(day_window.orderBy("hour_start"))
        )
    )


def next_pickup_wait(trips: DataFrame, max_wait_seconds: int = clock.HOUR) -> DataFrame:
    """Compute the average wait from a dropoff to the next pickup, per location and hour of day.

    A dropoff is ``matched`` if a pickup follows at the same location within ``max_wait_seconds``.
    """
    endpoints = _explode_trip_endpoints(trips)
    matched_count = expr("sum(waiting) FILTER (WHERE wait_seconds IS NOT NULL)")
    return (
        compute_waits_for_next_event(
            endpoints, "location_id", "time", "is_pickup", max_wait_seconds
        )
        .groupBy("location_id", clock.hour_of("time").alias("hour_of_day"))
        .agg(
            F.sum("waiting").alias("dropoffs"),
            zeroifnull(matched_count).alias("matched"),
            (expr("sum(waiting * wait_seconds)") / matched_count).alias(
                "avg_wait_seconds"
            ),
        )
    )


def _explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot trips into pickup and dropoff rows in one scan, dropping null locations."""
    endpoints = stack(
        lit(2), ORIGIN, PICKUP, lit(True), DESTINATION, DROPOFF, lit(False)
    )
    return trips.select(endpoints.alias("location_id", "time", "is_pickup")).filter(
        col("location_id").isNotNull()
    )
