"""Forecast a week of hourly pickups for every location."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cabledger.functions import clock
from cabledger.operators.periods import is_delivered_on_time
from cabledger.schema import MONTH, ORIGIN, PICKUP
from cabledger.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24

# Smoothing pseudo-counts: above this many trips, a location's own data outweighs the prior.
_HOUR_PRIOR_TRIPS = 10.0
_CELL_PRIOR_TRIPS = 100.0

# Added to an hour's median when computing the burst cap, so a few trips never count as a burst.
_QUIET_MARGIN = 1.5


def forecast_week(
    trips: DataFrame,
    start_date: date,
    half_life_days: float = 56.0,
    burst_factor: float = 2.0,
) -> DataFrame:
    """Return ``forecast_trips`` and ``last_week_trips`` per location and hour.

    The forecast covers the 168 hours from ``start_date`` and uses only earlier trips, weighted by
    recency. Most locations are too sparse to estimate weekly seasonality, so each starts from its
    share of the citywide weekly profile. That baseline is adjusted by the location's hour-of-day
    and then hour-of-week factors, which shrink toward 1 when it has few trips.

    To limit the effect of one-off events and duplicate records, each hourly count is capped at
    about ``burst_factor`` times the median for that hour across all weeks, regardless of history
    length. An infinite factor disables the cap.
    """
    hourly_counts = materialize(_aggregate_hourly_history(trips, start_date))
    # Dates with only out-of-period records get no weight: they would look like low-demand days.
    service_days = (
        hourly_counts.filter("on_time")
        .select("age", "day")
        .distinct()
        .withColumn("weight", F.pow(lit(0.5), col("age") / half_life_days))
        .withColumn("weeks_observed", count("*").over(Window.partitionBy("day")))
    )
    days_observed = service_days.groupBy("day").agg(
        F.sum("weight").alias("days_observed")
    )
    # Weeks with no trips in that hour are absent and would sort last, so out of range means zero.
    median = zeroifnull(get("weeks.trips", expr("INT((weeks_observed - 1) DIV 2)")))
    cap = (median + _QUIET_MARGIN) * burst_factor
    weighted_trips = aggregate(
        "weeks", lit(0.0), lambda acc, x: acc + least(x.trips, cap) * x.weight
    )
    week_entry = when(col("weight").isNotNull(), struct("trips", "weight"))
    observed = (
        hourly_counts.join(service_days, ["age", "day"], "left")
        .groupBy("pickup_location_id", "day", "hour")
        .agg(
            sort_array(collect_list(week_entry), asc=False).alias("weeks"),
            F.max("weeks_observed").alias("weeks_observed"),
            F.sum(when(col("age") <= _DAYS_PER_WEEK, col("trips"))).alias(
                "last_week_trips"
            ),
        )
        .withColumn("seen", weighted_trips)
        .drop("weeks", "weeks_observed")
    )
    week_grid = (
        hourly_counts.select("pickup_location_id")
        .distinct()
        .withColumn("day", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1))))
        .withColumn("hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .join(observed, ["pickup_location_id", "day", "hour"], "left")
        .fillna(0, ["seen", "last_week_trips"])
    )
    start_epoch_hour = (start_date - date(1970, 1, 1)).days * _HOURS_PER_DAY
    return (
        _with_expected_trips(materialize(week_grid))
        .join(days_observed, "day", "left")
        .withColumn(
            "slot", col("day") * _HOURS_PER_DAY + col("hour") + start_epoch_hour
        )
        .select(
            "pickup_location_id",
            clock.time_bucket_start("slot", clock.HOUR).alias("hour_start"),
            "last_week_trips",
            zeroifnull(try_divide("expected", "days_observed")).alias("forecast_trips"),
        )
    )


def _aggregate_hourly_history(trips: DataFrame, start_date: date) -> DataFrame:
    """Count ``trips`` per location, ``age`` in days and ``hour``.

    ``day`` is the zero-based index of the same weekday in the forecast week.
    """
    series_keys = ("pickup_location_id", "hour")
    return (
        trips.filter(col(ORIGIN).isNotNull() & (col("pickup_date") < start_date))
        .withColumnsRenamed({ORIGIN: "pickup_location_id", "pickup_hour": "hour"})
        .groupBy(*series_keys, "pickup_date", MONTH)
        .agg(count("*").alias("trips"))
        .groupBy(*series_keys, datediff(lit(start_date), "pickup_date").alias("age"))
        .agg(
            F.sum("trips").alias("trips"),
            F.max(is_delivered_on_time()).alias("on_time"),
        )
        .withColumn("day", pmod(-col("age"), lit(_DAYS_PER_WEEK)))
    )


def _with_expected_trips(week_grid: DataFrame) -> DataFrame:
    """Add ``expected``, a smoothed version of each row's weighted trip count ``seen``."""

    def sum_over(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    location_key = "pickup_location_id"
    location_hour_keys = ("pickup_location_id", "hour")
    location_share = try_divide(
        sum_over("seen", location_key), week_grid.agg(F.sum("seen")).scalar()
    )
    hour_factor = (sum_over("seen", *location_hour_keys) + _HOUR_PRIOR_TRIPS) / (
        sum_over("like_city", *location_hour_keys) + _HOUR_PRIOR_TRIPS
    )
    hour_of_week_factor = (col("seen") + _CELL_PRIOR_TRIPS) / (
        col("own_hours") + _CELL_PRIOR_TRIPS
    )
    return (
        week_grid.withColumn("city", sum_over("seen", "day", "hour"))
        .withColumn("like_city", col("city") * location_share)
        .withColumn("own_hours", col("like_city") * hour_factor)
        .withColumn("expected", col("own_hours") * hour_of_week_factor)
    )


def with_actual_trips(
    forecast: DataFrame, trips: DataFrame, start_date: date
) -> DataFrame:
    """Join actual pickup counts to the forecast for the week from ``start_date``."""
    actuals = (
        trips.filter(
            col("pickup_date").between(
                start_date, start_date + timedelta(_DAYS_PER_WEEK - 1)
            )
        )
        .groupBy(
            col(ORIGIN).alias("pickup_location_id"),
            clock.time_bucket(PICKUP, clock.HOUR).alias("slot"),
        )
        .agg(count("*").alias("trips"))
        .withColumn("hour_start", clock.time_bucket_start("slot", clock.HOUR))
    )
    join_keys = ["pickup_location_id", "hour_start"]
    return forecast.join(actuals, join_keys, "left").select(
        *join_keys,
        zeroifnull("trips").alias("actual_trips"),
        "last_week_trips",
        "forecast_trips"
    )
