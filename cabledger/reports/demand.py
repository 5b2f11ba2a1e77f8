"""Demand reports by time and location: weekly patterns, trends, rankings and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    lit,
    rank,
    row_number,
    sequence,
    sqrt,
    trunc,
    try_divide,
    weekday,
    when,
)

from cabledger.functions.numbers import percent
from cabledger.operators.periods import is_delivered_on_time, month_sequence
from cabledger.operators.zones import with_zone
from cabledger.reports.standard import TOP_LOCATIONS, get_location_sort_order
from cabledger.schema import MONTH, ORIGIN
from cabledger.sources.scratch import materialize

WEEK_DAYS = 7
DAY_HOURS = 24


def top_zones_by_hour(
    trips: DataFrame, zones: DataFrame, top: int = TOP_LOCATIONS
) -> DataFrame:
    """Return the ``top`` busiest pickup locations per hour of day, with zone name and share."""
    hour_window = Window.partitionBy("hour_of_day")
    top_locations = (
        trips.groupBy(
            col("pickup_hour").alias("hour_of_day"),
            col(ORIGIN).alias("pickup_location_id"),
        )
        .agg(count("*").alias("total_trips"))
        .withColumn(
            "share_pct", percent("total_trips", F.sum("total_trips").over(hour_window))
        )
        .withColumn(
            "position",
            row_number().over(hour_window.orderBy(*get_location_sort_order())),
        )
        .filter(col("position") <= top)
    )
    return with_zone(top_locations, zones, "pickup_location_id").select(
        "hour_of_day",
        "position",
        "pickup_location_id",
        "zone_name",
        "total_trips",
        "share_pct",
    )


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Compute average demand for each of the week's 168 hours (weekday 1 is Monday).

    Averages are taken over service days, i.e. dates with at least one record delivered on time.
    Hours without trips count as zero, and all other dates are excluded.
    """
    day_window = Window.partitionBy("pickup_date")
    weekday_window = Window.partitionBy("weekday")
    hourly_totals = (
        trips.groupBy("pickup_date", col("pickup_hour").alias("hour_of_day"), MONTH)
        .agg(count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
        .withColumn("served", F.max(is_delivered_on_time()).over(day_window))
        .withColumn("row_of_day", row_number().over(day_window.orderBy(MONTH)))
        .filter("served")
        .select(
            (weekday("pickup_date") + 1).alias("weekday"),
            "hour_of_day",
            "trips",
            "fares",
            (col("row_of_day") == 1).alias("opens_day"),
        )
    )
    hour_spine = trips.sparkSession.range(
        0, WEEK_DAYS * DAY_HOURS, numPartitions=1
    ).select(
        (col("id") / DAY_HOURS + 1).cast("int").alias("weekday"),
        (col("id") % DAY_HOURS).cast("int").alias("hour_of_day"),
        lit(0).alias("trips"),
    )
    return (
        hourly_totals.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("weekday", "hour_of_day")
        .agg(
            count_if("opens_day").alias("days_opened"),
            F.sum("trips").alias("total_trips"),
            F.sum("fares").alias("fares"),
        )
        .withColumn("service_days", F.sum("days_opened").over(weekday_window))
        .select(
            "weekday",
            "hour_of_day",
            "service_days",
            "total_trips",
            try_divide("total_trips", "service_days").alias("avg_trips_per_day"),
            try_divide("fares", "total_trips").alias("avg_fare_amount"),
        )
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips, 7-day moving average, week-over-week change and month-to-date total.

    Each daily count is exploded onto the next seven dates to avoid sorting all dates in one task.
    """
    day_offset = col("age")
    month_to_date_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    return (
        trips.groupBy("pickup_date")
        .agg(count("*").alias("trips"))
        .withColumn("age", explode(sequence(lit(0), lit(WEEK_DAYS))))
        .groupBy(date_add("pickup_date", day_offset).alias("date"))
        .agg(
            F.sum(when(day_offset == 0, col("trips"))).alias("total_trips"),
            F.sum(when(day_offset < WEEK_DAYS, col("trips"))).alias("past_week"),
            F.sum(when(day_offset == WEEK_DAYS, col("trips"))).alias("week_before"),
        )
        .filter(col("total_trips").isNotNull())
        .select(
            "date",
            "total_trips",
            (col("past_week") / WEEK_DAYS).alias("avg_trips_7d"),
            percent(col("total_trips") - col("week_before"), "week_before").alias(
                "week_change_pct"
            ),
            F.sum("total_trips")
            .over(month_to_date_window)
            .alias("month_to_date_trips"),
        )
    )


def zone_rank_changes(trips: DataFrame) -> DataFrame:
    """Rank pickup locations per source month, with the change from the previous source month."""
    ranks = materialize(
        trips.groupBy(MONTH, col(ORIGIN).alias("pickup_location_id"))
        .agg(count("*").alias("total_trips"))
        .withColumn(
            "zone_rank",
            rank().over(Window.partitionBy(MONTH).orderBy(desc("total_trips"))),
        )
    )
    location_window = Window.partitionBy("pickup_location_id").orderBy(MONTH)
    ranked_last_month = lag(MONTH).over(location_window) == col("previous_month")
    return (
        ranks.join(month_sequence(ranks), MONTH)
        .withColumn(
            "previous_rank",
            when(ranked_last_month, lag("zone_rank").over(location_window)),
        )
        .withColumn("places_gained", col("previous_rank") - col("zone_rank"))
        .drop("previous_month")
    )


def demand_spikes(
    trips: DataFrame, min_trips: int = 5, min_z_score: float = 4.0
) -> DataFrame:
    """Detect pickup spikes by z-score across service days, per location and hour of day.

    Days without pickups count as zero. The mean and standard deviation need only the number
    of such days, which avoids building the sparse grid of locations, days and hours.
    """
    hourly_counts = materialize(
        trips.groupBy(ORIGIN, "pickup_date", "pickup_hour", MONTH).agg(
            count("*").alias("trips")
        )
    )
    service_days = (
        hourly_counts.filter(is_delivered_on_time()).select("pickup_date").distinct()
    )
    series_window = Window.partitionBy("pickup_location_id", "hour_of_day")
    num_days = col("days")
    mean_trips = col("usual_trips")
    deviation = col("total_trips") - mean_trips
    sum_of_squares = (
        F.sum(deviation**2).over(series_window)
        + (num_days - count("*").over(series_window)) * mean_trips**2
    )
    return (
        hourly_counts.filter(col(ORIGIN).isNotNull())
        .join(service_days, "pickup_date", "left_semi")
        .groupBy(
            col(ORIGIN).alias("pickup_location_id"),
            col("pickup_date").alias("date"),
            col("pickup_hour").alias("hour_of_day"),
        )
        .agg(F.sum("trips").alias("total_trips"))
        .withColumn("days", service_days.agg(count("*")).scalar())
        .withColumn("usual_trips", F.sum("total_trips").over(series_window) / num_days)
        .withColumn("z_score", try_divide(deviation, sqrt(sum_of_squares / num_days)))
        .filter((col("total_trips") >= min_trips) & (col("z_score") > min_z_score))
        .drop("days")
    )
