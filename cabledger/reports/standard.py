"""The reports that every run publishes: by day, hour, pickup location and payment type."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from cabledger.functions.numbers import percent, round_half_away
from cabledger.schema import CARD, DURATION, ORIGIN, OTHER_PAYMENT_LABEL, PAYMENT_LABELS
from cabledger.session import defaulting_to
from cabledger.sources.inline import inline_table
from cabledger.sources.scratch import cached

TOP_LOCATIONS = 20

# Maps each average in the daily summary to its source column.
DAILY_MEANS = {
    "avg_fare_amount": "fare_amount",
    "avg_trip_duration_minutes": DURATION,
    "avg_trip_distance_miles": "trip_distance",
}

_BY_DAY = ("pickup_date",)
_BY_HOUR = ("pickup_hour", "pickup_date")
_BY_LOCATION = (ORIGIN,)
_BY_PAYMENT = ("payment_type",)

# Maps each report's grouping keys to the columns it averages.
_GROUPINGS = {
    _BY_DAY: tuple(DAILY_MEANS.values()),
    _BY_HOUR: ("fare_amount",),
    _BY_LOCATION: ("fare_amount",),
    _BY_PAYMENT: ("fare_amount", "total_amount"),
}

# Placeholders for keys that a grouping does not use. GROUPING SETS would use null, which makes
# every row bypass Spark's fast aggregation hash map and is slower than separate scans.
_KEY_PLACEHOLDERS = {
    "pickup_date": date(1970, 1, 1),
    "pickup_hour": 0,
    ORIGIN: 0,
    "payment_type": 0,
}

# Without this, a cached result keeps one task per shuffle partition, regardless of its size.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


@dataclass(frozen=True)
class SharedTotals:
    """Aggregates for all four reports in one DataFrame, accepted by each in place of trips."""

    rows: DataFrame


@contextmanager
def shared_totals(trips: DataFrame) -> Iterator[SharedTotals]:
    """Yield lazily cached aggregates so that reports in the block share one scan of the trips.

    The cache holds one row per day, hour, location and payment type, regardless of trip volume.
    """
    grouping_columns = [keys + avg_columns for keys, avg_columns in _GROUPINGS.items()]

    def mask_if_unused(name: str) -> Column:
        is_used = col("grouping").isin(
            [i for i, names in enumerate(grouping_columns) if name in names]
        )
        return when(is_used, col(name)).otherwise(_KEY_PLACEHOLDERS.get(name))

    totals = (
        trips.withColumn("grouping", explode(lit(list(range(len(grouping_columns))))))
        .withColumns(
            {name: mask_if_unused(name) for names in grouping_columns for name in names}
        )
        .groupBy("grouping", *_KEY_PLACEHOLDERS)
        .agg(*_build_measures().values())
    )
    with defaulting_to(trips.sparkSession, _CACHE_SETTINGS), cached(totals):
        yield SharedTotals(totals)


def rounded_mean(column: str) -> Column:
    """Return the column's mean, rounded to two decimals for reporting."""
    return round_half_away(avg(column), 2)


def get_location_sort_order() -> list[Column]:
    """Return a deterministic sort order: trip count descending, with ties broken by lowest ID."""
    return [desc("total_trips"), asc_nulls_last("pickup_location_id")]


def aggregate_by_day(trips: DataFrame | SharedTotals) -> DataFrame:
    """Compute the unsorted daily summary. Supports streaming input."""
    totals = _aggregate_measures(trips, _BY_DAY, "total_trips", *DAILY_MEANS)
    return totals.withColumnRenamed("pickup_date", "date")


def aggregate_by_location(trips: DataFrame | SharedTotals) -> DataFrame:
    """Compute the trip count and average fare per pickup location. Supports streaming input."""
    totals = _aggregate_measures(trips, _BY_LOCATION, "total_trips", "avg_fare_amount")
    return totals.withColumnRenamed(ORIGIN, "pickup_location_id")


def daily_summary(trips: DataFrame | SharedTotals) -> DataFrame:
    """Return the trip count and average fare, duration and distance per pickup date."""
    return aggregate_by_day(trips).orderBy("date")


def hourly_demand(trips: DataFrame | SharedTotals) -> DataFrame:
    """Average the trip count and fare per hour of day, over the days with trips in that hour.

    The fare is the mean of daily means, so days are weighted equally regardless of trip volume.
    """
    return (
        _aggregate_measures(trips, _BY_HOUR, "total_trips", "unrounded_fare")
        .groupBy(col("pickup_hour").alias("hour_of_day"))
        .agg(
            rounded_mean("total_trips").alias("avg_trip_count_per_day"),
            rounded_mean("unrounded_fare").alias("avg_fare_amount"),
        )
        .orderBy("hour_of_day")
    )


def pickup_location_ranking(
    trips: DataFrame | SharedTotals, top: int = TOP_LOCATIONS
) -> DataFrame:
    """Return the ``top`` busiest pickup locations, with their average fare."""
    return aggregate_by_location(trips).orderBy(*get_location_sort_order()).limit(top)


def pickup_location_tip_pct(trips: DataFrame, top: int = TOP_LOCATIONS) -> DataFrame:
    """Compute the average tip as a percentage of fare at the ``top`` busiest pickup locations.

    Only card payments count toward the tip, since meters do not record cash tips.
    """
    card_tip_pct = when(
        col("payment_type") == CARD, percent("tip_amount", "fare_amount")
    )
    return (
        trips.groupBy(col(ORIGIN).alias("pickup_location_id"))
        .agg(count("*").alias("total_trips"), avg(card_tip_pct).alias("avg_tip_pct"))
        .orderBy(*get_location_sort_order())
        .limit(top)
    )


def payment_type_breakdown(trips: DataFrame | SharedTotals) -> DataFrame:
    """Return trips, average fare and average total per payment code, even unrecognized ones."""
    totals = _aggregate_measures(
        trips, _BY_PAYMENT, "total_trips", "avg_fare_amount", "avg_total_amount"
    )
    labels = inline_table(
        totals.sparkSession,
        list(PAYMENT_LABELS.items()),
        payment_type="bigint",
        label="string",
    )
    return (
        totals.join(broadcast(labels), "payment_type", "left")
        .select(
            col("payment_type").alias("payment_type_code"),
            coalesce("label", lit(OTHER_PAYMENT_LABEL)).alias("payment_type_label"),
            "total_trips",
            "avg_fare_amount",
            "avg_total_amount",
        )
        .orderBy(desc("total_trips"), asc_nulls_last("payment_type_code"))
    )


def _aggregate_measures(
    trips: DataFrame | SharedTotals, keys: tuple[str, ...], *measure_names: str
) -> DataFrame:
    """Aggregate the named measures by ``keys``, reusing shared totals if provided."""
    if isinstance(trips, SharedTotals):
        matches_grouping = col("grouping") == list(_GROUPINGS).index(keys)
        return trips.rows.filter(matches_grouping).select(*keys, *measure_names)
    measures = _build_measures()
    return trips.groupBy(*keys).agg(*(measures[name] for name in measure_names))


def _build_measures() -> dict[str, Column]:
    measures = {
        "total_trips": count("*"),
        **{name: rounded_mean(column) for name, column in DAILY_MEANS.items()},
        "avg_total_amount": rounded_mean("total_amount"),
        "unrounded_fare": avg("fare_amount"),
    }
    return {name: measure.alias(name) for name, measure in measures.items()}
