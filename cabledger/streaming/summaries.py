"""Streaming aggregations that are updated incrementally as trips arrive.

No query uses a watermark: trips can arrive months late, and one bad meter timestamp would advance
the watermark by years. State size grows with the time range and locations, not the trip count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, row_number, window, year
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions import clock
from cabledger.operators.rules import STANDARD_RULES, Rules
from cabledger.operators.zones import with_zone
from cabledger.quality.losses import count_outcomes, with_outcome_shares
from cabledger.reports.standard import (
    TOP_LOCATIONS,
    get_location_sort_order,
    aggregate_by_day,
    aggregate_by_location,
)
from cabledger.schema import MONTH, ORIGIN, PICKUP
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.runner import make_overwrite_sink, start, make_upsert_sink

# Spark does not optimize skewed joins in streaming queries, so salt the location join key.
_LOOKUP_COPIES = 32


def daily_summary_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`track_daily_summary`."""
    return warehouse.table("live.daily_summary", "year")


def quality_counts_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`track_quality_counts`."""
    return warehouse.table("live.quality_counts")


def pickup_ranking_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`track_pickup_ranking`."""
    return warehouse.table("live.pickup_ranking")


def borough_demand_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`track_borough_demand`."""
    return warehouse.table("live.borough_demand", "month")


def track_daily_summary(
    trips: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily summary for each date present in a micro-batch of clean trips."""
    daily_df = aggregate_by_day(trips).withColumn("year", year("date").cast("string"))
    table = daily_summary_table(warehouse)
    table.create_if_absent(daily_df.schema)
    return start(
        daily_df,
        warehouse,
        "daily-summary",
        make_upsert_sink(table, ["date"]),
        "update",
        every,
    )


def track_quality_counts(
    raw: DataFrame,
    warehouse: Warehouse,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly row counts and shares for each validation outcome."""

    def with_shares(counts_df: DataFrame) -> DataFrame:
        return with_outcome_shares(counts_df, [MONTH])

    counts_df = count_outcomes(raw, [MONTH], rules)
    table = quality_counts_table(warehouse)
    table.create_if_absent(with_shares(counts_df).schema)
    sink = make_overwrite_sink(table, with_shares)
    return start(counts_df, warehouse, "quality-counts", sink, "complete", every)


def track_pickup_ranking(
    trips: DataFrame,
    warehouse: Warehouse,
    top: int = TOP_LOCATIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``top`` busiest pickup locations, re-ranked from the totals of all locations."""

    def rank_top_locations(totals_df: DataFrame) -> DataFrame:
        # The unpartitioned window only runs on the rows left after the limit.
        position = (
            row_number()
            .over(Window.orderBy(*get_location_sort_order()))
            .alias("position")
        )
        return (
            totals_df.orderBy(*get_location_sort_order())
            .limit(top)
            .select(position, "*")
        )

    totals_df = aggregate_by_location(trips)
    table = pickup_ranking_table(warehouse)
    table.create_if_absent(rank_top_locations(totals_df).schema)
    return start(
        totals_df,
        warehouse,
        "pickup-ranking",
        make_overwrite_sink(table, rank_top_locations),
        "complete",
        every,
    )


def track_borough_demand(
    trips: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    length: str = "60 minutes",
    step: str = "15 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the trip count and average fare per borough over sliding windows of pickup time."""
    demand_df = (
        with_zone(
            trips.select(ORIGIN, PICKUP, "fare_amount"),
            zones,
            ORIGIN,
            copies=_LOOKUP_COPIES,
        )
        .groupBy(window(PICKUP, length, step).start.alias("window_start"), "borough")
        .agg(
            count("*").alias("total_trips"), avg("fare_amount").alias("avg_fare_amount")
        )
        .withColumn("date", clock.date_of("window_start"))
        .withColumn("month", clock.month_label("date"))
        .drop("date")
    )
    table = borough_demand_table(warehouse)
    table.create_if_absent(demand_df.schema)
    sink = make_upsert_sink(table, ["window_start", "borough"])
    return start(demand_df, warehouse, "borough-demand", sink, "update", every)
