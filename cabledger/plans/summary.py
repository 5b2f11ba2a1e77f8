"""Maintain a daily summary incrementally, without rescanning historical trips.

Each date stores partial aggregates (count and sums) per delivery. These are additive, and averages
are computed at read time. A corrected delivery replaces only its own partial aggregates.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    map_keys,
    map_values,
    size,
    struct,
    when,
    year,
)

from cabledger.functions.hashing import checksum
from cabledger.functions.numbers import round_half_away
from cabledger.reports.standard import DAILY_MEANS
from cabledger.sources.changes import recover_pending_changes, upsert_once
from cabledger.sources.scratch import materialize_with_metrics
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse


def daily_totals_table(warehouse: Warehouse) -> Table:
    """Return the daily totals table: one row per date, with counts and sums in ``deliveries``."""
    return warehouse.table("analytics.daily_deliveries", "year")


def upsert_daily_totals(
    warehouse: Warehouse, trips: DataFrame, delivery_id: str
) -> bool:
    """Aggregate a delivery's clean trips by date and upsert the totals, with no lateness cutoff.

    ``delivery_id`` identifies the batch, for example by month. Aggregates previously stored under
    that ID are replaced. If the trips are unchanged, the call is a no-op and returns False.
    """
    table = daily_totals_table(warehouse)
    columns = list(DAILY_MEANS.values())
    partial_agg = struct(
        count("*").alias("trips"),
        checksum(columns).alias("checksum"),
        *(F.sum(column).cast("double").alias(column) for column in columns),
    )
    incoming_df = trips.groupBy(col("pickup_date").alias("date")).agg(
        create_map(lit(delivery_id), partial_agg).alias("deliveries")
    )
    metadata_cols = {
        "last_delivery": lit(delivery_id),
        "year": year("date").cast("string"),
    }
    table.create_if_absent(incoming_df.withColumns(metadata_cols).schema)
    recover_pending_changes(table)

    existing_df = table.read().select("date", col("deliveries").alias("stored"))
    new_map, old_map = (
        coalesce(name, create_map()) for name in ("deliveries", "stored")
    )
    merged_map = map_concat(
        map_filter(old_map, lambda key, _: key != delivery_id), new_map
    )
    changed_df, metrics = materialize_with_metrics(
        incoming_df.join(existing_df, "date", "full")
        .filter(
            ~new_map[delivery_id]["checksum"].eqNullSafe(
                old_map[delivery_id]["checksum"]
            )
        )
        .select("date", merged_map.alias("deliveries"))
        .withColumns(metadata_cols)
    )
    return metrics["rows"] > 0 and upsert_once(
        table, changed_df, ["date"], uuid.uuid4().hex
    )


def read_summary(warehouse: Warehouse, delivery_id: str) -> DataFrame:
    """Return the daily summary, with the latest delivery's effect on each date in ``change``."""

    def sum_field(field: str, zero: Column) -> Column:
        return aggregate(map_values("deliveries")[field], zero, lambda acc, x: acc + x)

    trip_count = sum_field("trips", expr("0L"))
    mean_exprs = (
        round_half_away(sum_field(column, lit(0.0)) / trip_count, 2).alias(name)
        for name, column in DAILY_MEANS.items()
    )
    is_only_delivery = map_keys("deliveries") == array(lit(delivery_id))
    change_type = (
        when(col("last_delivery") != delivery_id, "unchanged")
        .when(is_only_delivery, "new")
        .otherwise("amended")
    )
    daily_df = daily_totals_table(warehouse).read().filter(size("deliveries") > 0)
    return daily_df.select(
        "date",
        trip_count.alias("total_trips"),
        *mean_exprs,
        change_type.alias("change"),
    )
