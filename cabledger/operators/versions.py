"""Compare, merge and deduplicate deliveries of the same trips.

All comparisons are null-safe. Every step aggregates before joining, so thousands of duplicates
of a row are collapsed before the shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cabledger.schema import MONTH, PICKUP, RIDE_COLUMNS, TRIP_COLUMNS

MERGE_KEY = (*RIDE_COLUMNS, "fare_amount")

_MASK_BITS = 64


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Return each distinct trip with its earliest source month, row count and distinct month count.

    Source months are indexed first so that each trip's set of months can be encoded as bitmasks.
    Spark can hash-aggregate these, whereas sets of strings would force it to sort all rows.
    """
    months = sorted(month for (month,) in raw.select(MONTH).distinct().collect())
    months_array = lit(months).cast("array<string>")
    month_bit = f"shiftleft(1L, number % {_MASK_BITS})"
    bit_count_exprs = (
        f"bit_count(bit_or(IF(number DIV {_MASK_BITS} = {mask_index}, {month_bit}, 0L)))"
        for mask_index in range(len(months) // _MASK_BITS + 1)
    )
    return (
        raw.withColumn(
            "number", (array_position(months_array, col(MONTH)) - 1).cast("int")
        )
        .groupBy(*TRIP_COLUMNS)
        .agg(
            months_array[F.min("number")].alias(MONTH),
            count("*").alias("copies"),
            expr(f"BIGINT({' + '.join(bit_count_exprs)}) AS months"),
        )
    )


def diff_trips(loaded: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the trips whose row counts differ between two deliveries of a month."""
    change_type = (
        when(col("loaded_copies") == 0, "added")
        .when(col("reissued_copies") == 0, "removed")
        .otherwise("recounted")
    )
    return (
        _count_copies_per_side(loaded, reissued)
        .filter(col("loaded_copies") != col("reissued_copies"))
        .withColumn("change", change_type)
    )


def build_merge_plan(loaded: DataFrame, reissued: DataFrame) -> DataFrame:
    """Deduplicate reissued trips by merge key and set ``change`` to 'matched' or 'inserted'.

    Keeps the row with the highest total, breaking ties by the highest first differing column.
    A single aggregation over both deliveries selects that row and checks if its key is loaded.
    """
    non_key_cols = [name for name in TRIP_COLUMNS if name not in MERGE_KEY]
    version = struct(col("total_amount").alias("rank"), *non_key_cols).alias("version")
    change_type = when(bool_or(isnull("version")), "matched").otherwise("inserted")
    return (
        reissued.select(*MERGE_KEY, version)
        .unionByName(loaded.select(*MERGE_KEY), allowMissingColumns=True)
        .groupBy(*_order_pickup_first(MERGE_KEY))
        .agg(F.max("version").alias("winner"), change_type.alias("change"))
        .filter(isnotnull("winner"))
        .select(*MERGE_KEY, "winner.*", "change")
    )


def apply_merge_plan(loaded: DataFrame, plan: DataFrame) -> DataFrame:
    """Upsert the trips from :func:`build_merge_plan` into ``loaded``, keeping unmatched rows."""
    unmatched_df = loaded.join(
        _prefix_plan_columns(plan), _build_merge_condition(), "left_anti"
    )
    return unmatched_df.select(*TRIP_COLUMNS).union(plan.select(*TRIP_COLUMNS))


def with_merge_outcome(raw: DataFrame, plan: DataFrame, month: str) -> DataFrame:
    """Add each raw row's ``change`` from a merge into ``month``; 'kept' for unaffected rows."""
    in_month = col(MONTH) == month
    joined_df = raw.filter(in_month).join(
        _prefix_plan_columns(plan), _build_merge_condition(), "left"
    )
    change_type = coalesce("planned_change", lit("kept")).alias("change")
    return joined_df.select(*raw.columns, change_type).union(
        raw.filter(~in_month).withColumn("change", lit("kept"))
    )


def _count_copies_per_side(loaded: DataFrame, reissued: DataFrame) -> DataFrame:
    combined_df = loaded.select(*TRIP_COLUMNS, lit(True).alias("is_loaded")).union(
        reissued.select(*TRIP_COLUMNS, lit(False))
    )
    return combined_df.groupBy(*TRIP_COLUMNS).agg(
        count_if("is_loaded").alias("loaded_copies"),
        count_if(~col("is_loaded")).alias("reissued_copies"),
    )


def _prefix_plan_columns(plan: DataFrame) -> DataFrame:
    return plan.toDF(*(f"planned_{name}" for name in plan.columns))


def _build_merge_condition() -> Column:
    """Build a null-safe join condition on the merge key.

    The plan has one row per key, so Spark can split skewed partitions on the left side.
    """
    join_keys = _order_pickup_first(MERGE_KEY)
    return reduce(
        and_, (col(name).eqNullSafe(col(f"planned_{name}")) for name in join_keys)
    )


def _order_pickup_first(columns: tuple[str, ...]) -> list[str]:
    """Put the pickup time first, since Spark sorts fastest on a high-cardinality leading key."""
    return [PICKUP, *(name for name in columns if name != PICKUP)]
