"""Dataset-level checks on loaded months: column profiles, dates, locations, totals and drift."""

from collections import defaultdict
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    trunc,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

from cabledger.functions import clock
from cabledger.functions.numbers import to_cents
from cabledger.operators.cleaning import with_derived_columns
from cabledger.operators.cumulative import with_running_totals
from cabledger.operators.periods import month_sequence
from cabledger.operators.rules import STANDARD_RULES, Rules, passes_all
from cabledger.operators.sizing import scale_parallelism_for
from cabledger.schema import CHARGE_COLUMNS, DESTINATION, DURATION, MONTH, ORIGIN
from cabledger.sources.scratch import materialize

# Measures monitored for month-over-month distribution drift, mapped to their columns.
DRIFT_MEASURES = {
    "fare_amount": "fare_amount",
    "trip_distance": "trip_distance",
    "duration": DURATION,
}


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range of each column per month.

    Ranges are doubles, with timestamps as epoch seconds, and are null for strings. Columns of the
    same type share a scan, so each is read once. The profile aggregates value counts, which are
    distributed across the cluster by value. Timestamp cardinality can approach the row count, so
    the result is materialized eagerly using fixed-size tasks.
    """
    names_by_type = defaultdict(list)
    for field in raw.drop(MONTH).schema:
        names_by_type[field.dataType].append(field.name)
    profiles = (
        _profile_columns(raw, names, data_type)
        for data_type, names in names_by_type.items()
    )
    with scale_parallelism_for(raw):
        return materialize(reduce(DataFrame.union, profiles))


def _profile_columns(
    raw: DataFrame, names: list[str], data_type: DataType
) -> DataFrame:
    return (
        _value_counts(raw, [f"`{name}`" for name in names])
        .groupBy(MONTH, "index")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(IF(value IS NULL, rows, 0)) AS null_count"),
            count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumns(
            {
                bound: _as_double(bound, data_type)
                for bound in ("min_value", "max_value")
            }
        )
        .withColumn("index", lit(names)[col("index")])
        .withColumnRenamed("index", "column_name")
    )


def _value_counts(df: DataFrame, expressions: list[str]) -> DataFrame:
    """Count ``rows`` by month, SQL expression ``index`` and the expression's ``value``."""
    stack_args = ", ".join(
        f"{index}, {expression}" for index, expression in enumerate(expressions)
    )
    return (
        df.selectExpr(
            MONTH, f"stack({len(expressions)}, {stack_args}) AS (index, value)"
        )
        .groupBy(MONTH, "index", "value")
        .agg(count("*").alias("rows"))
    )


def _as_double(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return clock.epoch_seconds(name)
    return (col(name) if isinstance(data_type, NumericType) else lit(None)).cast(
        "double"
    )


def late_and_stray_trips(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count raw and clean rows by source month and pickup month, and classify their timing."""
    pickup_month = col("pickup_month")
    timing = (
        when(pickup_month < col(MONTH), "late")
        .when(pickup_month == col(MONTH), "in_month")
        .when(pickup_month > col(MONTH), "ahead")
        .otherwise("unknown")
    )
    return (
        with_derived_columns(raw)
        .groupBy(MONTH, trunc("pickup_date", "month").alias("month_start"))
        .agg(
            count("*").alias("raw_rows"),
            count_if(passes_all(rules)).alias("clean_rows"),
        )
        .withColumn("pickup_month", clock.month_label("month_start"))
        .select(MONTH, "pickup_month", timing.alias("timing"), "raw_rows", "clean_rows")
    )


def location_coverage(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return usage counts and first and last month for each location in ``raw`` or ``zones``.

    An unlisted location that appears from a certain month onward indicates a stale lookup table.
    """
    unpivot_expr = (
        f"stack(2, {ORIGIN}, TRUE, {DESTINATION}, FALSE) AS (locationid, is_pickup)"
    )
    location_usage = (
        raw.selectExpr(MONTH, unpivot_expr)
        .groupBy("locationid", MONTH)
        .agg(
            expr("count_if(is_pickup) AS pickups"),
            expr("count_if(!is_pickup) AS dropoffs"),
        )
        .groupBy("locationid")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
        )
    )
    return (
        zones.select("locationid", "zone_name", lit(True).alias("is_listed"))
        .join(location_usage, "locationid", "full")
        .fillna({"is_listed": False, "pickups": 0, "dropoffs": 0})
        .withColumnRenamed("locationid", "location_id")
    )


def total_amount_reconciliation(raw: DataFrame) -> DataFrame:
    """Summarize mismatches between totals and the sum of their charges, per month and vendor."""
    charge_total_cents = reduce(
        add, (zeroifnull(to_cents(charge)) for charge in CHARGE_COLUMNS)
    )
    diff_cents = col("gap")
    return (
        raw.select(
            MONTH,
            "vendorid",
            (to_cents("total_amount") - charge_total_cents).alias("gap"),
        )
        .groupBy(MONTH, "vendorid")
        .agg(
            count("*").alias("row_count"),
            count_if(diff_cents.isNull()).alias("unchecked_rows"),
            count_if(diff_cents != 0).alias("mismatched_rows"),
            zeroifnull(F.sum(diff_cents)).alias("net_gap_cents"),
            zeroifnull(F.max(F.abs(diff_cents))).alias("max_gap_cents"),
        )
    )


def month_drift(trips: DataFrame) -> DataFrame:
    """Measure distribution drift in fares, distances and durations between source months.

    ``max_share_gap`` is the exact two-sample Kolmogorov-Smirnov distance to the previous month,
    computed from value counts.
    """
    measures = [f"DOUBLE({column})" for column in DRIFT_MEASURES.values()]
    with scale_parallelism_for(trips):
        counts = materialize(_value_counts(trips, measures))
    # Each month is compared twice: with the previous month and with the next.
    comparisons = (
        month_sequence(counts)
        .filter("previous_month IS NOT NULL")
        .withColumn("counted_month", explode(array(MONTH, "previous_month")))
    )
    keys = [MONTH, "measure", "previous_month"]
    paired_counts = (
        counts.withColumnRenamed(MONTH, "counted_month")
        .withColumn("measure", lit(list(DRIFT_MEASURES))[col("index")])
        .join(comparisons, "counted_month")
        .groupBy(*keys, "value")
        .agg(
            expr(f"sum(IF(counted_month = {MONTH}, rows, 0)) AS now"),
            expr("sum(IF(counted_month = previous_month, rows, 0)) AS earlier"),
        )
    )
    cdf_diff = expr("abs(running_now / all_now - running_earlier / all_earlier)")
    return (
        with_running_totals(paired_counts, keys, "value", ["now", "earlier"])
        .groupBy(*keys)
        .agg(
            expr("sum(value * nullif(now, 0)) / sum(now) AS mean_value"),
            expr("sum(value * nullif(earlier, 0)) / sum(earlier) AS previous_mean"),
            F.max(cdf_diff).alias("max_share_gap"),
        )
    )
