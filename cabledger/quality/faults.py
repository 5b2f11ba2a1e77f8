"""Cross-row quality checks: reversals, near duplicates, reporting gaps and fare outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    struct,
    when,
)

from cabledger.functions import clock
from cabledger.functions.hashing import fingerprint
from cabledger.functions.numbers import to_cents
from cabledger.operators.cleaning import with_derived_columns
from cabledger.operators.cumulative import exact_quantiles
from cabledger.operators.rules import STANDARD_RULES, Rules, passes_all
from cabledger.operators.timeline import find_event_bursts, find_event_gaps
from cabledger.schema import PICKUP, RIDE_COLUMNS, ROUTE, TRIP_COLUMNS
from cabledger.sources.scratch import materialize

REVERSAL_KEY = (*RIDE_COLUMNS, "fare")

# Records that match on these columns and have close pickup times are treated as one trip.
NEAR_DUPLICATE_KEY = ("vendorid", *ROUTE, "trip_distance", "total_amount")

# Tolerance on the outlier bounds, so that rounding error alone never flags a fare.
_FARE_MARGIN = 0.001


def get_charges_and_reversals(raw: DataFrame) -> DataFrame:
    """Return charges and reversals with their matching key, excluding zero and null fares."""
    amount = col("fare_amount")
    return raw.filter(amount != 0).select(
        *RIDE_COLUMNS, F.abs(amount).alias("fare"), (amount > 0).alias("is_charge")
    )


def reversal_matching(raw: DataFrame) -> DataFrame:
    """Count the reversals with and without a matching charge for each reversed ride.

    Cleaning drops a reversal but keeps its charge, so ``canceled`` trips overstate revenue.
    """
    canceled = least("charges", "reversals")
    return (
        get_charges_and_reversals(raw)
        .groupBy(*REVERSAL_KEY)
        .agg(
            count_if("is_charge").alias("charges"),
            count_if(~col("is_charge")).alias("reversals"),
        )
        .filter(col("reversals") > 0)
        .withColumns({"canceled": canceled, "unmatched": col("reversals") - canceled})
    )


def settled_daily_fares(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute daily clean trips and fares, before and after removing duplicates and reversals.

    The rules are row-level, so reports include duplicate and refunded trips. Here rows are
    deduplicated, and each distinct reversal cancels one distinct clean charge for the same ride.
    Only rides with a reversal are grouped individually; the rest are aggregated by day right
    after deduplication.
    """
    ride_key = struct(*RIDE_COLUMNS, F.abs("fare_amount").alias("fare")).alias("ride")
    row_hash = fingerprint(TRIP_COLUMNS).alias("version")
    reversals = materialize(
        raw.filter("fare_amount < 0")
        .groupBy(ride_key)
        .agg(count_distinct(row_hash).alias("reversals"))
    )
    subtotals = (
        with_derived_columns(raw)
        .filter(passes_all(rules))
        .groupBy(*RIDE_COLUMNS, "fare_amount", row_hash)
        .agg(count("*").alias("copies"))
        .withColumns({"ride": ride_key, "fare": F.abs("fare_amount")})
        .join(reversals, "ride", "left")
        .groupBy(
            clock.date_of(PICKUP).alias("date"), expr("IF(reversals > 0, ride, NULL)")
        )
        .agg(
            F.sum("copies").alias("rows"),
            count("*").alias("charges"),
            expr("least(count(*), zeroifnull(max(reversals))) AS canceled"),
            F.sum(col("copies") * to_cents("fare")).alias("all_cents"),
            F.sum(to_cents("fare")).alias("charged_cents"),
            F.max(to_cents("fare")).alias("ride_cents"),
        )
    )
    return subtotals.groupBy("date").agg(
        expr("sum(rows) AS clean_trips"),
        expr("sum(rows - charges) AS repeated_trips"),
        expr("sum(canceled) AS reversed_trips"),
        expr("sum(charges - canceled) AS settled_trips"),
        expr("sum(all_cents) AS clean_fare_cents"),
        expr("sum(charged_cents - canceled * ride_cents) AS settled_fare_cents"),
    )


def near_duplicate_trips(trips: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find groups of likely duplicate trips with slightly different pickup times."""
    return find_event_bursts(
        trips, NEAR_DUPLICATE_KEY, PICKUP, max_gap_seconds
    ).withColumnsRenamed(
        {"first_time": "first_pickup", "last_time": "last_pickup", "events": "records"}
    )


def vendor_reporting_gaps(
    raw: DataFrame, min_gap_seconds: int = clock.HOUR
) -> DataFrame:
    """Find vendor gaps longer than ``min_gap_seconds`` and count other vendors' trips in each.

    A gap while other vendors were active suggests an outage rather than low demand.
    """
    reported_trips = raw.dropna(subset=["vendorid", PICKUP])
    return find_event_gaps(reported_trips, "vendorid", PICKUP, min_gap_seconds).toDF(
        "vendorid", "gap_start", "gap_end", "gap_seconds", "other_vendor_trips"
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 8, spreads: float = 3.0
) -> DataFrame:
    """Find trips with a fare more than ``spreads`` IQRs below their route's Q1 or above its Q3.

    The quartiles are materialized first, so Spark can broadcast them if they are small enough
    and avoid shuffling the trips.
    """
    trips_with_route = trips.dropna(subset=ROUTE)
    quartiles = materialize(
        exact_quantiles(
            trips_with_route, ROUTE, "fare_amount", {"fare_q1": 25, "fare_q3": 75}
        )
        .filter(col("total_trips") >= min_trips)
        .drop("total_trips")
    )
    fare = col("fare_amount")
    q1 = col("fare_q1")
    q3 = col("fare_q3")
    scaled_iqr = (q3 - q1) * spreads
    outlier_side = when(fare < q1 - scaled_iqr - _FARE_MARGIN, "low").when(
        fare > q3 + scaled_iqr + _FARE_MARGIN, "high"
    )
    return (
        trips_with_route.join(quartiles, list(ROUTE))
        .select(
            *ROUTE, PICKUP, "trip_distance", fare, q1, q3, outlier_side.alias("side")
        )
        .filter(col("side").isNotNull())
    )
