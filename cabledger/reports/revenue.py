"""Revenue, tip and payment type reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cabledger.functions import clock
from cabledger.functions.numbers import to_cents, percent, integer_divide
from cabledger.operators.cumulative import with_running_totals
from cabledger.operators.rules import EXACT_COST_PER_MILE
from cabledger.schema import CARD, DROPOFF, MONTH, PAYMENT_LABELS, PICKUP

DISTANCE_BANDS = (0, 1, 2, 5, 10, 20, 100)
DECILES = 10


def revenue_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and tips by month, vendor and payment type, with all subtotals.

    ``level`` is a bitmask that distinguishes rolled-up dimensions from real nulls: 4 for month,
    2 for vendor and 1 for payment type. Trips are pre-aggregated before the cube to avoid
    expanding every trip into eight rows.
    """
    dimensions = (MONTH, "vendorid", "payment_type")
    measures = ("total_trips", "revenue_cents", "tip_cents")
    return (
        trips.groupBy(*dimensions)
        .agg(
            count("*").alias("total_trips"),
            F.sum(to_cents("total_amount")).alias("revenue_cents"),
            F.sum(zeroifnull(to_cents("tip_amount"))).alias("tip_cents"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select("level", *dimensions, *measures)
    )


def payment_mix_by_day(trips: DataFrame) -> DataFrame:
    """Pivot daily trip counts by payment type and add the percentage paid in cash."""
    payment_type = col("payment_type")
    counts_by_type = (
        count_if(payment_type == code).alias(label.lower().replace(" ", "_"))
        for code, label in PAYMENT_LABELS.items()
    )
    return (
        trips.groupBy(col("pickup_date").alias("date"))
        .agg(
            *counts_by_type,
            count_if(payment_type.isNull() | ~payment_type.isin(*PAYMENT_LABELS)).alias(
                "other"
            ),
            count("*").alias("total_trips"),
        )
        .withColumn("cash_pct", percent("cash", "total_trips"))
    )


def tip_distribution(
    trips: DataFrame, band_width: int = 5, top_band: int = 50
) -> DataFrame:
    """Count card trips per month and tip percentage band; ``top_band`` has no upper bound.

    Bands use integer cents, so floating-point error cannot put an exact 20% tip in a lower band.
    """
    tip, fare = col("tip"), col("fare")
    band = least(
        integer_divide(tip * 100, fare * band_width) * band_width, lit(top_band)
    )
    monthly_trip_count = F.sum("total_trips").over(Window.partitionBy(MONTH))
    return (
        trips.filter(col("payment_type") == CARD)
        .select(
            MONTH,
            to_cents("tip_amount").alias("tip"),
            to_cents("fare_amount").alias("fare"),
        )
        .filter((tip >= 0) & (fare >= 1))
        .groupBy(MONTH, band.cast("int").alias("tip_band"))
        .agg(
            count("*").alias("total_trips"), count_if(tip == 0).alias("zero_tip_trips")
        )
        .withColumn("share_pct", percent("total_trips", monthly_trip_count))
    )


def distance_band_costs(
    trips: DataFrame, bands: Sequence[int] = DISTANCE_BANDS
) -> DataFrame:
    """Compute cost per mile and speed by distance band and hour; ``bands`` are lower bounds."""
    band_cases = (
        when(col("trip_distance") >= bound, bound) for bound in sorted(bands)[::-1]
    )
    total_hours = F.sum(clock.seconds_between(PICKUP, DROPOFF)) / clock.HOUR
    return trips.groupBy(
        coalesce(*band_cases).alias("band_from_miles"),
        col("pickup_hour").alias("hour_of_day"),
    ).agg(
        count("*").alias("total_trips"),
        avg(expr(EXACT_COST_PER_MILE)).alias("avg_cost_per_mile"),
        try_divide(F.sum("trip_distance"), total_hours).alias("speed_mph"),
    )


def revenue_deciles(trips: DataFrame) -> DataFrame:
    """Split trips into deciles by total amount and compute each decile's revenue share.

    Only distinct amounts are sorted. Each covers a range of row positions, and its trips are
    allocated to the deciles that the range overlaps.
    """
    totals_by_amount = trips.groupBy("total_amount").agg(
        count("*").alias("trips"), expr("total_amount * count(*) AS revenue")
    )
    first_decile = f"((running_trips - trips + 1) * {DECILES} - 1) DIV all_trips + 1"
    last_decile = f"(running_trips * {DECILES} - 1) DIV all_trips + 1"
    trips_in_decile = (
        f"least(running_trips, decile * all_trips DIV {DECILES})"
        f" - greatest(running_trips - trips, (decile - 1) * all_trips DIV {DECILES})"
    )
    return (
        with_running_totals(totals_by_amount, [], "total_amount", ["trips", "revenue"])
        .withColumn(
            "decile",
            expr(f"explode(sequence(INT({first_decile}), INT({last_decile})))"),
        )
        .withColumn("share", expr(trips_in_decile))
        .filter("share > 0")
        .groupBy("decile", "all_revenue")
        .agg(
            F.sum("share").alias("total_trips"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
            expr("sum(total_amount * share) AS revenue"),
        )
        .withColumn("revenue_pct", percent("revenue", "all_revenue"))
        .drop("all_revenue")
    )
