"""Percentiles, distinct counts and frequent routes from bounded-size summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    posexplode,
    spark_partition_id,
    when,
)

from cabledger.functions.hashing import fingerprint
from cabledger.operators.cleaning import with_derived_columns
from cabledger.operators.rules import EXACT_COST_PER_MILE
from cabledger.schema import DESTINATION, DURATION, MONTH, ORIGIN, ROUTE, TRIP_COLUMNS
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse

PER_MILLES = (10, 500, 900, 990, 999)

# Measures that the rules check against thresholds.
RULE_MEASURES = {
    "fare_amount": "fare_amount",
    "trip_distance": "trip_distance",
    "duration": DURATION,
    "cost_per_mile": EXACT_COST_PER_MILE,
}

# A KLL sketch of this size has a rank error below 0.0002 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16384

# 2**15 HyperLogLog buckets: 32 KB and a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15

# Number of tasks that pre-merge a month's sketches (one per scan task) before the final merge.
_MERGE_TASKS = 64


def rule_quantiles(raw: DataFrame, per_milles: Sequence[int] = PER_MILLES) -> DataFrame:
    """Estimate monthly percentiles of each rule measure. Every estimate is an observed value."""
    measures = [
        F.expr(sql).cast("double").alias(name) for name, sql in RULE_MEASURES.items()
    ]
    ranks = lit([per_mille / 1000 for per_mille in per_milles])
    is_nan_rank_sql = (
        "per_mille * value_count > 1000 * (value_count - nans) OR infinities = 0"
    )
    estimate_sql = f"IF(estimate = DOUBLE('inf') AND ({is_nan_rank_sql}), DOUBLE('nan'), estimate) estimate"
    return (
        _with_merge_task(with_derived_columns(raw))
        .unpivot([MONTH, "merge_task"], measures, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy(MONTH, "measure", "merge_task")
        .agg(
            # NaN sorts above every number, but the sketch would skip it, so map it to infinity.
            kll_sketch_agg_double(
                nanvl("value", lit(float("inf"))), _QUANTILE_SKETCH_SIZE
            ).alias("sketch"),
            count_if(isnan("value")).alias("nans"),
            count_if(col("value") == float("inf")).alias("infinities"),
        )
        .groupBy(MONTH, "measure")
        .agg(
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            *(F.sum(name).alias(name) for name in ("nans", "infinities")),
        )
        .select(
            MONTH,
            "measure",
            "nans",
            "infinities",
            kll_sketch_get_n_double("sketch").alias("value_count"),
            posexplode(kll_sketch_get_quantile_double("sketch", ranks)).alias(
                "at", "estimate"
            ),
        )
        .withColumn("per_mille", lit(list(per_milles))[col("at")])
        .select(MONTH, "measure", "per_mille", "value_count", F.expr(estimate_sql))
    )


def store_month_sketches(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Store HyperLogLog sketches of the distinct trips and routes for each month in ``raw``.

    Other partitions are left unchanged, so adding a month takes a single scan of that month.
    """
    has_route = col(ORIGIN).isNotNull() & col(DESTINATION).isNotNull()
    hashes = {
        "trips": fingerprint(TRIP_COLUMNS),
        "routes": when(has_route, fingerprint(ROUTE)),
    }
    sketches = (
        _with_merge_task(raw)
        .select(
            MONTH, "merge_task", *(expr.alias(name) for name, expr in hashes.items())
        )
        .groupBy(MONTH, "merge_task")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(name, _DISTINCT_SKETCH_BITS).alias(name)
                for name in hashes
            ),
        )
        .groupBy(MONTH)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in hashes),
        )
    )
    table = warehouse.table("analytics.month_sketches", MONTH)
    table.replace_partitions(sketches)
    return table


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct trip and route counts from the stored sketches.

    The unpartitioned window processes only one row per month.
    """
    cumulative_window = Window.orderBy(MONTH)
    return sketches.select(
        MONTH,
        "row_count",
        hll_sketch_estimate("trips").alias("distinct_trips"),
        hll_sketch_estimate("routes").alias("distinct_routes"),
        hll_sketch_estimate(hll_union_agg("trips").over(cumulative_window)).alias(
            "trips_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("routes").over(cumulative_window)).alias(
            "routes_so_far"
        ),
    )


def busy_routes(trips: DataFrame, min_per_mille: int = 2) -> DataFrame:
    """Return routes that account for at least ``min_per_mille`` of trips with a non-null route.

    Per-task route counts are already as small as a frequent-items sketch would be, so the
    estimates are exact counts.
    """
    counts = (
        trips.dropna(subset=ROUTE)
        .groupBy(*ROUTE)
        .agg(count("*").alias("estimated_trips"))
    )
    return counts.withColumn(
        "routed_trips", counts.agg(F.sum("estimated_trips")).scalar()
    ).filter(col("estimated_trips") * 1000 >= col("routed_trips") * min_per_mille)


def _with_merge_task(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_task", spark_partition_id() % _MERGE_TASKS)
