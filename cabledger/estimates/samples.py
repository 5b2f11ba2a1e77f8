"""Random samples of trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from cabledger.functions.hashing import fingerprint
from cabledger.operators.cleaning import with_derived_columns
from cabledger.operators.rules import (
    STANDARD_RULES,
    Rules,
    count_leading_passes,
    get_outcome_name,
)
from cabledger.schema import DROPOFF, MONTH, PICKUP, RAW_COLUMNS, TRIP_COLUMNS
from cabledger.sources.scratch import materialize

_STRATUM = (MONTH, "passes")

# The rules already read these columns, and together they identify almost every distinct row.
_BUCKET_COLUMNS = (PICKUP, DROPOFF, "trip_distance", "fare_amount", "total_amount")

# The second scan shuffles at most 1 / _BUCKETS_PER_DRAW of the distinct rows.
_BUCKETS_PER_DRAW = 64


def audit_sample(
    raw: DataFrame, size: int = 100, seed: int = 1, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return a stratified sample of ``size`` rows (or all, if fewer) per month and rule outcome.

    Uses systematic sampling: each stratum is ordered by a seeded row hash, and evenly spaced
    positions are selected from a seeded offset. Every row, including each duplicate, is equally
    likely to be selected, and the sample is independent of row order and partitioning.

    To avoid a full sort, one scan counts the rows per hash bucket to find the few buckets
    that contain a sampled position. A second scan fetches only those buckets.
    """
    bucket_bits = (size * _BUCKETS_PER_DRAW).bit_length()
    bucket = shiftrightunsigned(xxhash64(lit(seed), *_BUCKET_COLUMNS), 64 - bucket_bits)
    bucketed_rows = with_derived_columns(raw).select(
        *RAW_COLUMNS,
        count_leading_passes(rules).alias("passes"),
        bucket.alias("bucket"),
    )
    bucket_keys = [*_STRATUM, "bucket"]
    sampled_buckets = materialize(
        bucketed_rows.groupBy(*bucket_keys)
        .agg(count("*").alias("bucket_rows"))
        .withColumn("before_bucket", _sum_before("bucket_rows", _STRATUM, ["bucket"]))
        .withColumn(
            "stratum_rows", F.sum("bucket_rows").over(Window.partitionBy(*_STRATUM))
        )
        .withColumn("start", pmod(fingerprint(_STRATUM, seed), "stratum_rows"))
        .filter(_count_draws("before_bucket", "bucket_rows", size) > 0)
    )
    sort_keys = [fingerprint(TRIP_COLUMNS, seed), *TRIP_COLUMNS]
    return (
        bucketed_rows.join(sampled_buckets, bucket_keys)
        .groupBy(*TRIP_COLUMNS, *sampled_buckets.columns)
        .agg(count("*").alias("copies"))
        .withColumn(
            "before_row",
            col("before_bucket") + _sum_before("copies", bucket_keys, sort_keys),
        )
        .withColumn("times", _count_draws("before_row", "copies", size))
        .withColumn("copy", expr("explode(array_repeat(0, times))"))
        .select(
            *RAW_COLUMNS,
            get_outcome_name(col("passes"), rules).alias("outcome"),
            "stratum_rows",
        )
    )


def _count_draws(offset_col: str, count_col: str, size: int) -> Column:
    """Count a stratum's sampled positions in the ``count_col`` rows starting at ``offset_col``."""

    def cumulative_draws_sql(row_count: str) -> str:
        return f"(({row_count}) * least(stratum_rows, {size}) + start) DIV stratum_rows"

    return expr(
        f"INT({cumulative_draws_sql(f'{offset_col} + {count_col}')} - {cumulative_draws_sql(offset_col)})"
    )


def _sum_before(
    value_col: str, partition_keys: Sequence[str], sort_keys: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(preceding_window))


def sampled_payment_breakdown(
    trips: DataFrame, one_in: int = 10, seed: int = 1
) -> DataFrame:
    """Estimate the trip count and average fare per payment code from a Bernoulli sample."""
    return (
        trips.select(col("payment_type").alias("payment_type_code"), "fare_amount")
        .sample(fraction=1 / one_in, seed=seed)
        .groupBy("payment_type_code")
        .agg(
            count("*").alias("sampled_trips"),
            (count("*") * one_in).alias("estimated_trips"),
            avg("fare_amount").alias("avg_fare_amount"),
        )
    )
