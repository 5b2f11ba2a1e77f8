"""Estimate a cost-per-mile outlier threshold from the data."""

import math
from collections import defaultdict
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, var_pop

from cabledger.operators.rules import EXACT_COST_PER_MILE
from cabledger.schema import MONTH
from cabledger.sources.inline import inline_table
from cabledger.sources.scratch import materialize

# Costs within a bucket differ by about 1 / 64. A month has a few hundred buckets, regardless of
# its trip count.
_COST_BUCKET_EXPR = "rint(asinh(cost) * 64)"


class _CostStats(NamedTuple):
    """Summary statistics for all costs from ``least`` to ``greatest``."""

    trips: int
    mean: float
    variance: float
    least: float
    greatest: float


def cost_limit_clipping(trips: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Estimate each month's cost-per-mile limit by iterative sigma clipping.

    Costs more than ``deviations`` standard deviations from the mean are dropped until convergence.
    Costs are materialized sorted within each file, without a shuffle, and aggregated into narrow
    buckets. Each iteration keeps or drops most buckets entirely and rereads only those that
    straddle a bound, using Parquet predicate pushdown to skip the rest.
    """
    if deviations <= 1:
        raise ValueError(
            "deviations must exceed 1, or a month could lose all its costs"
        )
    cost = expr(EXACT_COST_PER_MILE).alias("cost")
    costs = materialize(trips.select(MONTH, cost).sortWithinPartitions(MONTH, "cost"))
    pending = _collect_bucket_stats(costs)
    total_trips = {
        month: _combine_stats(buckets).trips for month, buckets in pending.items()
    }

    results, iteration = [], 0
    while pending:
        boundary_filters: list[Column] = []
        for month, buckets in list(pending.items()):
            stats = _combine_stats(buckets)
            max_deviation = deviations * math.sqrt(stats.variance)
            low, high = stats.mean - max_deviation, stats.mean + max_deviation
            if stats.least < low or stats.greatest > high:
                pending[month] = [
                    b for b in buckets if low <= b.least and b.greatest <= high
                ]
                boundary_filters += [
                    (col(MONTH) == month) & predicate
                    for predicate in _build_partial_bucket_filters(buckets, low, high)
                ]
            else:
                results.append(
                    (
                        month,
                        total_trips[month],
                        stats.trips,
                        iteration,
                        stats.mean,
                        high,
                    )
                )
                del pending[month]
        if boundary_filters:
            for month, buckets in _collect_bucket_stats(
                costs.filter(reduce(or_, boundary_filters))
            ).items():
                pending[month] += buckets
        iteration += 1
    return inline_table(
        trips.sparkSession,
        results,
        source_month="string",
        total_trips="bigint",
        kept_trips="bigint",
        rounds="int",
        mean_cost="double",
        upper_limit="double",
    )


def _collect_bucket_stats(costs: DataFrame) -> dict[str, list[_CostStats]]:
    aggregates = count("*"), avg("cost"), var_pop("cost"), F.min("cost"), F.max("cost")
    stats_by_month = defaultdict(list)
    for month, _, *stats in (
        costs.groupBy(MONTH, expr(_COST_BUCKET_EXPR)).agg(*aggregates).collect()
    ):
        stats_by_month[month].append(_CostStats(*stats))
    return stats_by_month


def _build_partial_bucket_filters(
    buckets: list[_CostStats], low: float, high: float
) -> list[Column]:
    """Build a filter for the in-range part of each bucket that straddles a bound."""
    clipped_ranges = (
        (max(bucket.least, low), min(bucket.greatest, high), bucket)
        for bucket in buckets
    )
    return [
        col("cost").between(start, end)
        for start, end, bucket in clipped_ranges
        if start <= end and (start, end) != (bucket.least, bucket.greatest)
    ]


def _combine_stats(buckets: list[_CostStats]) -> _CostStats:
    """Merge bucket statistics, centering on the overall mean to avoid catastrophic cancellation."""
    trip_count = sum(bucket.trips for bucket in buckets)
    min_cost = min(b.least for b in buckets)
    max_cost = max(b.greatest for b in buckets)
    if min_cost == max_cost:
        return _CostStats(trip_count, min_cost, 0.0, min_cost, max_cost)
    mean = min(
        max(sum(b.trips * b.mean for b in buckets) / trip_count, min_cost), max_cost
    )
    sum_squared_deviations = sum(
        b.trips * (b.variance + (b.mean - mean) * (b.mean - mean)) for b in buckets
    )
    return _CostStats(
        trip_count, mean, sum_squared_deviations / trip_count, min_cost, max_cost
    )
