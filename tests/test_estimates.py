import math
from collections import Counter

import numpy as np
import pytest

from cabledger.estimates import queries, samples, sketches
from cabledger.plain_sql import expand_includes
from cabledger.sources.dataset import Dataset
from tests.support.comparison import fetch_sql_rows
from tests.support.trips import raw_rows, make_trip, values


def test_quantiles_are_within_rank_error(spark, any_folder):
    reference_sql = """
        SELECT source_month, measure, list(value ORDER BY value)
        FROM (
            SELECT source_month,
                unnest(['fare_amount', 'trip_distance', 'duration', 'cost_per_mile']) AS measure,
                unnest([fare_amount, trip_distance, ${duration},
                    total_amount / nullif(trip_distance, 0)]) AS value
            FROM trips_raw
        )
        WHERE value IS NOT NULL GROUP BY ALL"""
    values_by_group = {
        row[:2]: np.array(row[2])
        for row in fetch_sql_rows(expand_includes(reference_sql), any_folder)
    }
    actual = values(queries.approx_rule_quantiles(spark, any_folder), "*")

    expected_keys = [
        (*key, per_mille)
        for key in sorted(values_by_group)
        for per_mille in sketches.PER_MILLES
    ]
    assert [row[:3] for row in actual] == expected_keys
    for month, measure, per_mille, count, estimate in actual:
        group_values = values_by_group[month, measure]
        assert count == len(group_values) and estimate in group_values
        assert (group_values < estimate).sum() <= (per_mille + 0.5) / 1000 * count + 1
        assert (group_values <= estimate).sum() >= (per_mille - 0.5) / 1000 * count - 1


def test_quantiles_stay_accurate_after_sketch_compression(spark):
    count = 2_000_000
    fares_df = spark.range(count, numPartitions=16).selectExpr(
        f"DOUBLE(id * 7919 % {count}) AS fare"
    )
    empty_df = raw_rows(spark, [make_trip()]).limit(0)
    fares_df = fares_df.selectExpr("fare AS fare_amount", "'2023-01' AS source_month")
    raw_df = empty_df.unionByName(fares_df, allowMissingColumns=True)
    for row in sketches.rule_quantiles(raw_df).collect():
        assert abs(row.estimate / count - row.per_mille / 1000) <= 0.0005


def test_distinct_counts_are_within_five_percent(spark, any_folder):
    rows_by_month = {}
    for *row, month in fetch_sql_rows("FROM trips_raw", any_folder):
        rows_by_month.setdefault(month, []).append(tuple(row))
    actual = values(queries.approx_distinct_counts(spark, any_folder), "*")
    assert [row[:2] for row in actual] == [
        (month, len(rows_by_month[month])) for month in sorted(rows_by_month)
    ]

    def count_distinct(rows):
        return len(set(rows)), len({row[7:9] for row in rows if None not in row[7:9]})

    cumulative_rows = []
    for month, _, *estimates in actual:
        cumulative_rows += rows_by_month[month]
        exact_counts = [
            *count_distinct(rows_by_month[month]),
            *count_distinct(cumulative_rows),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_new_month_sketch_merges_with_stored_sketches(spark, warehouse):
    sketches.store_month_sketches(warehouse, raw_rows(spark, [make_trip(origin=None)]))
    february_trips = [
        make_trip(origin=origin, source_month="2023-02") for origin in (None, 1, 1)
    ]
    for _ in range(2):
        sketch_table = sketches.store_month_sketches(
            warehouse, raw_rows(spark, february_trips)
        )
        assert values(sketches.distinct_counts(sketch_table.read()), "*") == [
            ("2023-01", 1, 1, 0, 1, 0),
            ("2023-02", 3, 2, 1, 2, 1),
        ]


def test_audit_sample_fills_every_stratum_without_replacement(spark, any_folder):
    population = Counter(
        fetch_sql_rows(
            expand_includes(
                "SELECT * EXCLUDE (verdicts, failed) FROM (${judged_trips})"
            ),
            any_folder,
        )
    )
    strata = Counter(row[-2:] for row in population.elements())
    actual = queries.audit_sample(spark, any_folder).collect()
    sample = Counter(row[:-1] for row in actual)

    assert sample <= population
    expected_sizes = {
        (*stratum, row_count): min(row_count, 100)
        for stratum, row_count in strata.items()
    }
    assert Counter(row[-3:] for row in actual) == expected_sizes

    def get_early_month_fraction(row_counts, stratum):
        pickups = [row[1] for row in row_counts.elements() if row[-2:] == stratum]
        return np.mean([pickup is not None and pickup.day < 16 for pickup in pickups])

    for stratum in strata:
        assert (
            abs(
                get_early_month_fraction(sample, stratum)
                - get_early_month_fraction(population, stratum)
            )
            <= 0.25
        )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, awkward_folder):
    raw_df = Dataset(spark, awkward_folder).raw()
    baseline = Counter(samples.audit_sample(raw_df, size=10).collect())
    assert (
        Counter(samples.audit_sample(raw_df.repartition(5), size=10).collect())
        == baseline
    )
    assert Counter(samples.audit_sample(raw_df, size=10, seed=2).collect()) != baseline


def test_duplicates_are_sampled_proportionally(spark):
    rows = [make_trip(origin=0)] * 300 + [
        make_trip(origin=origin) for origin in range(1, 701)
    ]
    origins = values(samples.audit_sample(raw_rows(spark, rows)), "pulocationid")
    assert origins.count(0) == 30


def test_sampled_payment_breakdown_is_within_sampling_error(spark, any_folder):
    reference_sql = """SELECT payment_type, count(*), avg(fare_amount), stddev_pop(fare_amount)
        FROM (${clean_trips}) GROUP BY ALL HAVING count(*) >= 300"""
    actual = {
        row[0]: row
        for row in queries.sampled_payment_breakdown(spark, any_folder).collect()
    }
    for payment_type, count, mean, stddev in fetch_sql_rows(
        expand_includes(reference_sql), any_folder
    ):
        _, sample_size, estimated_count, sample_mean = actual[payment_type]
        assert estimated_count == 10 * sample_size
        assert abs(estimated_count - count) <= 18 * math.sqrt(count)
        assert abs(sample_mean - mean) <= 6 * stddev / math.sqrt(sample_size)


@pytest.mark.parametrize("infinite", [0, 45])
def test_quantiles_rank_nan_above_all_other_values(spark, infinite):
    fares = [1.0] * (95 - infinite) + [math.inf] * infinite + [math.nan] * 5
    quantiles_df = sketches.rule_quantiles(
        raw_rows(spark, [make_trip(fare_amount=fare) for fare in fares])
    )
    estimates = dict(
        values(quantiles_df.filter("measure = 'fare_amount'"), "per_mille", "estimate")
    )
    assert (estimates[10], estimates[900]) == (1.0, math.inf if infinite else 1.0)
    assert math.isnan(estimates[990]) and math.isnan(estimates[999])
