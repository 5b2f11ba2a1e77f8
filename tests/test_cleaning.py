import math
from datetime import date

import pytest

from cabledger.operators.cleaning import (
    clean,
    get_rejected_rows,
    with_derived_columns,
    with_outcome,
)
from cabledger.operators.rules import (
    STANDARD_RULES,
    RuleThresholds,
    Rule,
    get_cleaning_rules,
)
from cabledger.quality import losses
from cabledger.quality.salvage import salvage
from cabledger.schema import CLEAN_SCHEMA, DERIVED_COLUMNS, DURATION
from tests.support.trips import (
    make_trips_failing_each_rule,
    raw_rows,
    make_trip,
    values,
)


@pytest.fixture
def faulty(spark):
    return raw_rows(spark, make_trips_failing_each_rule())


@pytest.mark.parametrize(
    ("rule", "kept"), list(zip(STANDARD_RULES, [6, 6, 6, 6, 6, 5]))
)
def test_each_rule_filters_out_its_violations(faulty, rule, kept):
    assert clean(faulty, [rule]).count() == kept


def test_only_valid_trip_passes_all_rules(faulty):
    clean_df = clean(faulty)
    assert clean_df.schema == CLEAN_SCHEMA
    assert values(clean_df, *DERIVED_COLUMNS) == [(30, 3.86, date(2023, 1, 10), 8)]


@pytest.mark.parametrize(
    ("row", "outcome"),
    [
        (make_trip("10:00:00", "13:00:59"), "clean"),
        (make_trip("10:00:59", "13:01:00"), "outlier_long_trips"),
        (make_trip("10:00", "10:00"), "dropoff_before_pickup"),
        (make_trip("10:00", "10:00:00.000001"), "clean"),
        (make_trip(trip_distance=0.5, total_amount=50.0), "clean"),
        (
            make_trip(trip_distance=1.0, total_amount=100.00001),
            "outlier_high_cost_per_mile",
        ),
        (make_trip(total_amount=-5.0), "clean"),
        (make_trip(fare_amount=None), "negative_or_zero_fare"),
        (make_trip(trip_distance=None), "zero_distance"),
        (make_trip(passenger_count=None), "zero_passenger_count"),
        (make_trip(None), "dropoff_before_pickup"),
        (make_trip(total_amount=None), "outlier_high_cost_per_mile"),
        (make_trip(total_amount=math.nan), "outlier_high_cost_per_mile"),
    ],
)
def test_boundary_and_missing_values(spark, row, outcome):
    assert values(with_outcome(raw_rows(spark, [row])), "outcome") == [outcome]


def test_thresholds_are_configurable(faulty):
    lenient_rules = get_cleaning_rules(
        RuleThresholds(min_passengers=0, max_minutes=240, max_cost_per_mile=2000)
    )
    assert clean(faulty, lenient_rules).count() == 4


def test_infinite_threshold_rejects_no_rows(faulty):
    assert (
        clean(
            faulty, get_cleaning_rules(RuleThresholds(max_cost_per_mile=math.inf))
        ).count()
        == 2
    )


def test_custom_rule_can_use_derived_columns(spark):
    rules = [
        *STANDARD_RULES,
        Rule("night", "pickup_hour >= 6", "outside service hours"),
    ]
    raw_df = raw_rows(
        spark,
        [make_trip("05:00"), make_trip("06:00"), make_trip("04:00", fare_amount=0.0)],
    )
    assert values(get_rejected_rows(raw_df, rules), "failed_rules") == [
        "negative_or_zero_fare,night",
        "night",
    ]


def test_derived_columns_of_invalid_rows_can_be_null_or_negative(spark):
    rows = [
        make_trip(None, trip_distance=0.0),
        make_trip("12:30", "12:00", total_amount=-1.0),
    ]
    assert values(with_derived_columns(raw_rows(spark, rows)), *DERIVED_COLUMNS) == [
        (None, None, None, None),
        (-30, -0.2, date(2023, 1, 10), 12),
    ]


def test_waterfall_counts_each_rejected_row_once(faulty):
    steps = values(losses.waterfall(faulty), "step_no", "removed", "remaining")
    assert steps == [(step_no, 1, 7 - step_no) for step_no in range(1, 7)]


def test_rule_order_changes_attribution_but_not_final_count(faulty):
    reversed_df = losses.waterfall(faulty, STANDARD_RULES[::-1])
    steps = values(reversed_df, "step_no", "removed", "remaining")
    assert [removed for _, removed, _ in steps] == [2, 1, 1, 1, 0, 1]
    assert steps[-1][2] == 1


def test_zero_distance_makes_cost_per_mile_null(faulty):
    counts = {row.step: row for row in losses.failure_counts(faulty).collect()}
    assert tuple(counts["outlier_high_cost_per_mile"])[2:] == (5, 1, 1, 1)
    assert counts["zero_distance"].failed_only_this == 0


def test_salvage_imputes_only_invalid_non_monetary_values(spark):
    typical_trips = [
        make_trip("08:00", "08:20", trip_distance=4.0, passenger_count=1)
    ] * 7
    rare_route_trips = [make_trip(origin=1), make_trip(origin=1, passenger_count=0)]
    raw_df = raw_rows(
        spark,
        [
            *make_trips_failing_each_rule(),
            *typical_trips,
            *rare_route_trips,
            make_trip(None),
        ],
    )
    imputed_df = salvage(get_rejected_rows(raw_df), clean(raw_df))
    assert values(
        imputed_df, "pickup_hour", "passenger_count", "trip_distance", DURATION
    ) == [
        (8, 2, 5.0, 30),
        (10, 2, 4.0, 30),
        (11, 1, 5.0, 30),
        (12, 2, 5.0, 20),
        (13, 2, 5.0, 20),
    ]
    assert values(imputed_df, "route_trips") == [1, 8, 8, 8, 8]
