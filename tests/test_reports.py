"""Test the reports on small inputs with hand-computed expected results."""

from datetime import date

from cabledger.quality import deliveries, faults
from cabledger.reports import demand, fleet, revenue, standard
from tests.support.trips import parse_time, clean_rows, raw_rows, make_trip, values


def test_hourly_fare_is_mean_of_daily_means(spark):
    rows = [
        make_trip("2023-01-10 08:00", fare_amount=10.0),
        make_trip("2023-01-12 09:00"),
    ]
    rows += [make_trip("2023-01-11 08:00", fare_amount=20.0)] * 3
    hourly_df = standard.hourly_demand(clean_rows(spark, rows))
    assert hourly_df.collect() == [(8, 2.0, 15.0), (9, 1.0, 15.0)]


def test_ranking_breaks_ties_by_ascending_id_with_nulls_last(spark):
    trips_df = clean_rows(
        spark, [make_trip(origin=origin) for origin in (None, 9, 5, 7, 7)]
    )
    for report in (standard.pickup_location_ranking, standard.pickup_location_tip_pct):
        assert [row[0] for row in report(trips_df, top=3).collect()] == [7, 5, 9]


def test_tip_pct_includes_only_card_payments(spark):
    rows = [make_trip(origin=1, tip_amount=tip) for tip in (3.0, 0.0, None)]
    rows += [
        make_trip(origin=origin, payment_type=2, tip_amount=0.0) for origin in (1, 2)
    ]
    assert standard.pickup_location_tip_pct(clean_rows(spark, rows)).collect() == [
        (1, 4, 10.0),
        (2, 1, None),
    ]


def test_unmapped_payment_codes_are_reported_separately(spark):
    trips_df = clean_rows(
        spark, [make_trip(payment_type=code) for code in (0, 6, None, 2, 2)]
    )
    assert [row[:3] for row in standard.payment_type_breakdown(trips_df).collect()] == [
        (2, "Cash", 2),
        (0, "Other", 1),
        (6, "Other", 1),
        (None, "Other", 1),
    ]


def test_back_to_back_trips_do_not_overlap(spark):
    rows = [
        make_trip("08:00", "08:30"),
        make_trip("08:30", "09:00"),
        make_trip("23:00", "2023-01-11 00:00"),
    ]
    assert fleet.trips_in_progress(clean_rows(spark, rows)).collect() == [
        (date(2023, 1, 10), 1, parse_time("08:00"))
    ]


def test_trips_spanning_midnight_count_on_both_dates(spark):
    rows = [
        make_trip("23:40", "2023-01-11 00:10"),
        make_trip("23:50", "2023-01-11 00:20"),
    ]
    assert values(
        fleet.trips_in_progress(clean_rows(spark, rows)), "peak_at", "peak_trips"
    ) == [
        (parse_time("23:50"), 2),
        (parse_time("2023-01-11 00:00"), 2),
    ]


def test_peak_demand_window_spans_midnight_and_excludes_lower_bound(spark):
    rows = [
        make_trip(time) for time in ("23:10", "23:20", "23:20:01", "2023-01-11 00:20")
    ]
    assert values(
        fleet.zone_peak_demand(clean_rows(spark, rows)), "peak_end", "peak_trips"
    ) == [
        (parse_time("23:20:01"), 3),
        (parse_time("2023-01-11 00:20"), 2),
    ]


def test_next_pickup_is_strictly_after_dropoff_and_within_one_hour(spark):
    rows = [make_trip("07:00", end, destination=1) for end in ("08:00", "09:00")]
    rows += [
        make_trip(start, origin=1, destination=None)
        for start in ("08:00", "09:00", "10:00:01")
    ]
    assert values(fleet.next_pickup_wait(clean_rows(spark, rows)), "*") == [
        (1, 8, 1, 1, 3600.0),
        (1, 9, 1, 0, None),
    ]


def test_tied_amounts_are_split_across_deciles(spark):
    rows = [make_trip(total_amount=10.0)] * 19 + [make_trip(total_amount=210.0)]
    deciles = values(
        revenue.revenue_deciles(clean_rows(spark, rows)), "decile", "revenue_pct"
    )
    assert deciles == [*((decile, 5.0) for decile in range(1, 10)), (10, 55.0)]


def test_fewer_than_ten_trips_leave_deciles_empty(spark):
    assert values(
        revenue.revenue_deciles(clean_rows(spark, [make_trip()] * 3)), "decile"
    ) == [4, 7, 10]


def test_previous_rank_is_null_when_location_is_missing_from_prior_month(spark):
    location_months = [(1, "2023-01"), (2, "2023-02"), (1, "2023-04"), (2, "2023-04")]
    trips_df = clean_rows(
        spark,
        [
            make_trip(origin=origin, source_month=month)
            for origin, month in location_months
        ],
    )
    ranks_df = demand.zone_rank_changes(trips_df).filter("source_month = '2023-04'")
    actual = values(ranks_df, "pickup_location_id", "zone_rank", "previous_rank")
    assert actual == [(1, 1, None), (2, 1, 1)]


def test_near_duplicate_groups_are_transitive_and_require_distinct_pickups(spark):
    times = ("08:00", "08:01", "08:02", "08:02", "08:03:00.000001", "09:00", "09:00")
    groups_df = faults.near_duplicate_trips(
        clean_rows(spark, [make_trip(time) for time in times])
    )
    actual = values(groups_df, "first_pickup", "last_pickup", "records")
    assert actual == [(parse_time("08:00"), parse_time("08:02"), 4)]


def test_reporting_gap_trip_count_excludes_boundaries(spark):
    rows = [make_trip(time, vendorid=1) for time in ("07:00", "08:00", "09:00:01")]
    rows += [
        make_trip(time, vendorid=2) for time in ("08:00", "08:30", "08:30", "09:00:01")
    ]
    assert faults.vendor_reporting_gaps(raw_rows(spark, rows)).collect() == [
        (1, parse_time("08:00"), parse_time("09:00:01"), 3601.0, 2)
    ]


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    rows = [make_trip(source_month="2023-01")] + [
        make_trip(fare_amount=16.0, source_month="2023-02")
    ] * 2
    assert values(
        deliveries.month_drift(clean_rows(spark, rows)), "measure", "max_share_gap"
    ) == [
        ("duration", 0.0),
        ("fare_amount", 1.0),
        ("trip_distance", 0.0),
    ]


def test_duplicate_reversal_cancels_only_one_charge(spark):
    rows = (
        [make_trip()] * 3
        + [make_trip(tip_amount=0.0), make_trip("09:00")]
        + [make_trip(fare_amount=-15.0)] * 2
    )
    assert faults.settled_daily_fares(raw_rows(spark, rows)).collect() == [
        (date(2023, 1, 10), 5, 2, 1, 2, 7500, 3000)
    ]
