"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cabledger.operators.cleaning import clean
from cabledger.plain_sql import load_sql
from cabledger.plans.daily import run_stages
from cabledger.schema import MONTH
from cabledger.sources.dataset import Dataset
from cabledger.sources.monthly import MonthlyFile
from cabledger.streaming import closed_hours, summaries, trips
from cabledger.streaming.runner import LARGE_STATE_SETTINGS, read_file_stream
from cabledger.streaming.spells import PickupSessions
from tests.support.comparison import assert_matches_sql
from tests.support.storage import (
    FAILURE_MESSAGE,
    SimulatedCrash,
    get_data_file_mtimes,
    crash_at_call,
)
from tests.support.trips import (
    DRIFTED_ARROW_SCHEMA,
    TYPED_ARROW_SCHEMA,
    parse_time,
    add_data_file,
    raw_rows,
    make_trip,
    values,
)

# Maps each SQL statement name to two callables: start the job on a raw stream, read its output.
JOBS = {
    "clean_trips": (
        lambda raw_df, zones_df, warehouse: trips.clean_arriving_trips(
            raw_df, warehouse
        ),
        lambda warehouse: warehouse.clean.read(),
    ),
    "quarantine_rejected_trips": (
        lambda raw_df, zones_df, warehouse: trips.clean_arriving_trips(
            raw_df, warehouse
        ),
        lambda warehouse: warehouse.rejected_trips.read(),
    ),
    "stream_dedupe_trips": (
        lambda raw_df, zones_df, warehouse: trips.pass_on_new_trips(raw_df, warehouse),
        lambda warehouse: trips.first_seen_table(warehouse).read(),
    ),
    "stream_reversal_alerts": (
        lambda raw_df, zones_df, warehouse: trips.alert_on_reversals(raw_df, warehouse),
        lambda warehouse: trips.reversal_alerts_table(warehouse).read(),
    ),
    "stream_quality_counts": (
        lambda raw_df, zones_df, warehouse: summaries.track_quality_counts(
            raw_df, warehouse
        ),
        lambda warehouse: summaries.quality_counts_table(warehouse).read(),
    ),
    "daily_summary": (
        lambda raw_df, zones_df, warehouse: summaries.track_daily_summary(
            clean(raw_df), warehouse
        ),
        lambda warehouse: summaries.daily_summary_table(warehouse).read().drop("year"),
    ),
    "stream_pickup_ranking": (
        lambda raw_df, zones_df, warehouse: summaries.track_pickup_ranking(
            clean(raw_df), warehouse
        ),
        lambda warehouse: summaries.pickup_ranking_table(warehouse).read(),
    ),
    "stream_borough_demand": (
        lambda raw_df, zones_df, warehouse: summaries.track_borough_demand(
            clean(raw_df), zones_df, warehouse
        ),
        lambda warehouse: summaries.borough_demand_table(warehouse)
        .read()
        .drop("month"),
    ),
    "stream_zone_sessions": (
        lambda raw_df, zones_df, warehouse: PickupSessions(warehouse).start(
            clean(raw_df)
        ),
        lambda warehouse: PickupSessions(warehouse).read(),
    ),
}


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Crash the stream once, after the second micro-batch is written but before it is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crash_batch_ids = [1]

    def patched_foreach_batch(writer, sink):
        def write_and_maybe_crash(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id in crash_batch_ids:
                crash_batch_ids.remove(batch_id)
                raise SimulatedCrash(FAILURE_MESSAGE)

        return original_foreach_batch(writer, write_and_maybe_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.usefixtures("stop_after_second_batch")
@pytest.mark.parametrize("statement", JOBS)
def test_stream_matches_sql_across_micro_batches_and_restarts(
    spark, warehouse, tmp_path, awkward_folder, statement
):
    dataset = Dataset(spark, awkward_folder)
    landing_dir = tmp_path / "landing"
    rows = pq.read_table(dataset.raw_path).to_pylist()
    random.Random(5).shuffle(rows)
    start_job, read_output = JOBS[statement]

    def run_stream():
        raw_df = read_file_stream(spark, str(landing_dir), files_per_batch=1)
        start_job(raw_df, dataset.zones(), warehouse).awaitTermination()

    add_data_file(landing_dir, rows[0::3])
    add_data_file(landing_dir, rows[1::3])
    with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
        run_stream()
    add_data_file(landing_dir, [])
    add_data_file(landing_dir, rows[2::3])
    run_stream()
    run_stream()
    assert_matches_sql(read_output(warehouse), load_sql(statement), awkward_folder)


def test_cleaning_stream_recovers_from_crash_between_table_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    raw_df = read_file_stream(
        spark, add_data_file(tmp_path, [make_trip(), make_trip(fare_amount=0.0)])
    )
    crash_at_call(monkeypatch, trips, "append_once", 2)
    with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
        trips.clean_arriving_trips(raw_df, warehouse).awaitTermination()
    trips.clean_arriving_trips(raw_df, warehouse).awaitTermination()
    assert (
        warehouse.clean.read().count(),
        warehouse.rejected_trips.read().count(),
    ) == (1, 1)


@pytest.mark.usefixtures("stop_after_second_batch")
def test_files_are_ingested_exactly_once_with_first_month_schema(warehouse, tmp_path):
    january = MonthlyFile("2023-01", str(tmp_path / "january"))
    february = MonthlyFile("2023-02", str(tmp_path / "february"))
    add_data_file(january.path, [make_trip()], TYPED_ARROW_SCHEMA)
    add_data_file(january.path, [make_trip()], TYPED_ARROW_SCHEMA)
    with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
        trips.load_arriving_month(
            warehouse, january, files_per_batch=1
        ).awaitTermination()
    add_data_file(january.path, [make_trip(passenger_count=3)], TYPED_ARROW_SCHEMA)
    add_data_file(february.path, [make_trip(passenger_count=0.6)], DRIFTED_ARROW_SCHEMA)
    for source in (january, february, february):
        trips.load_arriving_month(warehouse, source).awaitTermination()
    assert values(warehouse.raw.read(), MONTH, "passenger_count") == [
        ("2023-01", 2),
        ("2023-01", 2),
        ("2023-01", 3),
        ("2023-02", 1),
    ]


def test_stream_restart_fails_when_checkpoint_is_missing(
    spark, warehouse, tmp_path, monkeypatch
):
    raw_df = read_file_stream(spark, add_data_file(tmp_path, [make_trip()]))
    trips.clean_arriving_trips(raw_df, warehouse).awaitTermination()
    monkeypatch.setattr(
        warehouse, "checkpoint_folder", lambda name: str(tmp_path / "elsewhere")
    )
    with pytest.raises(
        RuntimeError, match="analytics.clean_trips, but its checkpoint is gone"
    ):
        trips.clean_arriving_trips(raw_df, warehouse)


def test_stream_rejects_month_already_loaded_in_batch(spark, warehouse, tmp_path):
    warehouse.raw.replace(raw_rows(spark, [make_trip()]))
    january = MonthlyFile(
        "2023-01", add_data_file(tmp_path, [make_trip()], TYPED_ARROW_SCHEMA)
    )
    with pytest.raises(ValueError, match="already loaded"):
        trips.load_arriving_month(warehouse, january)


def test_running_stream_ingests_new_files_and_preserves_session_config(
    spark, warehouse, tmp_path
):
    original_conf = {key: spark.conf.get(key, None) for key in LARGE_STATE_SETTINGS}
    landing_dir = Path(
        add_data_file(tmp_path / "landing", [make_trip(fare_amount=-15.0)])
    ).parent
    raw_df = read_file_stream(spark, str(landing_dir))
    query = trips.alert_on_reversals(raw_df, warehouse, "100 milliseconds")
    try:
        alert_counts = []
        for rows in ([], [make_trip()], [make_trip(), make_trip(fare_amount=-15.0)]):
            staged_file = Path(add_data_file(tmp_path / "upload", rows))
            (landing_dir / staged_file.name).hardlink_to(staged_file)
            query.processAllAvailable()
            alert_counts.append(trips.reversal_alerts_table(warehouse).read().count())
    finally:
        query.stop()
    assert alert_counts == [0, 1, 1]
    assert {
        key: spark.conf.get(key, None) for key in LARGE_STATE_SETTINGS
    } == original_conf


@pytest.mark.usefixtures("stop_after_second_batch")
def test_hourly_windows_are_published_once_and_late_trips_are_retained(
    spark, warehouse, tmp_path
):
    job = closed_hours.ClosedHours(warehouse, grace_seconds=1800, min_locations=1)

    def ingest_trips(*pickup_times):
        add_data_file(tmp_path / "landing", [make_trip(time) for time in pickup_times])
        job.start(
            clean(read_file_stream(spark, str(tmp_path / "landing")))
        ).awaitTermination()
        return values(job.published.read(), "hour_start", "total_trips")

    assert ingest_trips("08:10", "09:29", "2036-02-07 06:00") == []
    with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
        ingest_trips("08:50", "09:30")
    assert ingest_trips() == [(parse_time("08:00"), 2)]
    assert ingest_trips("08:55", "09:45", "10:30") == [
        (parse_time("08:00"), 2),
        (parse_time("09:00"), 3),
    ]
    assert values(job.late.read(), "tpep_pickup_datetime") == [parse_time("08:55")]
    assert values(job.account().drop("pickup_location_id"), "*") == [
        (parse_time("08:00"), 2, 0, 1),
        (parse_time("09:00"), 3, 0, 0),
        (parse_time("10:00"), 0, 1, 0),
        (parse_time("2036-02-07 06:00"), 0, 1, 0),
    ]


def test_outlier_timestamps_within_month_do_not_close_windows(
    spark, warehouse, tmp_path
):
    job = closed_hours.ClosedHours(warehouse)

    def make_trips_at(pickup_time, num_locations=100):
        return [
            make_trip(pickup_time, origin=origin) for origin in range(num_locations)
        ]

    single_location_outliers = [make_trip("2023-01-31 23:00")] * 500
    sparse_outliers = make_trips_at("2023-01-25 04:00", num_locations=4)
    for rows in (
        single_location_outliers,
        make_trips_at("2023-01-02 08:00") + sparse_outliers,
        make_trips_at("2023-01-03 08:00"),
    ):
        add_data_file(tmp_path / "landing", rows)
        job.start(
            clean(read_file_stream(spark, str(tmp_path / "landing")))
        ).awaitTermination()
    assert job.late.read().isEmpty()
    assert set(values(job.published.read(), "hour_start")) == {
        parse_time("2023-01-02 08:00")
    }


def test_late_trip_merges_sessions_across_midnight_and_rewrites_only_its_partition(
    spark, warehouse, tmp_path
):
    def ingest_trips(*pickup_times):
        job = PickupSessions(warehouse)
        add_data_file(tmp_path / "landing", [make_trip(time) for time in pickup_times])
        job.start(
            clean(read_file_stream(spark, str(tmp_path / "landing")))
        ).awaitTermination()
        return values(job.read(), "first_pickup", "total_trips"), get_data_file_mtimes(
            job.table.path
        )

    pickup_times = ["2023-01-05 12:00", "23:45", "2023-01-11 00:10"]
    sessions, mtimes_before = ingest_trips(*pickup_times)
    assert sessions == [(parse_time(time), 1) for time in pickup_times]
    sessions, mtimes_after = ingest_trips("23:55")
    assert sessions == [(parse_time(pickup_times[0]), 1), (parse_time("23:45"), 3)]
    assert {
        path.parent.name for path, _ in mtimes_before.items() ^ mtimes_after.items()
    } == {"day=2023-01-10"}


@pytest.mark.parametrize("built_by", ["job", "hand"])
def test_cleaning_stream_rejects_already_cleaned_month(
    spark, warehouse, tmp_path, built_by
):
    warehouse.raw.replace(raw_rows(spark, [make_trip()]))
    if built_by == "job":
        run_stages(warehouse, stages=["transform"])
    else:
        warehouse.clean.replace(clean(warehouse.raw.read()))

    def ingest_month(month):
        add_data_file(tmp_path / "landing", [make_trip(source_month=month)])
        raw_df = read_file_stream(spark, str(tmp_path / "landing"))
        trips.clean_arriving_trips(raw_df, warehouse).awaitTermination()

    ingest_month("2023-02")
    with pytest.raises(StreamingQueryException, match="has cleaned month 2023-01"):
        ingest_month("2023-01")
    assert values(warehouse.clean.read(), MONTH) == ["2023-01", "2023-02"]
