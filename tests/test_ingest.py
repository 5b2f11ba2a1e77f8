import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabledger.operators.cleaning import clean
from cabledger.plans import ingest, queries
from cabledger.plans.runs import Run, recorded_run
from cabledger.schema import MONTH, RAW_SCHEMA, TRIP_SCHEMA
from cabledger.sources.monthly import MonthlyFile, read_months
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.trips import load_arriving_month
from tests.support.storage import (
    FAILURE_MESSAGE,
    FailingFile,
    SimulatedCrash,
    get_data_file_mtimes,
    crash_at_call,
)
from tests.support.trips import (
    DRIFTED_ARROW_SCHEMA,
    TEXT_ARROW_SCHEMA,
    TYPED_ARROW_SCHEMA,
    as_text,
    add_data_file,
    make_monthly_file,
    make_trip,
    values,
)


def run_ingest(warehouse, *files, quarantine=False):
    with recorded_run(warehouse, "test") as run:
        return ingest.ingest(run, files, quarantine)


@pytest.fixture
def january(tmp_path):
    return make_monthly_file(
        tmp_path, "2023-01", [make_trip(), make_trip(), make_trip(None, vendorid=None)]
    )


def test_drifted_schema_is_mapped_by_column_position(warehouse, tmp_path, january):
    rows = [
        make_trip(passenger_count=count, airport_fee=1.25) for count in (0.5, 1.7, 2.5)
    ]
    run_ingest(
        warehouse,
        january,
        make_monthly_file(tmp_path, "2023-02", rows, DRIFTED_ARROW_SCHEMA),
    )
    assert warehouse.raw.read().schema == RAW_SCHEMA
    stored = values(
        warehouse.raw.read_partitions("2023-02"), "passenger_count", "airport_fee"
    )
    assert stored == [(0, 1.25), (2, 1.25), (2, 1.25)]


def test_skips_loaded_month_regardless_of_file_contents(warehouse, tmp_path, january):
    assert run_ingest(warehouse, january, january) == [
        ("2023-01", "loaded", 3, 3, 3),
        ("2023-01", "skipped", 0, 3, 3),
    ]
    mtimes_before = get_data_file_mtimes(warehouse.raw.path)
    changed_file = make_monthly_file(tmp_path, "2023-01", [make_trip()])
    assert run_ingest(warehouse, changed_file) == [("2023-01", "skipped", 0, 3, 3)]
    assert get_data_file_mtimes(warehouse.raw.path) == mtimes_before
    audit_df = warehouse.audit_trail.read()
    assert values(audit_df, "run_no", "step", "row_count") == [(1, "2023-01", 3)]


def test_missing_file_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="2023-01"):
        run_ingest(warehouse, MonthlyFile("2023-01", str(tmp_path / "absent.parquet")))


@pytest.mark.parametrize(
    ("rows", "schema", "cause"),
    [
        ([make_trip()], TYPED_ARROW_SCHEMA.remove(3), "expected 19 columns, found 18"),
        (
            [make_trip(), make_trip(passenger_count=math.nan)],
            DRIFTED_ARROW_SCHEMA,
            "passenger_count",
        ),
        (
            [as_text(make_trip()), as_text(make_trip(extra="n/a"))],
            TEXT_ARROW_SCHEMA,
            "extra",
        ),
    ],
)
def test_rejects_month_incompatible_with_table_schema(
    spark, warehouse, tmp_path, january, rows, schema, cause
):
    february = make_monthly_file(tmp_path, "2023-02", rows, schema)
    with pytest.raises(ingest.MonthRejectedError, match=f"2023-02.*{cause}"):
        run_ingest(warehouse, january, february)
    assert warehouse.raw.partitions() == ["2023-01"]
    with pytest.raises(Exception, match=cause):
        read_months(spark, [january, february]).collect()


def test_failed_load_leaves_no_partial_data_and_can_be_retried(
    spark, warehouse, tmp_path, january
):
    for vendor in (1, 1, 1, 6):
        add_data_file(
            tmp_path / "february",
            [make_trip(), make_trip(vendorid=vendor)],
            TYPED_ARROW_SCHEMA,
        )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        run_ingest(
            warehouse, january, FailingFile("2023-02", str(tmp_path / "february"))
        )
    assert values(warehouse.raw.read(), MONTH) == ["2023-01"] * 3

    reopened = Warehouse(spark, warehouse.root)
    assert run_ingest(
        reopened, january, MonthlyFile("2023-02", str(tmp_path / "february"))
    ) == [
        ("2023-01", "skipped", 0, 3, 3),
        ("2023-02", "loaded", 8, 8, 11),
    ]
    runs_df = reopened.run_history.read()
    assert values(runs_df, "run_no", "status") == [(1, "failed"), (2, "succeeded")]


def test_ignores_orphaned_staging_files(warehouse, tmp_path, january):
    ingest.create_raw_table(warehouse, TRIP_SCHEMA)
    add_data_file(
        tmp_path / "warehouse/raw/trips/.spark-staging-1" / f"{MONTH}=2023-01",
        [make_trip()],
        TYPED_ARROW_SCHEMA,
    )
    assert run_ingest(warehouse, january) == [("2023-01", "loaded", 3, 3, 3)]
    assert warehouse.raw.read().count() == 3


def test_quarantines_malformed_rows_once_with_raw_values(warehouse, tmp_path, january):
    # The malformed values are synthetic.
    rows = [
        as_text(make_trip(extra=" ")),
        as_text(make_trip(vendorid=" two ", tip_amount="1,50")),
    ]
    march = make_monthly_file(tmp_path, "2023-03", rows, TEXT_ARROW_SCHEMA)
    for _ in range(2):
        run_ingest(warehouse, january, march, quarantine=True)
        assert values(warehouse.raw.read_partitions("2023-03"), "extra") == [None]
        quarantine = warehouse.unreadable_rows.read()
        quarantined_rows = values(quarantine, "vendorid", "tip_amount", "bad_columns")
        assert quarantined_rows == [(" two ", "1,50", "vendorid,tip_amount")]


def test_first_file_determines_column_names(warehouse, tmp_path, january):
    table = pa.Table.from_pylist([make_trip()], TYPED_ARROW_SCHEMA)
    pq.write_table(
        table.rename_columns([name.upper() for name in TYPED_ARROW_SCHEMA.names]),
        tmp_path / "first",
    )
    run_ingest(warehouse, MonthlyFile("2022-12", str(tmp_path / "first")), january)
    assert warehouse.raw.read().columns[0] == "VENDORID"
    assert values(warehouse.raw.read(), "vendorid") == [None, 1, 1, 1]


def test_missing_raw_table_is_treated_as_empty(warehouse):
    counts = ingest.count_rows_by_month(warehouse.raw)
    assert values(ingest.summarize_load_status(counts, ["2023-01"]), "*") == [
        ("month", "2023-01", 0, False),
        ("total", None, 0, False),
    ]
    assert values(ingest.summarize_load_status(counts, []), "*") == [
        ("total", None, 0, False)
    ]


def test_month_load_counts_are_zero_without_raw_table(spark, tmp_path):
    assert values(queries.month_load_counts(spark, str(tmp_path)), "row_count") == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("stopped", [(Run, "audit"), (ingest, "_close_marker")])
@pytest.mark.parametrize("quarantine", [False, True])
def test_rerun_after_crash_records_audit_entry_exactly_once(
    warehouse, tmp_path, monkeypatch, stopped, quarantine
):
    january = make_monthly_file(tmp_path, "2023-01", [make_trip(), make_trip()])
    crash_at_call(monkeypatch, *stopped, 1)
    with pytest.raises(SimulatedCrash):
        run_ingest(warehouse, january, quarantine=quarantine)
    assert [run_ingest(warehouse, january)[0].action for _ in range(2)] == [
        "skipped"
    ] * 2
    expected = [(1, "2023-01", 2)] + [(1, "2023-01 unreadable", 0)] * quarantine
    assert (
        values(warehouse.audit_trail.read(), "run_no", "step", "row_count") == expected
    )


def test_cached_row_counts_refresh_when_partition_changes(warehouse, tmp_path):
    january = make_monthly_file(tmp_path, "2023-01", [make_trip()])
    assert [run_ingest(warehouse, january)[0].month_rows for _ in range(2)] == [1, 1]
    warehouse.raw.append(warehouse.raw.read())
    assert run_ingest(warehouse, january)[0].month_rows == 2


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_tz_aware_timestamps_load_independently_of_session_time_zone(
    warehouse, tmp_path, session_settings, session_zone
):
    session_settings({"spark.sql.session.timeZone": session_zone})
    tz_aware_schema = pa.schema(
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in TYPED_ARROW_SCHEMA
    )
    path = add_data_file(tmp_path, [make_trip("08:00:00.000001")], tz_aware_schema)
    run_ingest(
        warehouse,
        MonthlyFile("2023-01", path),
        MonthlyFile("2023-02", path, "Pacific/Honolulu"),
    )
    load_arriving_month(warehouse, MonthlyFile("2023-03", path)).awaitTermination()
    trips_df = clean(warehouse.raw.read())
    assert values(trips_df, MONTH, "pickup_date", "pickup_hour") == [
        ("2023-01", date(2023, 1, 10), 8),
        ("2023-02", date(2023, 1, 9), 22),
        ("2023-03", date(2023, 1, 10), 8),
    ]
    assert {ts.microsecond for ts in values(trips_df, "tpep_pickup_datetime")} == {1}
