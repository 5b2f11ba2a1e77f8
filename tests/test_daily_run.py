from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from cabledger.operators.rules import STANDARD_RULES, RuleThresholds, Rule
from cabledger.plain_sql import load_sql
from cabledger.plans import export, queries, summary, transform, upkeep
from cabledger.plans.daily import Settings, run_stages
from cabledger.plans.runs import StageError, recorded_run, find_unfinished_runs
from cabledger.schema import MONTH, RAW_SCHEMA
from cabledger.sources.dataset import Dataset
from cabledger.sources.monthly import MonthlyFile
from cabledger.sources.table import Table
from cabledger.sources.warehouse import TableNames, Warehouse
from tests.support.comparison import assert_matches_sql
from tests.support.folders import write_folder
from tests.support.storage import SimulatedCrash, get_data_file_mtimes, crash_at_call
from tests.support.tasks import recorded_tasks
from tests.support.trips import (
    clean_rows,
    make_monthly_file,
    make_trips_failing_each_rule,
    raw_rows,
    make_trip,
    values,
)


@pytest.fixture
def files(tmp_path):
    february_trips = [
        make_trip("2023-02-01 09:00", origin=None, payment_type=None, fare_amount=10.0)
    ] * 2
    return [
        make_monthly_file(tmp_path, "2023-01", make_trips_failing_each_rule()),
        make_monthly_file(tmp_path, "2023-02", february_trips),
    ]


def read_csv_reports(warehouse):
    folder = Path(warehouse.report_folder.removeprefix("file:"))
    return {path.name: path.read_text().splitlines() for path in folder.glob("*.csv")}


def test_run_writes_standard_reports(warehouse, files):
    run_stages(warehouse, Settings(files))
    assert read_csv_reports(warehouse) == {
        "daily_summary.csv": [
            "date,total_trips,avg_fare_amount,avg_trip_duration_minutes,avg_trip_distance_miles",
            "2023-01-10,1,15.0,30.0,5.0",
            "2023-02-01,2,10.0,30.0,5.0",
        ],
        "hourly_demand.csv": [
            "hour_of_day,avg_trip_count_per_day,avg_fare_amount",
            "8,1.0,15.0",
            "9,2.0,10.0",
        ],
        "pickup_location_ranking.csv": [
            "pickup_location_id,total_trips,avg_fare_amount",
            ",2,10.0",
            "100,1,15.0",
        ],
        "payment_type_breakdown.csv": [
            "payment_type_code,payment_type_label,total_trips,avg_fare_amount,avg_total_amount",
            ",Other,2,10.0,19.3",
            "1,Credit Card,1,15.0,19.3",
        ],
    }


def test_rerun_is_idempotent_and_appends_audit_records(warehouse, files):
    run_stages(warehouse, Settings(files))
    raw_mtimes = get_data_file_mtimes(warehouse.raw.path)
    audit_mtimes = get_data_file_mtimes(warehouse.audit_trail.path)
    trips = values(warehouse.clean.read(), "*")
    reports = read_csv_reports(warehouse)
    run_stages(warehouse, Settings(files))

    assert get_data_file_mtimes(warehouse.raw.path) == raw_mtimes
    assert (values(warehouse.clean.read(), "*"), read_csv_reports(warehouse)) == (
        trips,
        reports,
    )
    assert (
        audit_mtimes.items() < get_data_file_mtimes(warehouse.audit_trail.path).items()
    )
    runs = warehouse.run_history.read().orderBy("run_no").collect()
    assert [run.status for run in runs] == ["succeeded"] * 2
    assert runs[0].started_at < runs[1].started_at and runs[0].duration_seconds > 0


def test_rule_audit_entries_include_timestamp_percentage_and_reason(warehouse, files):
    run_stages(warehouse, Settings(files), ["ingest", "transform"])
    entries = {row.step: row for row in warehouse.audit_trail.read().collect()}
    assert all(entry.logged_at for entry in entries.values())
    for rule in STANDARD_RULES:
        assert entries[rule.name][-3:] == (1, pytest.approx(100 / 9), rule.reason)


def test_audit_counts_match_reference_sql(spark, awkward_folder):
    audit_df = queries.quality_audit(spark, awkward_folder).select("step", "row_count")
    assert_matches_sql(audit_df, load_sql("cleaning_counts"), awkward_folder)


def test_duplicate_rule_names_are_rejected():
    with pytest.raises(ValueError, match="zero_distance"):
        Settings(extra_rules=[Rule("zero_distance", "trip_distance > 1", "too short")])


def test_stricter_thresholds_can_empty_clean_table_partition(warehouse, files):
    run_stages(warehouse, Settings(files), ["ingest", "transform"])
    run_stages(warehouse, Settings(limits=RuleThresholds(min_fare=12)), ["transform"])
    assert values(warehouse.clean.read(), MONTH) == ["2023-01"]


def test_empty_raw_table_produces_empty_clean_table_and_header_only_reports(warehouse):
    warehouse.raw.create_if_absent(RAW_SCHEMA)
    assert (
        run_stages(warehouse).cleaning.clean_rows == warehouse.clean.read().count() == 0
    )
    assert [len(lines) for lines in read_csv_reports(warehouse).values()] == [1] * 4


def test_stage_failure_aborts_run_and_is_recorded(warehouse, files, tmp_path):
    missing_file = MonthlyFile("2023-03", str(tmp_path / "absent"))
    with pytest.raises(StageError) as exc_info:
        run_stages(warehouse, Settings([*files, missing_file]))
    assert exc_info.value.stage == "ingest"
    assert not warehouse.clean.exists()
    (run,) = warehouse.run_history.read().collect()
    assert run.status == "failed" and "2023-03" in run.error


def test_export_fails_fast_and_names_failing_report(spark, warehouse):
    warehouse.clean.replace(clean_rows(spark, [make_trip()]))
    columns = {"first": "vendorid", "broken": "no_such_column", "last": "vendorid"}
    reports = {name: lambda df, name=name: df.select(columns[name]) for name in columns}
    with pytest.raises(export.ReportError, match="broken"):
        export.export_reports(warehouse, reports)
    assert list(read_csv_reports(warehouse)) == ["first.csv"]


def test_standard_reports_share_one_scan(spark, warehouse, tmp_path):
    warehouse.clean.replace(clean_rows(spark, [make_trip()] * 1000))
    with recorded_tasks(spark, tmp_path) as tasks:
        export.export_reports(warehouse)
    assert sum(task.rows_read for task in tasks) // 1000 == 1


def test_exported_reports_match_individually_computed_reports(
    spark, warehouse, awkward_folder
):
    zero_key_trip = make_trip("1970-01-01 00:00", origin=0, payment_type=0)
    null_key_trip = make_trip(origin=None, payment_type=None)
    edge_cases_df = clean_rows(spark, [zero_key_trip, null_key_trip] * 50)
    # Custom rules can allow trips with a null pickup time or fare.
    null_columns = ("pickup_date", "pickup_hour", "fare_amount")
    nulls_df = edge_cases_df.withColumns({name: lit(None) for name in null_columns})
    warehouse.clean.replace(
        Dataset(spark, awkward_folder)
        .clean_trips()
        .union(edge_cases_df)
        .union(nulls_df)
    )
    exported = export.export_reports(warehouse)
    for name, report in export.get_standard_reports().items():
        assert (
            exported[name].read().collect() == report(warehouse.clean.read()).collect()
        )


def test_export_unpersists_cached_data_on_failure(spark, warehouse):
    warehouse.clean.replace(clean_rows(spark, [make_trip()]))
    cached_before = set(spark._jsc.getPersistentRDDs())
    reports = export.get_standard_reports() | {
        "broken": lambda df: df.select("no_such_column")
    }
    with pytest.raises(export.ReportError, match="broken"):
        export.export_reports(warehouse, reports)
    assert len(read_csv_reports(warehouse)) == 4
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_rerun_scans_each_table_once_per_run(spark, tmp_path):
    rows = [make_trip(source_month="2022-12")] * 1000 + [
        make_trip(source_month="2022-12", fare_amount=None)
    ]
    folder = write_folder(tmp_path / "data", rows)
    with recorded_tasks(spark, tmp_path) as tasks:
        output_counts_df = queries.daily_rerun(spark, folder)
    table_counts_df = output_counts_df.filter("output IN ('raw', 'clean')")
    assert (
        values(table_counts_df, "output", "row_count")
        == [("clean", 1000)] * 2 + [("raw", 1001)] * 2
    )
    # Two extra scans run first: one to copy the raw table and one to find its loaded months.
    assert sum(task.rows_read for task in tasks) // 1000 == 2 + 2 * 2


def test_tables_are_queryable_through_catalog(spark, tmp_path, files):
    names = TableNames("landed.rides", "curated.rides")
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), names, in_catalog=True)
    for num_files, expected_counts in ((1, (7, 1)), (2, (9, 3))):
        run_stages(warehouse, Settings(files[:num_files]), ["ingest", "transform"])
        assert (
            spark.table(names.raw).count(),
            spark.table(names.clean).count(),
        ) == expected_counts

    statement = "-- a comment\nSELECT max(PULocationID) top FROM curated.rides;"
    (tmp_path / "mine.sql").write_text(statement)
    export.export_sql_report(warehouse, str(tmp_path / "mine.sql"), single_file=True)
    assert read_csv_reports(warehouse) == {"mine.csv": ["top", "100"]}

    conflicting_warehouse = Warehouse(
        spark, str(tmp_path / "elsewhere"), names, in_catalog=True
    )
    with pytest.raises(StageError, match="already has a table"):
        run_stages(conflicting_warehouse, Settings(files), ["ingest"])


def test_missing_or_invalid_sql_file_raises(spark, warehouse, tmp_path):
    warehouse.raw.create_if_absent(RAW_SCHEMA)
    with pytest.raises(FileNotFoundError):
        export.export_sql_report(warehouse, str(tmp_path / "absent.sql"))
    (tmp_path / "wrong.sql").write_text("SELECT nothing FROM raw_trips")
    with pytest.raises(export.ReportError, match="wrong"):
        export.export_sql_report(warehouse, str(tmp_path / "wrong.sql"))
    assert not spark.catalog.tableExists("raw_trips")


def test_refresh_cleans_only_new_months_and_matches_full_rebuild(warehouse, files):
    run_stages(warehouse, Settings(files[:1]), ["ingest", "transform"])
    january_mtimes = get_data_file_mtimes(warehouse.clean.path)
    run_stages(warehouse, Settings(files), ["ingest"])
    with recorded_run(warehouse, "test") as run:
        assert [transform.refresh_clean_table(run) for _ in range(2)] == [
            ["2023-02"],
            [],
        ]
    assert january_mtimes.items() < get_data_file_mtimes(warehouse.clean.path).items()

    refreshed_rows = values(warehouse.clean.read(), "*")
    run_stages(warehouse, stages=["transform"])
    assert values(warehouse.clean.read(), "*") == refreshed_rows


def test_refresh_reprocesses_months_only_when_data_or_rules_change(spark, warehouse):
    def run_refresh(**thresholds):
        settings = Settings(incremental=True, limits=RuleThresholds(**thresholds))
        return run_stages(warehouse, settings, ["transform"]).refreshed_months

    warehouse.raw.replace(
        raw_rows(spark, [make_trip(), make_trip(source_month="a/b", fare_amount=0.0)])
    )
    assert run_refresh() == ["2023-01", "a/b"]
    mtimes_before = get_data_file_mtimes(warehouse.clean.path), get_data_file_mtimes(
        warehouse.audit_trail.path
    )
    assert run_refresh() == []
    assert (
        get_data_file_mtimes(warehouse.clean.path),
        get_data_file_mtimes(warehouse.audit_trail.path),
    ) == mtimes_before

    for _ in range(2):
        warehouse.raw.append(raw_rows(spark, [make_trip()]))
    assert run_refresh() == ["2023-01"]
    assert warehouse.clean.read().count() == 3

    upkeep.compact_warehouse(warehouse)
    assert len(get_data_file_mtimes(warehouse.raw.path)) == 2
    assert run_refresh() == []
    assert run_refresh(min_fare=20) == ["2023-01", "a/b"]
    assert warehouse.clean.read().isEmpty()


def test_incremental_run_skips_already_cleaned_months(warehouse, files):
    def run_incremental(input_files):
        settings = Settings(input_files, incremental=True)
        return run_stages(warehouse, settings, ["ingest", "transform"]).refreshed_months

    warehouse.raw.create_if_absent(RAW_SCHEMA)
    assert run_incremental([]) == warehouse.clean.read().collect() == []
    assert run_incremental(files[:1]) == ["2023-01"]
    january_mtimes = get_data_file_mtimes(warehouse.clean.path)
    assert run_incremental(files) == ["2023-02"]
    assert january_mtimes.items() < get_data_file_mtimes(warehouse.clean.path).items()


def test_run_is_unfinished_until_recorded(warehouse):
    with recorded_run(warehouse, "long"):
        with recorded_run(warehouse, "short"):
            assert find_unfinished_runs(warehouse) == [1, 2]
        assert find_unfinished_runs(warehouse) == [1]
    assert find_unfinished_runs(warehouse) == []


def test_daily_totals_upsert_is_idempotent_after_crash(spark, warehouse, monkeypatch):
    summary.upsert_daily_totals(
        warehouse,
        clean_rows(spark, [make_trip(), make_trip("2023-01-09 08:00")]),
        "2023-01",
    )
    late_arriving_df = clean_rows(
        spark, [make_trip(fare_amount=20.0), make_trip("2023-02-01 08:00")]
    )
    crash_at_call(monkeypatch, Table, "replace_partitions", 1)
    with pytest.raises(SimulatedCrash):
        summary.upsert_daily_totals(warehouse, late_arriving_df, "2023-02")
    for _ in range(2):
        assert not summary.upsert_daily_totals(warehouse, late_arriving_df, "2023-02")
        summary_df = summary.read_summary(warehouse, "2023-02")
        assert values(summary_df, "change", "total_trips", "avg_fare_amount") == [
            ("amended", 2, 17.5),
            ("new", 1, 15.0),
            ("unchanged", 1, 15.0),
        ]


def test_daily_summary_reflects_reissue_and_rollback(spark, warehouse):
    summary.upsert_daily_totals(
        warehouse, clean_rows(spark, [make_trip(fare_amount=30.0)]), "2023-02"
    )
    original = [make_trip(), make_trip(), make_trip("2023-01-09 08:00")]
    reissued = [make_trip(fare_amount=10.0)]
    for rows, expected in 2 * [
        (original, [(1, 15.0), (3, 20.0)]),
        (reissued, [(2, 20.0)]),
    ]:
        assert summary.upsert_daily_totals(
            warehouse, clean_rows(spark, rows), "2023-01"
        )
        summary_df = summary.read_summary(warehouse, "2023-01")
        assert values(summary_df, "total_trips", "avg_fare_amount") == expected


def test_derived_tables_are_overwritten_on_rerun(spark, warehouse):
    for day in ("2003-01-01", "2022-12-31"):
        rows = [
            make_trip(f"{day} 08:00"),
            make_trip(f"{day} 08:00"),
            make_trip(fare_amount=0.0),
        ]
        partitioned_table = transform.store_by_pickup_month(
            warehouse, clean_rows(spark, rows)
        )
        assert partitioned_table.partitions() == [day[:7]]
        assert (
            transform.store_distinct_trips(warehouse, raw_rows(spark, rows))
            .read()
            .count()
            == 2
        )
        assert (
            transform.store_rejected_trips(warehouse, raw_rows(spark, rows))
            .read()
            .count()
            == 1
        )
