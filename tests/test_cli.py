import pytest

from cabledger import cli
from cabledger.plans import analyses
from cabledger.schema import MONTH
from cabledger.sources.dataset import Dataset
from cabledger.sources.warehouse import Warehouse
from tests.support.trips import (
    TYPED_ARROW_SCHEMA,
    add_data_file,
    make_trips_failing_each_rule,
    make_trip,
    values,
    write_rows,
)


@pytest.fixture
def command(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        return cli.main(
            [*map(str, args), "--warehouse", warehouse.root, "--no-catalog"]
        )

    return run_cli


@pytest.fixture
def months(tmp_path):
    write_rows(
        tmp_path / "2023-01.parquet", make_trips_failing_each_rule(), TYPED_ARROW_SCHEMA
    )
    write_rows(
        tmp_path / "2023-02.parquet", [make_trip(vendorid=2)], TYPED_ARROW_SCHEMA
    )
    return ["--months", "2023-01", "2023-02", f"{tmp_path}/{{month}}.parquet"]


def test_run_executes_full_pipeline_from_settings_file(
    command, warehouse, months, tmp_path
):
    rule_args = ["--rule", "vendor", "vendorid = 1", "another vendor"]
    options = [*months, "--max-minutes", "240", *rule_args]
    (tmp_path / "settings").write_text("\n".join(options))
    assert command("run", f"@{tmp_path}/settings", "--output", tmp_path / "out") == 0
    assert values(warehouse.clean.read(), "trip_duration_minutes") == [30, 240]
    assert len(list((tmp_path / "out").glob("*.csv"))) == 4


def test_individual_stage_and_status_commands(command, warehouse, months, capsys):
    for args in (["ingest", *months], ["refresh"], ["transform"], ["export"]):
        assert command(*args) == 0
    jobs = values(warehouse.run_history.read(), "run_no", "job")
    assert jobs == [(1, "ingest"), (2, "refresh"), (3, "transform"), (4, "export")]
    assert command("status", "--file", "2023-03=anywhere") == 0
    assert "2023-03" in capsys.readouterr().out


def test_failure_returns_nonzero_exit_code(command, tmp_path, caplog):
    assert command("run", "--file", f"2023-01={tmp_path}/absent") == 1
    assert command("sql", tmp_path / "absent.sql") == 1
    assert "no file for 2023-01" in caplog.text
    with pytest.raises(SystemExit):
        command("run", "--file", "January")


def test_reissue_derive_and_analyze_commands(command, warehouse, months, tmp_path):
    assert command("run", *months) == 0
    reissue_arg = (
        f"2023-02={add_data_file(tmp_path, [make_trip()], TYPED_ARROW_SCHEMA)}"
    )
    for mode, expected_vendors in (("diff", [2]), ("merge", [1, 2]), ("replace", [1])):
        assert command("reissue", mode, reissue_arg) == 0
        assert (
            values(warehouse.clean.read_partitions("2023-02"), "vendorid")
            == expected_vendors
        )
    for table in cli.commands.DERIVED_TABLES:
        assert command("derive", table) == 0
    assert (
        command("analyze", "daily_trend", "rule_overlap", "--output", tmp_path / "out")
        == 0
    )
    assert list((tmp_path / "out" / "rule_overlap").glob("*.csv"))
    assert command("analyze", "borough_flows") == 1


def test_streaming_commands(command, warehouse, tmp_path):
    assert (
        command(
            "stream",
            "clean-trips",
            add_data_file(tmp_path, make_trips_failing_each_rule()),
        )
        == 0
    )
    assert (
        command(
            "stream-month",
            f"2023-01={add_data_file(tmp_path, [make_trip()], TYPED_ARROW_SCHEMA)}",
        )
        == 0
    )
    assert (warehouse.rejected_trips.read().count(), warehouse.raw.read().count()) == (
        6,
        1,
    )


def test_every_analysis_accepts_warehouse_tables(spark, empty_folder):
    dataset = Dataset(spark, empty_folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.replace(dataset.raw())
    warehouse.clean.replace(dataset.clean_trips())
    for name in analyses.NAMES:
        assert analyses.analyze(warehouse, name, dataset.zones()).columns


def test_verify_and_inspect_fail_only_on_stale_or_invalid_data(
    command, warehouse, months, tmp_path, caplog
):
    assert command("ingest", *months) == command("transform") == command("verify") == 0
    lenient_args = ["--max-minutes", "240"]
    assert command("verify", *lenient_args) == 1
    assert "'2023-01': 'stale'" in caplog.text
    assert (
        command("verify", "--repair", *lenient_args)
        == command("verify", *lenient_args)
        == 0
    )
    assert command("compact") == 0

    for fare, exit_code in ((15.0, 0), (0.0, 1)):
        march_path = add_data_file(
            tmp_path, [make_trip(fare_amount=fare)] * 50, TYPED_ARROW_SCHEMA
        )
        assert command("inspect", "--file", f"2023-03={march_path}") == exit_code
    assert warehouse.raw.partitions() == ["2023-01", "2023-02"]


def test_summary_forecast_and_model_commands(command, warehouse, months, tmp_path):
    assert command("ingest", *months) == command("transform") == 0
    for args in (
        ["summarize", "2023-01"],
        ["balance", "2023-02"],
        ["forecast", "2023-02-01"],
    ):
        assert command(*args, "--output", tmp_path / "out") == 0
    assert sorted(folder.name for folder in (tmp_path / "out").iterdir()) == [
        "balanced_routes_2023-02",
        "daily_totals",
        "distinct_counts",
        "forecast_2023-02-01",
    ]
    assert (
        command("summarize", "2023-03") == command("score", "anomaly", "2023-02") == 1
    )
    assert command("train", "anomaly", "--before", "2023-02") == 0
    assert command("score", "anomaly", "2023-02") == 0
    scores_df = warehouse.table("analytics.anomaly_scores", MONTH).read()
    assert values(scores_df, "vendorid", "is_anomaly") == [(2, False)]
