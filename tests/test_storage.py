import math
from datetime import datetime
from itertools import cycle, product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit

from cabledger.schema import MONTH, PICKUP, RAW_SCHEMA
from cabledger.sources.changes import (
    append_once,
    recover_pending_changes,
    rewrite_once,
    upsert_once,
)
from cabledger.sources.csv_files import read_csv, write_csv_file, write_csv_folder
from cabledger.sources.filesystem import Files
from cabledger.sources.monthly import MonthlyFile, files_for_months
from cabledger.sources.scratch import materialize, shared_folder
from cabledger.sources.table import MissingTableError, ReadOnlyTable, Table
from tests.support.storage import (
    FAILURE_MESSAGE,
    SimulatedCrash,
    get_data_file_mtimes,
    inject_failure_where,
    crash_at_call,
)
from tests.support.trips import add_data_file, raw_rows, make_trip, values


def months(spark, *labels, **overrides):
    return raw_rows(
        spark, [make_trip(source_month=label, **overrides) for label in labels]
    )


def test_empty_table_preserves_schema(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.raw.read()
    warehouse.raw.create_if_absent(RAW_SCHEMA)
    assert warehouse.raw.read().schema == RAW_SCHEMA
    assert warehouse.raw.read().count() == 0


def test_replace_drops_partitions_missing_from_input(spark, warehouse):
    warehouse.raw.replace(months(spark, "2023-01", "2023-02"))
    warehouse.raw.replace(months(spark, "2023-02", "2023-03"))
    assert values(warehouse.raw.read(), MONTH) == ["2023-02", "2023-03"]
    assert warehouse.raw.partitions() == ["2023-02", "2023-03"]


def test_partition_values_round_trip(spark, warehouse):
    labels = ["", "007", "2023-01", "2023-01 ", "2023/01", "50%"]
    warehouse.raw.replace(months(spark, *labels))
    assert (
        values(warehouse.raw.read(), MONTH)
        == sorted(warehouse.raw.partitions())
        == labels
    )


@pytest.mark.parametrize("partition_by", [MONTH, None])
def test_failed_replace_leaves_table_unchanged(
    spark, warehouse, tmp_path, partition_by
):
    table = warehouse.table("some.trips", partition_by)
    table.replace(months(spark, "2023-01"))
    mtimes_before = get_data_file_mtimes(table.path)
    df = spark.read.parquet(
        add_data_file(tmp_path, [make_trip(), make_trip(vendorid=6)])
    )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.replace(inject_failure_where(df, "vendorid = 6"))
    assert get_data_file_mtimes(table.path) == mtimes_before
    assert table.read().schema == RAW_SCHEMA
    table.replace(months(spark))
    assert table.read().isEmpty()


def test_replace_partition_with_empty_input_clears_partition(spark, warehouse):
    warehouse.raw.replace(months(spark, "2023-01", "2023-02"))
    warehouse.raw.replace_partition("2023-01", months(spark))
    assert values(warehouse.raw.read(), MONTH) == ["2023-02"]


def test_directories_with_unrelated_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    df = months(spark, "2023-01")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path / "mine")).replace(df)
    with pytest.raises(FileExistsError):
        write_csv_folder(df, str(tmp_path), "mine")
    with pytest.raises(PermissionError):
        ReadOnlyTable(spark, str(tmp_path / "mine"), RAW_SCHEMA).replace(df)
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


def test_append_once_is_idempotent_per_change_name(spark, warehouse):
    df = months(spark, "2023-01")
    assert [append_once(warehouse.raw, df, name) for name in "aba"] == [
        True,
        True,
        False,
    ]
    assert warehouse.raw.read().count() == 2
    assert not get_data_file_mtimes(warehouse.raw.meta_path)


@pytest.mark.parametrize("move", [1, 2, 3])
def test_append_recovers_from_crash_between_file_moves(
    spark, warehouse, monkeypatch, move
):
    df = months(spark, "2023-01", "2023-02")
    warehouse.raw.replace(months(spark, "2023-01"))
    crash_at_call(monkeypatch, Files, "move", move)
    with pytest.raises(SimulatedCrash):
        append_once(warehouse.raw, df, "batch")
    append_once(warehouse.raw, df, "batch")
    assert values(warehouse.raw.read(), MONTH) == ["2023-01", "2023-01", "2023-02"]


def test_rewrite_recovers_from_crash_after_old_rows_are_deleted(
    spark, warehouse, monkeypatch
):
    table = warehouse.raw
    table.replace(months(spark, "2023-01"))
    crash_at_call(monkeypatch, Table, "replace_partitions", 1)
    with pytest.raises(SimulatedCrash):
        rewrite_once(
            table, table.read().withColumn("vendorid", col("vendorid") + 1), "change"
        )
    table.replace_partition("2023-01", months(spark))
    recover_pending_changes(table)
    assert values(table.read(), "vendorid") == [2]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table, keys = warehouse.raw, [MONTH, "vendorid"]
    initial_df = months(spark, "2023-01", "2023-02").union(
        months(spark, "2023-02", vendorid=2)
    )
    upsert_once(table, initial_df, keys, "first")
    january_mtimes = get_data_file_mtimes(f"{table.path}/{MONTH}=2023-01")
    upsert_once(table, months(spark, "2023-02", "2023-03", extra=9.0), keys, "second")
    upsert_once(table, months(spark), keys, "nothing")
    assert values(table.read(), *keys, "extra") == [
        ("2023-01", 1, 0.5),
        ("2023-02", 1, 9.0),
        ("2023-02", 2, 0.5),
        ("2023-03", 1, 9.0),
    ]
    assert get_data_file_mtimes(f"{table.path}/{MONTH}=2023-01") == january_mtimes


def test_csv_round_trips_edge_case_values(spark, tmp_path):
    # Stress-test quoting with every string of up to four of these special characters.
    alphabet = ' \t,"\\\n\r#\0é\ufeff'
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    finite = [0.1 + 0.2, -0.0, 5e-324, 1e23, 1.7976931348623157e308]
    numbers = [*finite, math.inf, -math.inf, math.nan, None]
    timestamps = [datetime.min, datetime.max, datetime(2022, 3, 13, 2, 30, 0, 1), None]
    rows = list(zip(strings, cycle(numbers), cycle(timestamps), strings))
    table = pa.table(dict(zip("abcd", zip(*rows))))
    input_df = spark.createDataFrame(
        table, "a string, b double, c timestamp_ntz, d string"
    )

    actual = write_csv_folder(input_df, str(tmp_path), "rows").read().collect()
    expected = [(a or None, b, c, d or None) for a, b, c, d in rows]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, expected))


@pytest.mark.parametrize("write", [write_csv_folder, write_csv_file])
@pytest.mark.parametrize("column", ["passenger_count", "store_and_fwd_flag", PICKUP])
def test_single_column_csv_preserves_nulls(spark, tmp_path, write, column):
    trip_with_null = make_trip() | {column: None}
    report_df = raw_rows(spark, [trip_with_null, make_trip(), trip_with_null]).select(
        column
    )
    assert values(write(report_df, str(tmp_path), "report").read(), column) == values(
        report_df, column
    )


def test_single_file_csv_rejects_oversized_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cabledger.sources.csv_files.MAX_SINGLE_FILE_BYTES", 100)
    with pytest.raises(ValueError, match="as a folder"):
        write_csv_file(spark.range(1000), str(tmp_path), "report")
    assert not list(tmp_path.rglob("*.csv"))


def test_single_file_csv_preserves_order_across_partitions(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report_df = spark.range(50).select("id", lit(None).cast("string").alias("a,b"))
    write_csv_file(report_df.orderBy(desc("id")), str(tmp_path), "report")
    lines = (tmp_path / "report.csv").read_text().splitlines()
    assert lines == ['id,"a,b"', *(f"{row_id}," for row_id in range(49, -1, -1))]


# These files are intentionally malformed.
@pytest.mark.parametrize("content", ["id\nseven\n", "id\n1,2\n", "other\n1\n"])
def test_malformed_csv_fails(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="MALFORMED|header"):
        read_csv(spark, str(tmp_path / "bad.csv"), spark.range(1).schema).collect()


def test_month_range_spans_year_boundary():
    assert files_for_months("in/{month}.parquet", "2022-12", "2023-01") == [
        MonthlyFile("2022-12", "in/2022-12.parquet"),
        MonthlyFile("2023-01", "in/2023-01.parquet"),
    ]


def test_month_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before"):
        files_for_months("in/{month}.parquet", "2023-02", "2023-01")


@pytest.mark.parametrize("label", ["2023-13", "2023-1", "../2023-01", "2023-01\n"])
def test_monthly_file_rejects_invalid_month_label(label):
    with pytest.raises(ValueError):
        MonthlyFile(label, "anywhere")


def test_materialize_writes_to_shared_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert Path(file.removeprefix("file:")).is_relative_to(shared_dir)


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
