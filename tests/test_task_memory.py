"""Per-task memory must not grow with table size, even with an externally created SparkSession."""

from contextlib import ExitStack
from datetime import timedelta

import pytest

from cabledger.operators import sizing
from cabledger.plans import transform, upkeep
from cabledger.plans.daily import Settings, run_stages
from cabledger.plans.runs import recorded_run
from cabledger.quality.deliveries import column_profile
from cabledger.schema import PICKUP, RAW_SCHEMA
from cabledger.session import defaulting_to
from tests.support.storage import SimulatedCrash
from tests.support.tasks import recorded_tasks
from tests.support.trips import (
    parse_time,
    add_data_file,
    make_monthly_file,
    raw_rows,
    make_trip,
)

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
TRIPS_PER_FILE = 100
TWO_YEARS_OF_MONTHS = [
    f"{year}-{month:02d}" for year in (2021, 2022) for month in range(1, 13)
]


@pytest.fixture
def plain_session(spark):
    """Yield the session without the concurrent file writers config set by ``build_session``."""
    original_value = spark.conf.get(MAX_FILE_WRITERS_CONF)
    spark.conf.unset(MAX_FILE_WRITERS_CONF)
    yield spark
    spark.conf.set(MAX_FILE_WRITERS_CONF, original_value)


@pytest.fixture
def full_tasks(plain_session):
    """Yield a session that fully packs scan partitions, as when input splits outnumber cores."""
    with defaulting_to(plain_session, {"spark.sql.files.minPartitionNum": "1"}):
        yield plain_session


@pytest.fixture
def stored_trips(spark, tmp_path, monkeypatch, session_settings):
    """Return a factory for DataFrames of distinct trips, backed by files sized to one task each."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TRIPS_PER_FILE)
    session_settings(
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    monkeypatch.setattr(sizing, "_MERGED_BYTES", 1)

    def create_trips(num_files):
        data_dir = tmp_path / f"trips-{num_files}"
        for file_index in range(num_files):
            pickup_times = (
                parse_time("00:00") + timedelta(days=file_index, minutes=n)
                for n in range(TRIPS_PER_FILE)
            )
            add_data_file(data_dir, [make_trip(time) for time in pickup_times])
        return spark.read.schema(RAW_SCHEMA).parquet(str(data_dir))

    return create_trips


def two_months_of_trips(spark):
    rows = [make_trip(source_month=month) for month in ("2023-01", "2023-02")]
    return raw_rows(spark, rows * 100).coalesce(1)


def two_years_of_trips(spark):
    return raw_rows(
        spark, [make_trip(source_month=month) for month in TWO_YEARS_OF_MONTHS] * 100
    ).coalesce(1)


def get_trip_writer_memory(tasks):
    """Return peak bytes of tasks that write trips, excluding small report and audit writes."""
    return {task.peak_bytes for task in tasks if task.rows_written >= 100}


def test_compaction_does_not_buffer_partitions(plain_session, warehouse, tmp_path):
    for _ in range(2):
        warehouse.raw.append(two_months_of_trips(plain_session))
    with recorded_tasks(plain_session, tmp_path) as tasks:
        assert upkeep.compact(warehouse.raw) == ["2023-01", "2023-02"]
    assert get_trip_writer_memory(tasks) == {0}
    assert warehouse.raw.read().count() == 400
    assert plain_session.conf.get(MAX_FILE_WRITERS_CONF, None) is None


def test_refresh_does_not_buffer_trips(plain_session, warehouse, tmp_path):
    with recorded_tasks(plain_session, tmp_path) as tasks, recorded_run(
        warehouse, "test"
    ) as run:
        warehouse.raw.replace(two_months_of_trips(plain_session))
        assert transform.refresh_clean_table(run) == ["2023-01", "2023-02"]
    assert get_trip_writer_memory(tasks) == {0}
    assert warehouse.clean.read().count() == 200


def test_refresh_of_many_partitions_does_not_buffer_trips(
    full_tasks, warehouse, tmp_path
):
    warehouse.raw.replace(two_years_of_trips(full_tasks))
    with recorded_tasks(full_tasks, tmp_path) as tasks, recorded_run(
        warehouse, "test"
    ) as run:
        assert transform.refresh_clean_table(run) == TWO_YEARS_OF_MONTHS
    assert get_trip_writer_memory(tasks) == {0}
    assert warehouse.clean.read().count() == 2400


def test_mixed_month_write_keeps_rows_per_task_bounded(full_tasks, warehouse, tmp_path):
    max_rows_per_task = []
    for num_files in (10, 30):
        data_dir = tmp_path / f"mixed-{num_files}"
        for _ in range(num_files):
            add_data_file(
                data_dir,
                [make_trip(source_month=month) for month in TWO_YEARS_OF_MONTHS],
            )
        with recorded_tasks(full_tasks, tmp_path) as tasks:
            warehouse.raw.replace(
                full_tasks.read.schema(RAW_SCHEMA).parquet(str(data_dir))
            )
        assert warehouse.raw.read().count() == num_files * len(TWO_YEARS_OF_MONTHS)
        max_rows_per_task.append(max(task.rows_written for task in tasks))
    assert max_rows_per_task[0] == max_rows_per_task[1]
    assert full_tasks.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.mark.parametrize("files", [10, 40])
def test_deduplication_keeps_shuffle_rows_per_task_bounded(
    spark, warehouse, tmp_path, stored_trips, files
):
    with recorded_tasks(spark, tmp_path) as tasks:
        table = transform.store_distinct_trips(warehouse, stored_trips(files))
    assert table.read().count() == files * TRIPS_PER_FILE
    assert max(task.rows_shuffled for task in tasks) <= 2 * TRIPS_PER_FILE


def test_repeated_runs_do_not_buffer_trips(plain_session, warehouse, tmp_path):
    warehouse.raw.replace(two_months_of_trips(plain_session))
    settings = Settings([make_monthly_file(tmp_path, "2023-03", [make_trip()] * 100)])
    with recorded_tasks(plain_session, tmp_path) as tasks:
        for _ in range(2):
            assert run_stages(warehouse, settings).cleaning.clean_rows == 300
    assert get_trip_writer_memory(tasks) == {0}


def test_repeated_runs_over_many_partitions_do_not_buffer_trips(
    full_tasks, warehouse, tmp_path
):
    warehouse.raw.replace(two_years_of_trips(full_tasks))
    settings = Settings([make_monthly_file(tmp_path, "2023-01", [make_trip()] * 100)])
    with recorded_tasks(full_tasks, tmp_path) as tasks:
        for _ in range(2):
            assert run_stages(warehouse, settings).cleaning.clean_rows == 2500
    assert get_trip_writer_memory(tasks) == {0}


@pytest.mark.parametrize("files", [10, 40])
def test_profiling_keeps_shuffle_rows_per_task_bounded(
    spark, tmp_path, stored_trips, files
):
    with recorded_tasks(spark, tmp_path) as tasks:
        profile = {
            row.column_name: row
            for row in column_profile(stored_trips(files)).collect()
        }
    assert profile[PICKUP].distinct_count == files * TRIPS_PER_FILE
    timestamps_per_file = 2 * TRIPS_PER_FILE
    assert max(task.rows_shuffled for task in tasks) <= 2 * timestamps_per_file


def test_config_default_persists_until_last_context_exits(plain_session):
    first_context = ExitStack()
    first_context.enter_context(
        defaulting_to(plain_session, {MAX_FILE_WRITERS_CONF: "3"})
    )
    with pytest.raises(SimulatedCrash), defaulting_to(
        plain_session, {MAX_FILE_WRITERS_CONF: "3"}
    ):
        first_context.close()
        assert plain_session.conf.get(MAX_FILE_WRITERS_CONF) == "3"
        raise SimulatedCrash
    assert plain_session.conf.get(MAX_FILE_WRITERS_CONF, None) is None


def test_config_default_does_not_override_explicit_value(plain_session):
    plain_session.conf.set(MAX_FILE_WRITERS_CONF, "5")
    with defaulting_to(plain_session, {MAX_FILE_WRITERS_CONF: "3"}):
        assert plain_session.conf.get(MAX_FILE_WRITERS_CONF) == "5"
    assert plain_session.conf.get(MAX_FILE_WRITERS_CONF) == "5"
