"""Verify that task retries (e.g. after executor loss) do not duplicate rows or inflate metrics."""

import pytest
from pyspark import TaskContext

from cabledger.operators.rules import STANDARD_RULES
from cabledger.plans import ingest, transform
from cabledger.plans.runs import recorded_run
from cabledger.sources.changes import append_once
from cabledger.sources.scratch import materialize_with_metrics
from tests.support.trips import add_data_file, make_trips_failing_each_rule

NUM_FILES = 3
NUM_COPIES = 3000
TOTAL_ROWS = NUM_FILES * NUM_COPIES * len(make_trips_failing_each_rule())


@pytest.fixture
def flaky_rows(spark, tmp_path):
    """Yield a raw DataFrame whose tasks each fail on the first attempt, after emitting all rows."""
    for _ in range(NUM_FILES):
        add_data_file(tmp_path / "rows", make_trips_failing_each_rule() * NUM_COPIES)
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("failure made up for the test")

    df = spark.read.parquet(str(tmp_path / "rows"))
    yield df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_store_month_writes_and_counts_rows_exactly_once(warehouse, flaky_rows):
    assert ingest.store_month(warehouse.raw, "2023-01", flaky_rows) == TOTAL_ROWS
    assert warehouse.raw.read().count() == TOTAL_ROWS


def test_cleaning_counts_removed_rows_exactly_once(warehouse, flaky_rows):
    with recorded_run(warehouse, "test") as run:
        write = warehouse.clean.replace
        result = transform.clean_and_write(
            run, "test", flaky_rows, STANDARD_RULES, write
        )
    assert set(result.removed.values()) == {NUM_FILES * NUM_COPIES}
    assert result.clean_rows == warehouse.clean.read().count() == NUM_FILES * NUM_COPIES


def test_batch_is_appended_exactly_once(warehouse, flaky_rows):
    append_once(warehouse.raw, flaky_rows, "batch")
    assert warehouse.raw.read().count() == TOTAL_ROWS


def test_materialize_writes_and_counts_rows_exactly_once(flaky_rows):
    materialized_df, metrics = materialize_with_metrics(flaky_rows)
    assert materialized_df.count() == metrics["rows"] == TOTAL_ROWS
