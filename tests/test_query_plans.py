"""Check physical plan properties that matter at scale but are not visible in small test results."""

import re

import pytest

from cabledger.quality import queries as quality
from cabledger.reports import queries as reports
from cabledger.sources.filesystem import Files
from cabledger.sources.scratch import LoopState, materialize
from tests.support.discovery import discover_queries
from tests.support.trips import raw_rows, make_trip

STANDARD_REPORTS = [
    reports.daily_summary,
    reports.hourly_demand,
    reports.pickup_location_ranking,
    reports.pickup_location_tip_pct,
    reports.payment_type_breakdown,
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("query", STANDARD_REPORTS, ids=lambda query: query.__name__)
def test_standard_report_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, awkward_folder, plan_of, query
):
    plan = plan_of(query(spark, awkward_folder))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) <= 9
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "partial_count" in plan


def test_cleaning_does_not_shuffle(spark, awkward_folder, plan_of):
    assert "Exchange" not in plan_of(quality.clean_trips(spark, awkward_folder))


def test_ranking_avoids_global_sort(spark, awkward_folder, plan_of):
    ranking_df = reports.pickup_location_ranking(spark, awkward_folder)
    assert "TakeOrderedAndProject" in plan_of(ranking_df)


@pytest.mark.parametrize(
    "query", discover_queries(reports, quality), ids=lambda query: query.__name__
)
def test_queries_avoid_cross_joins_python_udfs_and_unexpected_broadcasts(
    spark, awkward_folder, session_settings, plan_of, query
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(query(spark, awkward_folder))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    assert ("BroadcastExchange" in plan) == (query is reports.payment_type_breakdown)


def test_single_month_read_uses_partition_pruning(spark, warehouse, plan_of):
    warehouse.raw.replace(
        raw_rows(spark, [make_trip(), make_trip(source_month="2023-02")])
    )
    february_df = warehouse.raw.read_partitions("2023-02")
    assert re.search(
        r"PartitionFilters: .*source_month.* = 2023-02", plan_of(february_df)
    )
    assert ["source_month=2023-02" in path for path in february_df.inputFiles()] == [
        True
    ]
    assert warehouse.raw.read_partitions("2023-03").schema == february_df.schema


def test_small_materialized_table_is_not_coalesced(spark, plan_of):
    plan = plan_of(materialize(spark.range(10)).groupBy("id").count())
    assert "Exchange" in plan
    assert "Coalesce" not in plan


def test_loop_state_deletes_previous_iteration_files(spark):
    state = LoopState()
    first_df, _ = state.advance(spark.range(10))
    previous_files = first_df.inputFiles()
    second_df, metrics = state.advance(first_df.filter("id < 4"))
    assert second_df.count() == metrics["rows"] == 4
    assert not any(Files(spark, path).exists(path) for path in previous_files)
