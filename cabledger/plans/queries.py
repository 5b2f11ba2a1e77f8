"""Runnable examples of the warehouse jobs for a given data folder.

The input folder is never modified. Each function runs its job in a fresh scratch warehouse and
returns the output as read back from that warehouse.
"""

import logging
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when, zeroifnull

from cabledger.operators import versions
from cabledger.operators.conform import RAW_RECORD, BAD_COLUMNS, conform_leniently
from cabledger.plans import corrections, export, ingest, summary, transform, upkeep
from cabledger.plans.daily import RunResult, Settings, run_stages
from cabledger.plans.runs import recorded_run
from cabledger.schema import CLEAN_SCHEMA, DURATION, MONTH, TRIP_COLUMNS, TRIP_SCHEMA
from cabledger.sources.csv_files import read_csv, write_csv_folder
from cabledger.sources.dataset import Dataset
from cabledger.sources.inline import inline_table
from cabledger.sources.monthly import read_months
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXAMPLE_SQL_REPORT = Path(__file__).resolve().parent / "examples" / "vendor_yield.sql"


def trips_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the raw table with its declared schema."""
    return Dataset(spark, folder).raw()


def raw_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the raw table."""
    return Dataset(spark, folder).raw().agg(F.count("*").alias("row_count"))


def month_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw table's loaded and pending months with their row counts."""
    dataset = Dataset(spark, folder)
    expected_months = [file.month for file in dataset.new_months]
    return ingest.summarize_load_status(
        ingest.count_rows_by_month(dataset.raw_table), expected_months
    )


def raw_union_months(spark: SparkSession, folder: str) -> DataFrame:
    """Union the January and February files as raw rows, reconciling their schemas."""
    return read_months(spark, Dataset(spark, folder).new_months)


def ingest_months(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest two months into an empty warehouse twice and return each run's row counts."""
    warehouse = Warehouse.scratch(spark)
    settings = Settings(Dataset(spark, folder).new_months)
    results = [run_stages(warehouse, settings, [ingest.STAGE]) for _ in range(2)]
    return inline_table(
        spark,
        [(result.run_no, *load) for result in results for load in result.loads],
        run_no="int",
        source_month="string",
        action="string",
        rows_added="bigint",
        month_rows="bigint",
        table_rows="bigint",
    )


def load_month_or_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest January, then the March text file, where one bad value rejects the whole file."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    results = []
    for file in (dataset.january, dataset.march_as_text):
        try:
            with recorded_run(warehouse, ingest.STAGE) as run:
                (load,) = ingest.ingest(run, [file])
            results.append((file.month, "loaded", load.rows_added, 0))
        except ingest.UnreadableMonthError as error:
            log.warning("%s", error)
            results.append((file.month, "failed", error.file_rows, error.bad_rows))
    results_df = inline_table(
        spark,
        results,
        source_month="string",
        status="string",
        file_rows="bigint",
        bad_rows="bigint",
    )
    return results_df.join(
        ingest.count_rows_by_month(warehouse.raw), MONTH, "left"
    ).select(*results_df.columns, zeroifnull("row_count").alias("stored_rows"))


def load_text_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the March text file twice and return the loaded and quarantined rows after casting."""
    file = Dataset(spark, folder).march_as_text
    warehouse = Warehouse.scratch(spark)
    ingest.create_raw_table(warehouse, TRIP_SCHEMA)
    for _ in range(2):
        run_stages(
            warehouse, Settings([file], quarantine_unreadable=True), [ingest.STAGE]
        )
    loaded_df = warehouse.raw.read().withColumn(BAD_COLUMNS, lit(None).cast("string"))
    invalid_df = warehouse.unreadable_rows.read().select(*TRIP_COLUMNS, MONTH)
    return loaded_df.union(
        conform_leniently(invalid_df, warehouse.raw.schema()).drop(RAW_RECORD)
    )


def build_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean table from the raw table and read it back."""
    return _build_cleaned_warehouse(spark, folder).clean.read()


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit entries from building the clean table, with percentages and reasons."""
    audit_df = _build_cleaned_warehouse(spark, folder).audit_trail.read()
    return audit_df.select("stage", "step", "row_count", "pct", "reason")


def quality_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit trail after one run for January and a second that adds February."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    stages = [ingest.STAGE, transform.STAGE]
    for files in ([dataset.january], dataset.new_months):
        run_stages(warehouse, Settings(files), stages)
    return warehouse.audit_trail.read().select("run_no", "stage", "step", "row_count")


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four reports from a stored clean table and read the CSV files back."""
    warehouse = Warehouse.scratch(spark)
    warehouse.clean.replace(Dataset(spark, folder).clean_trips())
    return _build_report_overview(run_stages(warehouse, stages=[export.STAGE]))


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end on two monthly files and read back the four CSV reports."""
    settings = Settings(Dataset(spark, folder).new_months)
    return _build_report_overview(run_stages(Warehouse.scratch(spark), settings))


def daily_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline twice on a populated raw table and return each run's output row counts."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.loaded_warehouse()
    settings = Settings([dataset.reissued_december, *dataset.new_months])
    counts = []
    for _ in range(2):
        result = run_stages(warehouse, settings)
        counts += [
            (result.run_no, name, count)
            for name, count in _get_output_row_counts(result).items()
        ]
    return inline_table(
        spark, counts, run_no="int", output="string", row_count="bigint"
    )


def custom_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the example SQL report (each vendor's share of clean rows) and read it back."""
    warehouse = _build_cleaned_warehouse(spark, folder)
    return export.export_sql_report(warehouse, f"file://{EXAMPLE_SQL_REPORT}").read()


def clean_trips_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every clean trip as CSV and read the files back."""
    trips = Dataset(spark, folder).clean_trips()
    csv_export = write_csv_folder(
        trips, Warehouse.scratch(spark).report_folder, "clean_trips"
    )
    return read_csv(spark, csv_export.path, CLEAN_SCHEMA)


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows rejected by cleaning to the quarantine table and read it back."""
    raw_df = Dataset(spark, folder).raw()
    return transform.store_rejected_trips(Warehouse.scratch(spark), raw_df).read()


def salvage_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected trips, repair the recoverable ones, and read back the repaired trips."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    transform.store_rejected_trips(warehouse, dataset.raw())
    return transform.store_salvaged_trips(warehouse, dataset.clean_trips()).read()


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw trips, write them to a table, and read it back."""
    raw_df = Dataset(spark, folder).raw()
    return transform.store_distinct_trips(Warehouse.scratch(spark), raw_df).read()


def refile_by_pickup_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean trips partitioned by pickup month and summarize each partition."""
    trips = Dataset(spark, folder).clean_trips()
    partitioned_df = transform.store_by_pickup_month(
        Warehouse.scratch(spark), trips
    ).read()
    moved_count = when(col(MONTH) != col("pickup_month"), col("trips")).otherwise(0)
    return (
        partitioned_df.groupBy("pickup_month", MONTH, "pickup_date")
        .agg(F.count("*").alias("trips"))
        .groupBy("pickup_month")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.sum(moved_count).alias("moved_trips"),
            count_distinct(MONTH).alias("source_months"),
            count_distinct("pickup_date").alias("active_days"),
        )
    )


def incremental_clean_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load two more months, refresh twice, and summarize the clean table by month."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.loaded_warehouse()
    run_stages(warehouse, stages=[transform.STAGE])
    with recorded_run(warehouse, transform.REFRESH_STAGE) as run:
        loads = ingest.ingest(run, dataset.new_months)
        for _ in range(2):
            transform.refresh_clean_table(run)
    added_months = [load.month for load in loads if load.action == ingest.LOADED]
    return (
        warehouse.clean.read()
        .groupBy(MONTH, col(MONTH).isin(added_months).alias("newly_added"))
        .agg(
            F.count("*").alias("clean_rows"),
            F.sum(DURATION).alias("total_minutes"),
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
        )
    )


def incremental_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert January twice into the historical daily summary and show what changed."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    summary.upsert_daily_totals(warehouse, dataset.clean_trips(), "history")
    january_df = dataset.clean_trips_of(dataset.january)
    for _ in range(2):
        summary.upsert_daily_totals(warehouse, january_df, dataset.january.month)
    return summary.read_summary(warehouse, dataset.january.month)


def reissue_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the reissued December file against the December rows in the raw table."""
    dataset = Dataset(spark, folder)
    file = dataset.reissued_december
    existing_df = dataset.raw().filter(col(MONTH) == file.month)
    return versions.diff_trips(existing_df, dataset.raw_rows_of(file))


def replace_reissued_month(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite December with the reissued file and return raw and clean totals per month."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.loaded_and_cleaned_warehouse()
    with recorded_run(warehouse, corrections.REPLACE_STAGE) as run:
        corrections.replace_month(run, dataset.reissued_december)
    clean_totals_df = (
        warehouse.clean.read()
        .groupBy(MONTH)
        .agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    )
    return (
        ingest.count_rows_by_month(warehouse.raw)
        .join(clean_totals_df, MONTH, "left")
        .select(
            MONTH,
            col("row_count").alias("raw_rows"),
            zeroifnull("trips").alias("clean_rows"),
            zeroifnull("fares").alias("clean_fare_sum"),
        )
    )


def merge_reissued_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the reissued December file and return the raw table with each row's merge outcome."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.loaded_warehouse()
    with recorded_run(warehouse, corrections.MERGE_STAGE) as run:
        plan = corrections.merge_month(run, dataset.reissued_december)
    return versions.with_merge_outcome(
        warehouse.raw.read(), plan, dataset.reissued_december.month
    )


def clean_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report which clean partitions are stale after December is reissued and January is loaded."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.loaded_and_cleaned_warehouse()
    for file in (dataset.reissued_december, dataset.january):
        warehouse.raw.replace_partition(file.month, dataset.raw_rows_of(file))
    return upkeep.check_clean_table(warehouse)


def _build_cleaned_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Dataset(spark, folder).attached_warehouse()
    run_stages(warehouse, stages=[transform.STAGE])
    return warehouse


def _get_output_row_counts(result: RunResult) -> dict[str, int]:
    """Return the row counts of both tables and each report file after a full run.

    No rescan is needed because the run already scanned each table after its last change: the raw
    table during cleaning, and the clean table for the daily summary, which counts every trip once.
    """
    stats = (
        _build_report_overview(result)
        .groupBy("report")
        .agg(F.count("*"), F.sum("trips"))
        .collect()
    )
    report_counts = {name: count for name, count, _ in stats}
    trip_counts = {name: total for name, _, total in stats}
    table_counts = {
        "raw": result.cleaning.raw_rows,
        "clean": int(trip_counts.get("daily_summary", 0)),
    }
    return table_counts | {name: report_counts.get(name, 0) for name in result.reports}


def _build_report_overview(result: RunResult) -> DataFrame:
    """Union the exported reports, keeping each row's key (as a string), trips and average fare."""
    report_dfs = []
    for name, csv_export in result.reports.items():
        df = csv_export.read()
        trip_count_col = (
            "total_trips" if "total_trips" in df.columns else "avg_trip_count_per_day"
        )
        report_dfs.append(
            df.select(
                lit(name).alias("report"),
                col(df.columns[0]).cast("string").alias("report_key"),
                col(trip_count_col).cast("double").alias("trips"),
                "avg_fare_amount",
            )
        )
    return reduce(DataFrame.union, report_dfs)
