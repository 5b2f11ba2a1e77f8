"""CLI command handlers. Each handler's docstring is used as the command's help text."""

import logging
from argparse import Namespace
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabledger.estimates import sketches
from cabledger.models.forecast import forecast_week
from cabledger.network.balancing import balance_routes
from cabledger.operators.cleaning import clean
from cabledger.operators.rules import RuleThresholds, Rule
from cabledger.plans import (
    analyses,
    corrections,
    export,
    ingest,
    predictions,
    summary,
    transform,
    upkeep,
)
from cabledger.plans.daily import Settings, run_stages
from cabledger.plans.inspection import inspect_file
from cabledger.plans.runs import recorded_run, find_unfinished_runs
from cabledger.reports.standard import TOP_LOCATIONS
from cabledger.schema import MONTH
from cabledger.sources.csv_files import write_csv_folder
from cabledger.sources.monthly import MonthlyFile, files_for_months
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming import summaries, trips
from cabledger.streaming.closed_hours import ClosedHours
from cabledger.streaming.runner import read_file_stream
from cabledger.streaming.spells import PickupSessions

log = logging.getLogger(__name__)

DERIVED_TABLES = (
    "rejected-trips",
    "salvaged-trips",
    "distinct-trips",
    "trips-by-pickup-month",
)

STREAMS = (
    "clean-trips",
    "first-seen-trips",
    "reversal-alerts",
    "quality-counts",
    "daily-summary",
    "pickup-ranking",
    "borough-demand",
    "pickup-spells",
    "closed-hours",
)


class CheckFailedError(RuntimeError):
    """Raised when a check completes and finds a problem that needs attention."""


def run_everything(warehouse: Warehouse, args: Namespace) -> None:
    """Load, clean and export."""
    run_stages(warehouse, _settings_from_args(args))


def load_months(warehouse: Warehouse, args: Namespace) -> None:
    """Load the months that are not loaded yet."""
    run_stages(warehouse, _settings_from_args(args), [ingest.STAGE])


def rebuild_clean_table(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the clean table."""
    run_stages(warehouse, _settings_from_args(args), [transform.STAGE])


def export_reports(warehouse: Warehouse, args: Namespace) -> None:
    """Write the four standard reports."""
    run_stages(warehouse, _settings_from_args(args), [export.STAGE])


def refresh_clean_table(warehouse: Warehouse, args: Namespace) -> None:
    """Clean only the months that are new or have changed."""
    with recorded_run(warehouse, transform.REFRESH_STAGE) as run:
        transform.refresh_clean_table(run, _settings_from_args(args).rules)


def show_status(warehouse: Warehouse, args: Namespace) -> None:
    """Show the loaded months and the latest runs."""
    expected_months = [file.month for file in _settings_from_args(args).files]
    load_status = ingest.summarize_load_status(
        ingest.count_rows_by_month(warehouse.raw), expected_months
    )
    load_status.orderBy("level", MONTH).show(
        len(warehouse.raw.partitions()) + len(expected_months) + 1
    )
    if warehouse.run_history.exists():
        warehouse.run_history.read().orderBy("run_no", ascending=False).show(
            10, truncate=60
        )
    if unfinished := find_unfinished_runs(warehouse):
        log.warning("runs that are still going or were killed: %s", unfinished)


def inspect_files(warehouse: Warehouse, args: Namespace) -> None:
    """Validate monthly files against the raw table without loading them; fail on serious issues."""
    settings = _settings_from_args(args)
    failed_months = []
    for file in settings.files:
        findings = inspect_file(warehouse, file, settings.rules)
        for finding in findings:
            level = logging.WARNING if finding.is_serious else logging.INFO
            log.log(level, "%s: %s", file.month, finding.text)
        if any(finding.is_serious for finding in findings):
            failed_months.append(file.month)
    if failed_months:
        raise CheckFailedError(f"look into {', '.join(failed_months)} before loading")


def verify_clean_table(warehouse: Warehouse, args: Namespace) -> None:
    """Fail if the clean table differs from a full rebuild, or repair the outdated months."""
    rules = _settings_from_args(args).rules
    if args.repair:
        with recorded_run(warehouse, upkeep.REPAIR_STAGE) as run:
            log.info("repaired months: %s", upkeep.repair_clean_table(run, rules))
    elif outdated := upkeep.find_outdated_months(warehouse, rules):
        raise CheckFailedError(f"the clean table is out of date: {outdated}")


def compact_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Compact small files from streaming writes in the raw, clean and quarantine tables."""
    upkeep.compact_warehouse(warehouse, args.file_megabytes << 20)


def apply_reissue(warehouse: Warehouse, args: Namespace) -> None:
    """Diff, replace or merge a loaded month with its corrected file."""
    reissued = _with_time_zone(args.reissued, args)
    if args.mode == "diff":
        differences = corrections.preview_reissue(warehouse, reissued)
        _export_csv(warehouse, args, f"reissue_diff_{reissued.month}", differences)
        return
    apply_correction = (
        corrections.replace_month if args.mode == "replace" else corrections.merge_month
    )
    with recorded_run(warehouse, args.mode) as run:
        apply_correction(run, reissued, _settings_from_args(args).rules)


def derive_table(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild a derived table. Salvaged trips are built from the rejected trips."""
    rules = _settings_from_args(args).rules
    with recorded_run(warehouse, args.table):
        if args.table == "rejected-trips":
            table = transform.store_rejected_trips(
                warehouse, warehouse.raw.read(), rules
            )
        elif args.table == "salvaged-trips":
            table = transform.store_salvaged_trips(
                warehouse, warehouse.clean.read(), rules
            )
        elif args.table == "distinct-trips":
            table = transform.store_distinct_trips(warehouse, warehouse.raw.read())
        else:
            table = transform.store_by_pickup_month(warehouse, warehouse.clean.read())
    log.info("wrote %s", table.path)


def summarize_month(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a new or reissued month into the daily totals and distinct counts, and export both."""
    month = args.month
    if not warehouse.clean.has_rows(month):
        raise LookupError(f"the clean table has no trips of {month}")
    with recorded_run(warehouse, "summarize"):
        summary.upsert_daily_totals(
            warehouse, warehouse.clean.read_partitions(month), month
        )
        sketch_table = sketches.store_month_sketches(
            warehouse, warehouse.raw.read_partitions(month)
        )
        _export_csv(
            warehouse, args, "daily_totals", summary.read_summary(warehouse, month)
        )
        _export_csv(
            warehouse,
            args,
            "distinct_counts",
            sketches.distinct_counts(sketch_table.read()),
        )


def export_sql(warehouse: Warehouse, args: Namespace) -> None:
    """Export custom SQL reports."""
    for path in args.sql_files:
        report = export.export_sql_report(
            warehouse, path, args.output, args.single_file
        )
        log.info("wrote %s", report.path)


def export_analyses(warehouse: Warehouse, args: Namespace) -> None:
    """Export analyses as CSV."""
    zones = _read_zones(warehouse, args)
    rules = _settings_from_args(args).rules
    for name in args.names:
        _export_csv(
            warehouse, args, name, analyses.analyze(warehouse, name, zones, rules)
        )


def export_forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Forecast each location's hourly pickups for a week."""
    forecast = forecast_week(warehouse.clean.read(), args.start)
    _export_csv(warehouse, args, f"forecast_{args.start}", forecast)


def export_balanced_routes(warehouse: Warehouse, args: Namespace) -> None:
    """Scale historical route counts to match one month's pickup and dropoff totals."""
    history = warehouse.clean.read().filter(col(MONTH) < args.month)
    routes = balance_routes(history, warehouse.clean.read_partitions(args.month))
    _export_csv(warehouse, args, f"balanced_routes_{args.month}", routes)


def train_model(warehouse: Warehouse, args: Namespace) -> None:
    """Train a new version of a model on the clean table."""
    with recorded_run(warehouse, f"train {args.model}") as run:
        log.info("wrote %s", predictions.train(run, args.model, args.before))


def score_month(warehouse: Warehouse, args: Namespace) -> None:
    """Score a month's clean trips with the latest model version and store the results."""
    with recorded_run(warehouse, f"score {args.model}"):
        log.info("wrote %s", predictions.score(warehouse, args.model, args.month).path)


def follow_raw_rows(warehouse: Warehouse, args: Namespace) -> None:
    """Update a table by streaming raw rows from a source folder."""
    zones = _read_zones(warehouse, args)
    rules = _settings_from_args(args).rules
    if args.stream == "borough-demand" and zones is None:
        raise ValueError("borough-demand needs --zones")
    raw = read_file_stream(
        warehouse.spark, args.source, files_per_batch=args.files_per_batch
    )
    clean_trips = clean(raw, rules)
    query_starters = {
        "clean-trips": partial(trips.clean_arriving_trips, raw, warehouse, rules),
        "first-seen-trips": partial(trips.pass_on_new_trips, raw, warehouse),
        "reversal-alerts": partial(trips.alert_on_reversals, raw, warehouse),
        "quality-counts": partial(
            summaries.track_quality_counts, raw, warehouse, rules
        ),
        "daily-summary": partial(summaries.track_daily_summary, clean_trips, warehouse),
        "pickup-ranking": partial(
            summaries.track_pickup_ranking, clean_trips, warehouse
        ),
        "borough-demand": partial(
            summaries.track_borough_demand, clean_trips, zones, warehouse
        ),
        "pickup-spells": partial(PickupSessions(warehouse).start, clean_trips),
        "closed-hours": partial(ClosedHours(warehouse).start, clean_trips),
    }
    query_starters[args.stream](every=args.every).awaitTermination()


def follow_month(warehouse: Warehouse, args: Namespace) -> None:
    """Load a month's files as they arrive."""
    source = _with_time_zone(args.source, args)
    query = trips.load_arriving_month(
        warehouse, source, args.every, args.files_per_batch
    )
    query.awaitTermination()


def _with_time_zone(file: MonthlyFile, args: Namespace) -> MonthlyFile:
    return replace(file, time_zone=args.time_zone)


def _export_csv(
    warehouse: Warehouse, args: Namespace, name: str, df: DataFrame
) -> None:
    log.info(
        "wrote %s",
        write_csv_folder(df, args.output or warehouse.report_folder, name).path,
    )


def _read_zones(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    return warehouse.spark.read.parquet(args.zones) if args.zones else None


def _settings_from_args(args: Namespace) -> Settings:
    """Build settings from parsed arguments, using defaults for options the command lacks."""
    options = vars(args)
    files = list(options.get("files", []))
    if options.get("months"):
        first, last, pattern = args.months
        files = files_for_months(pattern, first, last) + files
    thresholds = {
        field.name: options[field.name]
        for field in fields(RuleThresholds)
        if field.name in options
    }
    return Settings(
        files=[_with_time_zone(file, args) for file in files],
        quarantine_unreadable=options.get("quarantine_unreadable", False),
        limits=RuleThresholds(**thresholds),
        extra_rules=[Rule(*rule) for rule in options.get("rules", [])],
        incremental=options.get("incremental", False),
        top_locations=options.get("top_locations", TOP_LOCATIONS),
        report_folder=options.get("output"),
    )
