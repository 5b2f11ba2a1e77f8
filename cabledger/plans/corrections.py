"""Apply the corrected reissue of a month that is already loaded. Other months are not touched."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from cabledger.operators import versions
from cabledger.operators.rules import STANDARD_RULES, Rules
from cabledger.plans.ingest import (
    validate_and_cast_rows,
    store_month,
    get_expected_file_schema,
)
from cabledger.plans.runs import AuditEntry, Run
from cabledger.plans.transform import CleaningStats, clean_month
from cabledger.schema import MONTH
from cabledger.sources.changes import recover_pending_changes, rewrite_once
from cabledger.sources.monthly import MonthlyFile
from cabledger.sources.scratch import materialize_with_metrics
from cabledger.sources.warehouse import Warehouse

REPLACE_STAGE = "replace"
MERGE_STAGE = "merge"


def preview_reissue(warehouse: Warehouse, file: MonthlyFile) -> DataFrame:
    """Diff a reissued file against the stored month without modifying any data."""
    loaded = warehouse.raw.read_partitions(file.month)
    return versions.diff_trips(loaded, _read_reissued_rows(warehouse, file))


def replace_month(
    run: Run, file: MonthlyFile, rules: Rules = STANDARD_RULES
) -> CleaningStats:
    """Overwrite a month's partition in the raw and clean tables from a reissued file.

    Neither step depends on the rows it replaces, so an interrupted run can simply be retried.
    """
    warehouse = run.warehouse
    recover_pending_changes(warehouse.raw)
    rows_written = store_month(
        warehouse.raw, file.month, _read_reissued_rows(warehouse, file)
    )
    run.audit(REPLACE_STAGE, [AuditEntry(file.month, rows_written)])
    return clean_month(run, REPLACE_STAGE, file.month, rules)


def merge_month(
    run: Run, file: MonthlyFile, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Upsert a file of corrected trips into a month, keeping existing rows that have no match.

    If the clean table exists, the month is cleaned again. Returns the file's trips, deduplicated
    by merge key, with ``change`` set to 'matched' or 'inserted'.
    """
    warehouse = run.warehouse
    recover_pending_changes(warehouse.raw)
    loaded = warehouse.raw.read_partitions(file.month)
    reissued = _read_reissued_rows(warehouse, file)
    plan, counts = materialize_with_metrics(
        versions.build_merge_plan(loaded, reissued),
        matched=count_if(col("change") == "matched"),
        inserted=count_if(col("change") == "inserted"),
    )
    merged_df = versions.apply_merge_plan(loaded, plan).withColumn(
        MONTH, lit(file.month)
    )
    rewrite_once(warehouse.raw, merged_df, f"merge-{uuid.uuid4().hex}")
    entries = [
        AuditEntry(f"{file.month} {name}", counts[name])
        for name in ("matched", "inserted")
    ]
    run.audit(MERGE_STAGE, entries)
    if warehouse.clean.exists():
        clean_month(run, MERGE_STAGE, file.month, rules)
    warehouse.update_catalog()
    return plan


def _read_reissued_rows(warehouse: Warehouse, file: MonthlyFile) -> DataFrame:
    return validate_and_cast_rows(
        file.read(warehouse.spark), get_expected_file_schema(warehouse.raw), file.month
    )
