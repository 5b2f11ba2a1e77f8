"""Table maintenance: detect and repair stale months, and compact small files."""

import logging
import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when, zeroifnull

from cabledger.functions.hashing import checksum
from cabledger.operators.cleaning import clean
from cabledger.operators.rules import STANDARD_RULES, Rules
from cabledger.plans.receipts import CleaningMarkers
from cabledger.plans.runs import Run, recorded_run
from cabledger.plans.transform import clean_month, recover_warehouse
from cabledger.schema import CLEAN_COLUMNS, MONTH
from cabledger.sources.changes import recover_pending_changes, rewrite_once
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPAIR_STAGE = "repair"
CURRENT = "current"

TARGET_FILE_BYTES = 128 << 20


def check_clean_table(warehouse: Warehouse, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Check whether each month of the clean table matches what a rebuild would produce.

    ``status`` is 'current', 'stale', 'missing' or, for a month that should have no clean trips,
    'surplus'. Each side is aggregated to a row count and a sum of row hashes per month, so no
    trip rows are shuffled and nothing is written.
    """
    expected = _compute_month_checksums(clean(warehouse.raw.read(), rules), "expected")
    status = (
        when(isnull("stored_rows"), "missing")
        .when(isnull("expected_rows"), "surplus")
        .when(
            expr("expected_rows = stored_rows AND expected_sum = stored_sum"), CURRENT
        )
        .otherwise("stale")
    )
    return expected.join(
        _compute_month_checksums(warehouse.clean.read(), "stored"), MONTH, "full"
    ).select(
        MONTH,
        zeroifnull("expected_rows").alias("expected_rows"),
        zeroifnull("stored_rows").alias("stored_rows"),
        status.alias("status"),
    )


def find_outdated_months(
    warehouse: Warehouse, rules: Rules = STANDARD_RULES
) -> dict[str, str]:
    """Return the :func:`check_clean_table` status of each month that is not current."""
    outdated = check_clean_table(warehouse, rules).filter(col("status") != CURRENT)
    return dict(sorted(outdated.select(MONTH, "status").collect()))


def repair_clean_table(run: Run, rules: Rules = STANDARD_RULES) -> list[str]:
    """Reprocess only the outdated months and return their labels."""
    months = list(find_outdated_months(recover_warehouse(run.warehouse), rules))
    for month in months:
        clean_month(run, REPAIR_STAGE, month, rules)
    return months


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the raw, clean and quarantine tables without invalidating the cleaning markers."""
    with recorded_run(warehouse, "compact"), CleaningMarkers(
        recover_warehouse(warehouse)
    ).carried_over():
        for table in (warehouse.raw, warehouse.clean, warehouse.rejected_trips):
            compact(table, target_bytes)
        warehouse.update_catalog()


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact partitions with more files than their size requires and return their values.

    Streaming writes add files with every batch, and each file adds a request to every later read.
    Old files are retained until the new ones are complete, and a rerun finishes an interrupted
    compaction.
    """
    recover_pending_changes(table)
    compacted = []
    for partition_value, partition_dir in table.partition_folders().items():
        file_count, total_bytes = table.files.usage(partition_dir)
        target_file_count = math.ceil(total_bytes / target_bytes)
        if file_count > target_file_count > 0:
            partition_df = table.read_partitions(partition_value).coalesce(
                target_file_count
            )
            rewrite_once(table, partition_df, f"compact-{uuid.uuid4().hex}")
            log.info("merged the %d files of %s", file_count, partition_dir)
            compacted.append(partition_value)
    return compacted


def _compute_month_checksums(trips: DataFrame, prefix: str) -> DataFrame:
    return trips.groupBy(MONTH).agg(
        count("*").alias(f"{prefix}_rows"),
        checksum(CLEAN_COLUMNS).alias(f"{prefix}_sum"),
    )
