"""Build the clean table and the other tables derived from raw or clean rows."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from cabledger.functions import clock
from cabledger.operators.cleaning import get_rejected_rows, with_derived_columns
from cabledger.operators.rules import STANDARD_RULES, Rules, count_leading_passes
from cabledger.operators.sizing import scale_parallelism_for
from cabledger.operators.versions import deduplicate_trips
from cabledger.plans.receipts import CleaningMarkers
from cabledger.plans.runs import AuditEntry, Run
from cabledger.quality.losses import count_remaining_rows
from cabledger.quality.salvage import salvage
from cabledger.schema import CLEAN_COLUMNS, MONTH
from cabledger.sources.changes import recover_pending_changes
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGE = "transform"
REFRESH_STAGE = "refresh"


@dataclass(frozen=True)
class CleaningStats:
    """Input row count and rows removed per rule for one cleaning pass."""

    raw_rows: int
    removed: dict[str, int]

    @property
    def total_removed(self) -> int:
        return sum(self.removed.values())

    @property
    def clean_rows(self) -> int:
        return self.raw_rows - self.total_removed

    def percent(self, row_count: int) -> float:
        """Return ``row_count`` as a percentage of the raw rows, or 0 if there are none."""
        return 100 * row_count / self.raw_rows if self.raw_rows else 0.0


def recover_warehouse(warehouse: Warehouse) -> Warehouse:
    """Complete interrupted changes to the raw and clean tables and return the warehouse.

    Call this before writing, since a later recovery would overwrite new rows with stale ones.
    """
    for table in (warehouse.raw, warehouse.clean):
        recover_pending_changes(table)
    return warehouse


def rebuild_clean_table(run: Run, rules: Rules = STANDARD_RULES) -> CleaningStats:
    """Clean the entire raw table and overwrite the clean table with the result."""
    warehouse = recover_warehouse(run.warehouse)
    with CleaningMarkers(warehouse).issued_for(None, rules):
        return clean_and_write(
            run, STAGE, warehouse.raw.read(), rules, warehouse.clean.replace
        )


def refresh_clean_table(run: Run, rules: Rules = STANDARD_RULES) -> list[str]:
    """Incrementally refresh the clean table and return the labels of the refreshed months.

    A month is stale if it is new, has changed or was cleaned with different rules. Other months
    are neither read nor rewritten, and nothing is written if the table is already up to date.
    """
    warehouse = recover_warehouse(run.warehouse)
    markers = CleaningMarkers(warehouse)
    stale_months = markers.stale_months(rules)
    if stale_months or not warehouse.clean.exists():
        write = partial(warehouse.clean.replace_listed_partitions, stale_months)
        with markers.issued_for(stale_months, rules):
            clean_and_write(
                run,
                REFRESH_STAGE,
                warehouse.raw.read_partitions(*stale_months),
                rules,
                write,
            )
    return stale_months


def clean_month(
    run: Run, stage: str, month: str, rules: Rules = STANDARD_RULES
) -> CleaningStats:
    """Clean one month of raw rows and overwrite its partition in the clean table."""
    warehouse = recover_warehouse(run.warehouse)
    write = partial(warehouse.clean.replace_partition, month)
    with CleaningMarkers(warehouse).issued_for([month], rules):
        return clean_and_write(
            run, stage, warehouse.raw.read_partitions(month), rules, write
        )


def clean_and_write(
    run: Run,
    stage: str,
    raw: DataFrame,
    rules: Rules,
    write: Callable[[DataFrame], None],
) -> CleaningStats:
    """Clean ``raw``, pass the result to ``write`` and audit the rows removed by each rule.

    The counts are observed during the write, so both share a single scan with no shuffle.
    """
    observation = Observation()
    write(
        with_derived_columns(raw)
        .withColumn("passes", count_leading_passes(rules))
        .observe(observation, count_remaining_rows("passes", rules).alias("left"))
        .filter(col("passes") == len(rules))
        .select(*CLEAN_COLUMNS)
    )
    remaining = observation.get["left"]
    removed = {
        rule.name: before - after
        for rule, (before, after) in zip(rules, pairwise(remaining))
    }
    stats = CleaningStats(remaining[0], removed)
    run.audit(stage, _build_audit_entries(stats, rules))
    run.warehouse.update_catalog()
    log.info(
        "%d of %d rows are clean; removed: %s", stats.clean_rows, remaining[0], removed
    )
    return stats


def _build_audit_entries(stats: CleaningStats, rules: Rules) -> list[AuditEntry]:
    def build_entry(step: str, row_count: int, reason: str | None = None) -> AuditEntry:
        return AuditEntry(step, row_count, stats.percent(row_count), reason)

    return [
        build_entry("raw_rows", stats.raw_rows),
        *(
            build_entry(rule.name, stats.removed[rule.name], rule.reason)
            for rule in rules
        ),
        build_entry("total_removed", stats.total_removed),
        build_entry("clean_rows", stats.clean_rows),
    ]


def store_rejected_trips(
    warehouse: Warehouse, raw: DataFrame, rules: Rules = STANDARD_RULES
) -> Table:
    """Overwrite the quarantine table with the rejected rows and the rules they failed."""
    recover_pending_changes(warehouse.rejected_trips)
    warehouse.rejected_trips.replace(get_rejected_rows(raw, rules))
    return warehouse.rejected_trips


def store_salvaged_trips(
    warehouse: Warehouse, trips: DataFrame, rules: Rules = STANDARD_RULES
) -> Table:
    """Overwrite the table of quarantined rows repaired by imputation from the clean ``trips``.

    These rows are excluded from the clean table, which holds only recorded values.
    """
    table = warehouse.table("analytics.salvaged_trips", MONTH)
    table.replace(salvage(warehouse.rejected_trips.read(), trips, rules))
    return table


def store_distinct_trips(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Overwrite the table of deduplicated trips.

    The table is not partitioned by month. After the shuffle, every task holds a few rows from
    every month and would write a small file to each partition.
    """
    table = warehouse.table("analytics.distinct_trips")
    with scale_parallelism_for(raw):
        table.replace(deduplicate_trips(raw))
    return table


def store_by_pickup_month(warehouse: Warehouse, trips: DataFrame) -> Table:
    """Overwrite the copy of the clean trips that is partitioned by pickup month.

    Almost all trips have matching source and pickup months and are written without a shuffle.
    The rest are rebalanced so that each task does not write a small file for every other month.
    """
    labeled_trips = trips.withColumn("pickup_month", clock.month_label("pickup_date"))
    in_source_month = col("pickup_month").eqNullSafe(col(MONTH))
    table = warehouse.table("analytics.trips_by_pickup_month", "pickup_month")
    table.replace(
        labeled_trips.filter(in_source_month).union(
            labeled_trips.filter(~in_source_month).hint("rebalance", "pickup_month")
        )
    )
    return table
