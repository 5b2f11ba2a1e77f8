"""Load monthly files into the raw table, atomically and idempotently per month.

Each month is one partition of the raw table, committed only after all of its rows are written.
A non-empty partition therefore means the month is fully loaded, and an interrupted load is safe
to retry. An in-progress marker exists from before the write until the load is audited, so the
next run can backfill any audit entry missed because of an interruption.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, grouping, isnull, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from cabledger.operators.conform import (
    RAW_RECORD,
    BAD_COLUMNS,
    ColumnCountError,
    rename_by_position,
    conform,
    conform_leniently,
    needs_validation,
)
from cabledger.plans.runs import AuditEntry, Run
from cabledger.schema import MONTH
from cabledger.sources.changes import recover_pending_changes
from cabledger.sources.monthly import MonthlyFile
from cabledger.sources.scratch import cached
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGE = "ingest"
LOADED = "loaded"
SKIPPED = "skipped"

_LENIENT = "lenient"


class MonthLoadResult(NamedTuple):
    """The outcome of ingesting a month, with the resulting row counts."""

    month: str
    action: str
    rows_added: int
    month_rows: int
    table_rows: int


class MonthRejectedError(ValueError):
    """A file is incompatible with the raw table schema, so none of its rows were written."""

    def __init__(self, month: str, cause: str):
        super().__init__(f"month {month} was refused: {cause}")
        self.month = month


class UnreadableMonthError(MonthRejectedError):
    """A file contains values that cannot be cast to the raw table's column types."""

    def __init__(self, month: str, file_rows: int, bad_rows: int, columns: str):
        cause = f"{bad_rows} of {file_rows} rows hold unreadable values, for example in {columns}"
        super().__init__(month, cause)
        self.file_rows = file_rows
        self.bad_rows = bad_rows


def create_raw_table(warehouse: Warehouse, file_schema: StructType) -> None:
    """Create the namespaces and an empty raw table for files of this schema, if absent."""
    warehouse.create_namespaces()
    warehouse.raw.create_if_absent(
        StructType([*file_schema, StructField(MONTH, StringType())])
    )


def get_expected_file_schema(raw: Table) -> StructType:
    """Return the expected monthly file schema: the raw table schema without the month column."""
    return StructType([field for field in raw.schema() if field.name != MONTH])


def ingest(
    run: Run, files: Sequence[MonthlyFile], quarantine: bool = False
) -> list[MonthLoadResult]:
    """Load the files in order, skipping months that already have rows.

    The first file ever loaded defines the raw table schema. By default, a single unparseable
    value rejects the whole month. With ``quarantine``, invalid rows are quarantined with their
    original values and the valid rows are loaded.
    """
    warehouse = run.warehouse
    recover_pending_changes(warehouse.raw)
    counts = _get_cached_month_counts(warehouse.raw)
    _backfill_audit(warehouse, counts)
    loads = []
    for file in files:
        if counts.get(file.month):
            action, rows_added = SKIPPED, 0
        else:
            action = LOADED
            rows_added = _load_file(run, file, quarantine)
            counts[file.month] = rows_added
        loads.append(
            MonthLoadResult(
                file.month, action, rows_added, counts[file.month], sum(counts.values())
            )
        )
        log.info("%s %s: %d rows added, %d in the month, %d in all", *loads[-1])
    warehouse.update_catalog()
    return loads


def validate_and_cast_rows(df: DataFrame, schema: StructType, month: str) -> DataFrame:
    """Cast a file's rows to ``schema``, raising :class:`MonthRejectedError` if incompatible.

    Validation runs before any write and reads only the columns whose types differ.
    """
    df = _map_columns_by_position(df, schema, month)
    if needs_validation(df, schema):
        agg_exprs = F.count("*"), F.count(BAD_COLUMNS), F.min(BAD_COLUMNS)
        file_rows, bad_rows, columns = (
            conform_leniently(df, schema).agg(*agg_exprs).first()
        )
        if bad_rows:
            raise UnreadableMonthError(month, file_rows, bad_rows, columns)
    return conform(df, schema)


def store_month(table: Table, month: str, df: DataFrame) -> int:
    """Overwrite the month's partition and return the row count observed during the write."""
    observation = Observation()
    table.replace_partition(month, df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def count_rows_by_month(table: Table) -> DataFrame:
    """Count rows per month from Parquet metadata, without reading column data.

    Returns an empty DataFrame if the table does not exist.
    """
    if not table.exists():
        return table.spark.sql(f"SELECT '' AS {MONTH}, 0L AS row_count LIMIT 0")
    return table.read().groupBy(MONTH).agg(F.count("*").alias("row_count"))


def summarize_load_status(
    counts_df: DataFrame, expected_months: Sequence[str]
) -> DataFrame:
    """Return the row count and load status of each stored or expected month, plus a total."""
    expected_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        explode_outer(lit(list(expected_months)).cast("array<string>")).alias(MONTH),
        lit(0),
    )
    is_total = grouping(MONTH) == 1
    return (
        counts_df.union(expected_df)
        .rollup(MONTH)
        .agg(
            when(is_total, "total").otherwise("month").alias("level"),
            F.sum("row_count").alias("row_count"),
        )
        .filter((col("level") == "total") | col(MONTH).isNotNull())
        .select("level", MONTH, "row_count", (col("row_count") > 0).alias("loaded"))
    )


def _load_file(run: Run, file: MonthlyFile, quarantine: bool) -> int:
    warehouse, month = run.warehouse, file.month
    source_df = file.read(warehouse.spark)
    create_raw_table(warehouse, source_df.schema)
    schema = get_expected_file_schema(warehouse.raw)
    marker = f"{run.number}.{month}.{_LENIENT if quarantine else 'strict'}"
    warehouse.files.claim(f"{warehouse.raw.meta_path}/loading/{marker}")
    if quarantine:
        conformed_df = conform_leniently(
            _map_columns_by_position(source_df, schema, month), schema
        )
        rows_added, rows_quarantined = _store_with_quarantine(
            warehouse, month, conformed_df
        )
    else:
        valid_df = validate_and_cast_rows(source_df, schema, month)
        rows_added = store_month(warehouse.raw, month, valid_df)
        rows_quarantined = None
    _audit_load(run, month, rows_added, rows_quarantined)
    _close_marker(warehouse, marker)
    return rows_added


def _audit_load(run: Run, month: str, rows_added: int, bad_rows: int | None) -> None:
    quarantine_entries = (
        [] if bad_rows is None else [AuditEntry(f"{month} unreadable", bad_rows)]
    )
    run.audit(STAGE, [AuditEntry(month, rows_added), *quarantine_entries])


def _backfill_audit(warehouse: Warehouse, counts: Mapping[str, int]) -> None:
    """Backfill audit entries for loads interrupted after commit, under the original run number."""
    audit_trail = warehouse.audit_trail
    quarantine_table = warehouse.unreadable_rows
    for marker in warehouse.files.names(f"{warehouse.raw.meta_path}/loading"):
        run_no, month, mode = marker.split(".")
        is_load_entry = (
            (col("run_no") == run_no) & (col("stage") == STAGE) & (col("step") == month)
        )
        if counts.get(month) and (
            not audit_trail.exists()
            or audit_trail.read().filter(is_load_entry).isEmpty()
        ):
            bad_rows = (
                quarantine_table.read_partitions(month).count()
                if mode == _LENIENT
                else None
            )
            _audit_load(Run(warehouse, int(run_no)), month, counts[month], bad_rows)
        _close_marker(warehouse, marker)


def _close_marker(warehouse: Warehouse, marker: str) -> None:
    meta = warehouse.raw.meta_path
    warehouse.files.move(
        f"{meta}/loading/{marker}", f"{meta}/loaded/{marker}.{uuid.uuid4().hex}"
    )


def _get_cached_month_counts(raw: Table) -> dict[str, int]:
    """Return row counts per month. Counts are cached, so only changed partitions are read."""
    path = f"{raw.meta_path}/row_counts.json"
    versions = raw.versions()
    try:
        cache = json.loads(raw.files.read_text(path))
    except (FileNotFoundError, json.JSONDecodeError):
        cache = []
    counts = {
        month: count
        for month, version, count in cache
        if versions.get(month) == version
    }
    if changed_months := [month for month in versions if month not in counts]:
        counts |= dict.fromkeys(changed_months, 0)
        counts |= dict(
            raw.read_partitions(*changed_months).groupBy(MONTH).count().collect()
        )
        raw.files.write_text(
            path, json.dumps([(m, versions[m], counts[m]) for m in counts])
        )
    return counts


def _store_with_quarantine(
    warehouse: Warehouse, month: str, conformed_df: DataFrame
) -> tuple[int, int]:
    """Load valid rows, quarantine invalid rows, and return the (loaded, quarantined) counts.

    The raw table is written last because its rows mark the month as loaded.
    """
    is_valid = isnull(BAD_COLUMNS)
    with cached(conformed_df):
        invalid_df = conformed_df.filter(~is_valid).select(
            f"{RAW_RECORD}.*", BAD_COLUMNS
        )
        rows_quarantined = store_month(warehouse.unreadable_rows, month, invalid_df)
        return (
            store_month(warehouse.raw, month, conformed_df.filter(is_valid)),
            rows_quarantined,
        )


def _map_columns_by_position(
    df: DataFrame, schema: StructType, month: str
) -> DataFrame:
    try:
        return rename_by_position(df, schema)
    except ColumnCountError as error:
        raise MonthRejectedError(month, str(error)) from error
