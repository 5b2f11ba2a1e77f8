"""Idempotent table writes that take effect exactly once, even when retried.

Appending a batch twice creates duplicates, and a crash during an in-place partition overwrite
can lose data. Each change therefore has an ID, and its rows are first written to a staging
directory. A pending marker records that staging is complete, after which any later run can
recover the change. Once the rows are in the table, the pending marker becomes a commit marker.

Only one job at a time may write to a table.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabledger.sources.filesystem import Files
from cabledger.sources.scratch import cached
from cabledger.sources.table import Table

_APPEND = "append"
_REWRITE = "rewrite"


def is_applied(table: Table, change: str) -> bool:
    """Recover any pending changes, then return whether the given change is committed."""
    recover_pending_changes(table)
    return has_commit_marker(table, change)


def has_commit_marker(table: Table, change: str) -> bool:
    """Return whether the change is committed. Read-only, so safe to call from any job."""
    return table.files.exists(_get_commit_marker_path(table, change))


def recover_pending_changes(table: Table) -> None:
    """Commit any changes that were staged but not fully applied to the table."""
    for marker in table.files.names(f"{table.meta_path}/pending"):
        _commit_change(table, marker)


def append_once(table: Table, rows: DataFrame, change: str) -> bool:
    """Append rows to the table. Return False without reading them if already applied."""
    if is_applied(table, change):
        return False
    _apply_change(table, rows, change, _APPEND)
    return True


def rewrite_once(table: Table, rows: DataFrame, change: str) -> bool:
    """Overwrite the partitions present in ``rows``, which may be derived from the table itself.

    In that case, call :func:`recover_pending_changes` before reading the table.
    """
    if is_applied(table, change):
        return False
    _apply_change(table, rows, change, _REWRITE)
    return True


def upsert_once(
    table: Table, rows: DataFrame, keys: Sequence[str], change: str
) -> bool:
    """Upsert rows into the table, matching on non-null ``keys``.

    The keys must determine the partition. Only partitions with incoming rows are read and
    rewritten.
    """
    if is_applied(table, change):
        return False
    partition_column = table.partition_by
    if not table.partitions():
        _apply_change(table, rows.hint("rebalance", partition_column), change, _APPEND)
        return True
    with cached(rows):
        affected_partitions = [
            value for (value,) in rows.select(partition_column).distinct().collect()
        ]
        unchanged_rows = table.read_partitions(*affected_partitions).join(
            rows, list(keys), "left_anti"
        )
        merged = rows.unionByName(unchanged_rows).hint("rebalance", partition_column)
        _apply_change(table, merged, change, _REWRITE)
    return True


def _apply_change(table: Table, rows: DataFrame, change: str, write_mode: str) -> None:
    table.create_if_absent(rows.schema)
    with table.files.work_folder(f"{table.meta_path}/staged") as staging_path:
        table.write_files(rows.to(table.schema()), staging_path, "append")
        marker = f"{write_mode}.{posixpath.basename(staging_path)}.{change}"
        table.files.claim(f"{table.meta_path}/pending/{marker}")
        _commit_change(table, marker)


def _commit_change(table: Table, marker: str) -> None:
    write_mode, staging_name, change = marker.split(".", 2)
    staging_path = f"{table.meta_path}/staged/{staging_name}"
    if write_mode == _APPEND:
        _move_content(table.files, staging_path, table.path)
    else:
        rows = table.spark.read.schema(table.schema()).parquet(staging_path)
        table.replace_partitions(rows.coalesce(max(1, len(rows.inputFiles()))))
    table.files.move(
        f"{table.meta_path}/pending/{marker}", _get_commit_marker_path(table, change)
    )


def _move_content(fs: Files, source: str, target: str) -> None:
    for name in fs.names(source):
        if fs.is_folder(f"{target}/{name}"):
            _move_content(fs, f"{source}/{name}", f"{target}/{name}")
        else:
            fs.move(f"{source}/{name}", f"{target}/{name}")


def _get_commit_marker_path(table: Table, change: str) -> str:
    return f"{table.meta_path}/applied/{change}"
