"""Shared sources, sinks and settings for the streaming jobs."""

import posixpath
import re
import threading
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabledger.schema import RAW_SCHEMA
from cabledger.session import defaulting_to
from cabledger.sources.changes import append_once, has_commit_marker, upsert_once
from cabledger.sources.filesystem import Files
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse

# For per-trip state: store it on disk in RocksDB, use changelog checkpointing, and disable the
# row count in progress reports, which costs an extra lookup per entry.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Process a backlog in micro-batches of this size to limit the work lost if the query stops.
_BYTES_PER_BATCH = 512 << 30

_start_lock = threading.Lock()


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch. A batch replayed after a restart keeps the same ID."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        """The name of this batch's commit marker in a target table."""
        return f"{self.stream}-{self.number}"


Sink = Callable[[DataFrame, BatchId], object]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream.

    Files are ingested regardless of their modification time.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    fs = Files(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"nothing to watch at {path}")
    if not fs.is_folder(path):
        # The file source only accepts folders or globs, so match the single file with a glob.
        folder, name = posixpath.split(path)
        path = posixpath.join(
            folder, "{" + re.sub(r"([][*?{},\\])", r"\\\1", name) + "}"
        )
    return reader.parquet(path)


def start(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    sink: Sink,
    mode: str = "append",
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume the streaming query checkpointed under ``name``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
    all available data and stops. ``settings`` apply to this query only. The checkpoint and the
    sink's tables must always be reset together.
    """
    _check_not_reset(warehouse, name)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.checkpoint_folder(name))
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_number: sink(batch_df, BatchId(name, batch_number))
        )
    )
    with _start_lock, defaulting_to(df.sparkSession, settings or {}):
        return writer.start()


def make_append_sink(table: Table) -> Sink:
    """Return a sink that appends each batch to ``table`` exactly once."""
    return lambda df, batch: append_once(table, df, batch.name) or _consume(df)


def make_upsert_sink(table: Table, keys: Sequence[str]) -> Sink:
    """Return a sink that upserts each batch into ``table`` on ``keys``."""
    return lambda df, batch: upsert_once(table, df, keys, batch.name) or _consume(df)


def make_overwrite_sink(
    table: Table, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Sink:
    """Return a sink that overwrites ``table`` with the complete result, optionally transformed."""
    return lambda df, _: table.replace(transform(df) if transform else df)


def _check_not_reset(warehouse: Warehouse, name: str) -> None:
    """Raise if the stream has written to a table but its checkpoint is missing.

    The stream would reuse its batch numbers, so new batches would be skipped as replays.
    """
    if warehouse.files.exists(f"{warehouse.checkpoint_folder(name)}/offsets"):
        return
    for table in warehouse.table_names():
        if has_commit_marker(warehouse.table(table), BatchId(name, 0).name):
            raise RuntimeError(
                f"stream {name} has written to {table}, but its checkpoint is gone"
            )


def _consume(df: DataFrame) -> None:
    """Evaluate a replayed batch that is already written, so that Spark commits its state."""
    df.write.format("noop").mode("overwrite").save()
