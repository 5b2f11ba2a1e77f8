"""Materialize intermediate results to shared storage so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cabledger.sources.filesystem import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to the system temp directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master == "local" or context.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on application exit."""
    return f"{_get_app_temp_folder(spark, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in the shared folder and read the result back.

    This lets several consumers share one scan of the trips, and truncates lineage in loops in a
    way that survives executor loss. It also gives Spark accurate size statistics for planning.
    """
    materialized_df, _ = materialize_with_metrics(rows)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the metrics observed during the write.

    The metrics always include the row count, under the key ``rows``.
    """
    return _write_with_metrics(rows, scratch_path(rows.sparkSession, "rows"), metrics)


class LoopState:
    """Materialized state of an iterative computation. Only the latest version is retained."""

    def __init__(self):
        self._latest = ExitStack()

    def advance(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like :func:`materialize_with_metrics`, but also delete the previous version's files."""
        spark = rows.sparkSession
        cleanup_stack = ExitStack()
        parent = _get_app_temp_folder(spark, shared_folder(spark))
        folder = cleanup_stack.enter_context(Files(spark, parent).work_folder(parent))
        result = _write_with_metrics(rows, f"{folder}/rows", metrics)
        self._latest.close()
        self._latest = cleanup_stack
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_with_metrics(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    rows.observe(observation, expr("count(*) AS rows"), *metric_cols).write.parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


@functools.cache
def _get_app_temp_folder(spark: SparkSession, parent: str) -> str:
    return Files(spark, parent).folder_until_exit(parent)
