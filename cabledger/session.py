"""SparkSession creation and default configuration for this package's jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, a task buffers and sorts its rows by month before writing, even if they all belong
# to one partition. With concurrent writers, it sorts only when it reaches the writer limit.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "12"}

_SETTINGS = {
    # AQE uses runtime statistics to size shuffles, split skewed joins and choose broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **UNSORTED_WRITES,
    # Only affects how run and audit timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column operation costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.Lock()
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the package's default settings.

    Leave ``master`` unset under ``spark-submit``. The jobs give the same results in any
    other session; these settings are defaults, not requirements.
    """
    builder = SparkSession.builder.appName("cabledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that the user has already set.

    Spark rereads some settings while a job runs, so overrides are reference-counted across
    threads and unset only when the last block using them exits.
    """
    acquired_keys = []
    try:
        with _settings_lock:
            for key, value in settings.items():
                if not _active_override_counts[spark, key]:
                    if spark.conf.get(key, None) is not None:
                        continue
                    spark.conf.set(key, value)
                _active_override_counts[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _active_override_counts[spark, key] -= 1
                if not _active_override_counts[spark, key]:
                    del _active_override_counts[spark, key]
                    spark.conf.unset(key)
