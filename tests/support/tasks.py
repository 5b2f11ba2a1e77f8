"""Collect per-task I/O, shuffle and memory metrics from the Spark event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    """Metrics for one task. ``rows_shuffled`` is the larger of shuffle records read and written."""

    peak_bytes: int
    rows_written: int
    rows_shuffled: int
    rows_read: int


@contextmanager
def recorded_tasks(spark, parent):
    """Yield a list that is populated on exit with metrics for the tasks run inside the block."""
    log_dir = Path(tempfile.mkdtemp(dir=parent))
    sc = spark._jsc.sc()
    jvm = spark._jvm
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "tasks").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            rows_read = metrics["Input Metrics"]["Records Read"]
            rows_written = metrics["Output Metrics"]["Records Written"]
            shuffle_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_written = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            # A writer that hits its open-file limit falls back to a sort, which only the on-heap metric captures.
            peak_bytes = max(
                metrics["Peak Execution Memory"],
                metrics["Peak On Heap Execution Memory"],
            )
            tasks.append(
                Task(
                    peak_bytes,
                    rows_written,
                    max(shuffle_read, shuffle_written),
                    rows_read,
                )
            )
