"""Helpers for inspecting data files and injecting write failures."""

from pathlib import Path

from pyspark.sql.functions import col, expr, raise_error, when

from cabledger.sources.monthly import MonthlyFile

FAILURE_MESSAGE = "failure made up for the test"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def get_data_file_mtimes(folder):
    """Map each Parquet file under a folder to its modification time, for change detection."""
    root = Path(folder.removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


def inject_failure_where(df, condition):
    """Return a DataFrame that fails any task writing a row that matches the condition."""
    flag = when(expr(condition), raise_error(FAILURE_MESSAGE)).otherwise(
        col("store_and_fwd_flag")
    )
    return df.withColumn("store_and_fwd_flag", flag)


class FailingFile(MonthlyFile):
    """A monthly file whose load fails on the first trip from vendor 6."""

    def read(self, spark):
        return inject_failure_where(super().read(spark), "vendorid = 6")


def crash_at_call(monkeypatch, target, method_name, call_number):
    """Patch a method to raise SimulatedCrash instead of running its nth call; others run as usual."""
    original, calls = getattr(target, method_name), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise SimulatedCrash(FAILURE_MESSAGE)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, crash_on_nth_call)
