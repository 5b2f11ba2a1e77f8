"""Numbered runs, their audit trail and the run history."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from cabledger.sources.inline import inline_table
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"


class AuditEntry(NamedTuple):
    """A row count reported by a stage. Rule entries also include a percentage and a reason."""

    step: str
    row_count: int
    pct: float | None = None
    reason: str | None = None


class StageError(RuntimeError):
    """A stage of a run failed. The original error is the ``__cause__``."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class Run:
    """One execution of a job against a warehouse."""

    warehouse: Warehouse
    number: int

    def audit(self, stage: str, entries: Sequence[AuditEntry]) -> None:
        """Append entries to the audit trail as one new file. Existing files are immutable."""
        now = datetime.now(UTC).isoformat()
        audit_df = inline_table(
            self.warehouse.spark,
            [(self.number, now, stage, *entry) for entry in entries],
            run_no="int",
            logged_at="timestamp",
            stage="string",
            step="string",
            row_count="bigint",
            pct="double",
            reason="string",
        )
        self.warehouse.audit_trail.append(audit_df)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a stage and wrap any failure in a :class:`StageError` with the stage name."""
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            raise StageError(name, error) from error
        log.info(
            "run %d: %s took %.1f s", self.number, name, time.monotonic() - start_time
        )


@contextmanager
def recorded_run(warehouse: Warehouse, job: str) -> Iterator[Run]:
    """Start a new run and record it in the run history, whether it succeeds or fails."""
    run = Run(warehouse, _reserve_run_number(warehouse))
    started_at = datetime.now(UTC)
    try:
        yield run
    except BaseException as error:
        try:
            _record_run(
                run, job, started_at, FAILED, str(error) or type(error).__name__
            )
        except Exception:
            log.exception("run %d failed, and so did recording that", run.number)
        raise
    _record_run(run, job, started_at, SUCCEEDED, None)


def find_unfinished_runs(warehouse: Warehouse) -> list[int]:
    """Return the numbers of started runs missing from the history (still running or killed)."""
    run_numbers = set(
        range(1, warehouse.files.count(_get_started_runs_folder(warehouse)) + 1)
    )
    if warehouse.run_history.exists():
        run_numbers -= {
            run_no
            for (run_no,) in warehouse.run_history.read().select("run_no").collect()
        }
    return sorted(run_numbers)


def _get_started_runs_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.run_history.meta_path}/started"


def _reserve_run_number(warehouse: Warehouse) -> int:
    """Reserve the next run number up front so that a killed run's number is never reused."""
    folder = _get_started_runs_folder(warehouse)
    run_no = warehouse.files.count(folder) + 1
    while not warehouse.files.claim(f"{folder}/{run_no}"):
        run_no += 1
    return run_no


def _record_run(
    run: Run, job: str, started_at: datetime, status: str, error: str | None
) -> None:
    duration_seconds = (datetime.now(UTC) - started_at).total_seconds()
    run_df = inline_table(
        run.warehouse.spark,
        [(run.number, job, started_at.isoformat(), duration_seconds, status, error)],
        run_no="int",
        job="string",
        started_at="timestamp",
        duration_seconds="double",
        status="string",
        error="string",
    )
    run.warehouse.run_history.append(run_df)
    log.info("run %d (%s) %s after %.1f s", run.number, job, status, duration_seconds)
