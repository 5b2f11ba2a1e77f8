"""Export the four standard reports and custom SQL reports as CSV."""

import logging
import posixpath
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cabledger.reports import standard
from cabledger.sources.csv_files import CsvExport, write_csv_file, write_csv_folder
from cabledger.sources.filesystem import Files
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGE = "export"

Report = Callable[[DataFrame], DataFrame]

# Temp views are session-scoped, so only one SQL file can be resolved at a time.
_resolve_lock = threading.Lock()


class ReportError(RuntimeError):
    """A report could not be computed or written. The original error is the ``__cause__``."""

    def __init__(self, report: str, cause: Exception):
        super().__init__(f"report {report} failed: {cause}")
        self.report = report


@dataclass(frozen=True)
class StandardReport:
    """A report that can be computed from either trips or shared pre-aggregated totals."""

    make: Callable[[DataFrame | standard.SharedTotals], DataFrame]

    def __call__(self, trips: DataFrame | standard.SharedTotals) -> DataFrame:
        return self.make(trips)


def get_standard_reports(
    top_locations: int = standard.TOP_LOCATIONS,
) -> dict[str, Report]:
    """Return the standard reports as functions of the clean trips, keyed by file name."""
    reports = {
        "daily_summary": standard.daily_summary,
        "hourly_demand": standard.hourly_demand,
        "pickup_location_ranking": partial(
            standard.pickup_location_ranking, top=top_locations
        ),
        "payment_type_breakdown": standard.payment_type_breakdown,
    }
    return {name: StandardReport(report_fn) for name, report_fn in reports.items()}


def export_reports(
    warehouse: Warehouse,
    reports: Mapping[str, Report] | None = None,
    folder: str | None = None,
) -> dict[str, CsvExport]:
    """Compute each report from the clean table and write it to ``<name>.csv``.

    The standard reports share a single table scan. The first failure aborts the export with
    a :class:`ReportError`.
    """
    trips = warehouse.clean.read()
    exports = {}
    with standard.shared_totals(trips) as totals:
        for name, report in (
            get_standard_reports() if reports is None else reports
        ).items():
            with _wrap_report_errors(name):
                report_df = report(
                    totals if isinstance(report, StandardReport) else trips
                )
                exports[name] = write_csv_file(
                    report_df, folder or warehouse.report_folder, name
                )
            log.info("wrote %s", exports[name].path)
    return exports


def run_sql_report(warehouse: Warehouse, sql_path: str) -> DataFrame:
    """Run the Spark SQL query in a file and return the result.

    The query can reference the warehouse tables as ``raw_trips`` and ``clean_trips``, or by
    their catalog names if the warehouse is registered in the catalog.
    """
    spark = warehouse.spark
    statement = Files(spark, sql_path).read_text(sql_path)
    warehouse.update_catalog()
    with _resolve_lock, ExitStack() as stack, _wrap_report_errors(
        _get_report_name(sql_path)
    ):
        for name, table in (
            ("raw_trips", warehouse.raw),
            ("clean_trips", warehouse.clean),
        ):
            if table.exists():
                table.read().createTempView(name)
                stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement)


def export_sql_report(
    warehouse: Warehouse,
    sql_path: str,
    folder: str | None = None,
    single_file: bool = False,
) -> CsvExport:
    """Write the result of :func:`run_sql_report` as CSV, named after the SQL file.

    The result can be arbitrarily large, so the default output is a folder of part files.
    Set ``single_file`` only for small results.
    """
    name = _get_report_name(sql_path)
    report_df = run_sql_report(warehouse, sql_path)
    write_csv = write_csv_file if single_file else write_csv_folder
    with _wrap_report_errors(name):
        return write_csv(report_df, folder or warehouse.report_folder, name)


def _get_report_name(sql_path: str) -> str:
    return posixpath.splitext(posixpath.basename(sql_path))[0]


@contextmanager
def _wrap_report_errors(report: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise ReportError(report, error) from error
