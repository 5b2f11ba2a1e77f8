"""Daily pipeline: ingest new months, rebuild the clean table and export the reports.

The pipeline is safe to rerun, so a scheduler only needs to trigger it once a day.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from cabledger.operators.rules import RuleThresholds, Rule, get_cleaning_rules
from cabledger.plans import export, ingest, transform
from cabledger.plans.runs import recorded_run
from cabledger.reports.standard import TOP_LOCATIONS
from cabledger.sources.csv_files import CsvExport
from cabledger.sources.monthly import MonthlyFile
from cabledger.sources.warehouse import Warehouse

STAGES = (ingest.STAGE, transform.STAGE, export.STAGE)


@dataclass(frozen=True)
class Settings:
    """Pipeline configuration: input files, cleaning rules and report output.

    With ``incremental``, a month is cleaned again only if its raw rows or the rules have changed.
    """

    files: Sequence[MonthlyFile] = ()
    quarantine_unreadable: bool = False
    limits: RuleThresholds = RuleThresholds()
    extra_rules: Sequence[Rule] = ()
    incremental: bool = False
    top_locations: int = TOP_LOCATIONS
    report_folder: str | None = None

    def __post_init__(self) -> None:
        names = [rule.name for rule in self.rules]
        if duplicates := {name for name in names if names.count(name) > 1}:
            raise ValueError(
                f"the audit trail cannot tell apart rules called {sorted(duplicates)}"
            )

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The standard rules with the configured thresholds, followed by ``extra_rules``."""
        return (*get_cleaning_rules(self.limits), *self.extra_rules)


@dataclass
class RunResult:
    """Results of each pipeline stage. Fields for skipped work stay empty."""

    run_no: int
    loads: list[ingest.MonthLoadResult] = field(default_factory=list)
    cleaning: transform.CleaningStats | None = None
    refreshed_months: list[str] = field(default_factory=list)
    reports: dict[str, CsvExport] = field(default_factory=dict)


def run_stages(
    warehouse: Warehouse,
    settings: Settings = Settings(),
    stages: Collection[str] = STAGES,
) -> RunResult:
    """Run the selected stages (all by default) in pipeline order.

    The first failure aborts the run with a :class:`~cabledger.plans.runs.StageError`. The run
    is recorded in the run history whether it succeeds or fails.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    with recorded_run(
        warehouse, "+".join(stage for stage in STAGES if stage in stages)
    ) as run:
        result = RunResult(run.number)
        if ingest.STAGE in stages:
            with run.stage(ingest.STAGE):
                result.loads = ingest.ingest(
                    run, settings.files, settings.quarantine_unreadable
                )
        if transform.STAGE in stages:
            with run.stage(transform.STAGE):
                if settings.incremental:
                    result.refreshed_months = transform.refresh_clean_table(
                        run, settings.rules
                    )
                else:
                    result.cleaning = transform.rebuild_clean_table(run, settings.rules)
        if export.STAGE in stages:
            with run.stage(export.STAGE):
                reports = export.get_standard_reports(settings.top_locations)
                result.reports = export.export_reports(
                    warehouse, reports, settings.report_folder
                )
    return result
