"""Report schema drift and data quality issues in a monthly file before it is loaded."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.functions import col, lit

from cabledger.operators.conform import conform_leniently
from cabledger.operators.rules import STANDARD_RULES, Rules
from cabledger.plans.ingest import get_expected_file_schema
from cabledger.quality.intake import detect_schema_drift, detect_unusual_losses
from cabledger.schema import MONTH
from cabledger.sources.monthly import MonthlyFile
from cabledger.sources.warehouse import Warehouse


class Finding(NamedTuple):
    """An issue found in a file. Raise serious issues with the data provider before loading."""

    text: str
    is_serious: bool = False


def inspect_file(
    warehouse: Warehouse, file: MonthlyFile, rules: Rules = STANDARD_RULES
) -> list[Finding]:
    """Check a file's schema against the raw table and its rejection rates against other months."""
    schema = get_expected_file_schema(warehouse.raw)
    source_df = file.read(warehouse.spark)
    if len(source_df.columns) != len(schema):
        return [
            Finding(f"has {len(source_df.columns)} columns, not {len(schema)}", True)
        ]
    drift_rows = detect_schema_drift(warehouse.spark, [file], schema).collect()
    findings = [
        finding for drift in drift_rows for finding in _get_column_findings(drift)
    ]

    if set(warehouse.raw.partitions()) - {file.month}:
        incoming_df = conform_leniently(source_df, schema).withColumn(
            MONTH, lit(file.month)
        )
        history_df = warehouse.raw.read().filter(col(MONTH) != file.month)
        losses = (
            detect_unusual_losses(incoming_df, history_df, rules)
            .filter("is_unusual")
            .collect()
        )
        findings += map(_get_loss_finding, sorted(losses))
    return findings


def _get_column_findings(drift: Row) -> Iterator[Finding]:
    name = drift.column_name
    if drift.delivered_name.lower() != name.lower():
        yield Finding(f"{name} is delivered as {drift.delivered_name}")
    if drift.delivered_type != drift.column_type:
        yield Finding(
            f"{name} has type {drift.delivered_type}, not {drift.column_type}"
        )
    if drift.rounded_values:
        yield Finding(f"{name} would be rounded in {drift.rounded_values} rows")
    if drift.unreadable_values:
        yield Finding(f"{name} is unreadable in {drift.unreadable_values} rows", True)


def _get_loss_finding(loss: Row) -> Finding:
    comparison = (
        f"{loss.removed_pct:.2f}% of the rows, against {loss.usual_pct:.2f}% so far"
    )
    return Finding(f"{loss.step} would remove {comparison}", True)
