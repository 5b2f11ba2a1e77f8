"""Pre-ingestion checks on monthly files. These checks do not write to any table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, sqrt
from pyspark.sql.types import StructType

from cabledger.operators.conform import conversion_counts
from cabledger.operators.rules import STANDARD_RULES, Rules
from cabledger.quality.losses import waterfall, compute_waterfall_by
from cabledger.schema import MONTH
from cabledger.sources.monthly import MonthlyFile


def detect_schema_drift(
    spark: SparkSession, files: Sequence[MonthlyFile], schema: StructType
) -> DataFrame:
    """Report how conforming to ``schema`` would affect each column of each file.

    Ingestion maps columns by position, so it silently accepts renamed columns and rounded
    fractions. This reports both, along with the columns that would cause a month to be rejected.
    """
    file_reports = (
        conversion_counts(file.read(spark), schema).select(
            lit(file.month).alias(MONTH), "*"
        )
        for file in files
    )
    return reduce(DataFrame.union, file_reports)


def detect_unusual_losses(
    incoming: DataFrame,
    history: DataFrame,
    rules: Rules = STANDARD_RULES,
    min_ratio: float = 1.5,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Compare each rule's rejection rate per ``incoming`` month with its rate in ``history``.

    A rejection count is flagged if it is both large and statistically significant: above
    ``min_ratio`` times the expected count, and more than ``min_z_score`` Poisson standard
    deviations above it. The ratio prevents false positives on large files, and the z-score
    prevents them on small ones.
    """
    baseline = waterfall(history, rules).select(
        "step_no", col("removed_pct").alias("usual_pct")
    )
    removed = col("removed")
    expected = col("raw_rows") * col("usual_pct") / 100
    # Add 1 to the variance so that a rule with no historical rejections still has some tolerance.
    significance_threshold = expected + sqrt(expected + 1) * min_z_score
    return (
        compute_waterfall_by(incoming, [MONTH], rules)
        .join(baseline, "step_no")
        .select(
            MONTH, "step_no", "step", "raw_rows", "removed", "removed_pct", "usual_pct"
        )
        .withColumn(
            "is_unusual",
            removed > greatest(expected * min_ratio, significance_threshold),
        )
    )
