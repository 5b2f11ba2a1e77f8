"""Entry points that run the sketch and sampling queries on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.estimates import samples, sketches
from cabledger.sources.dataset import Dataset
from cabledger.sources.warehouse import Warehouse


def approx_rule_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the raw values checked by the rules, for tuning thresholds."""
    return sketches.rule_quantiles(Dataset(spark, folder).raw())


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store each month's sketches, then estimate distinct trip and route counts from them."""
    sketch_table = sketches.store_month_sketches(
        Warehouse.scratch(spark), Dataset(spark, folder).raw()
    )
    return sketches.distinct_counts(sketch_table.read())


def approx_busy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routes with at least 0.2% of the clean trips."""
    return sketches.busy_routes(Dataset(spark, folder).clean_trips())


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 100 rows per month and rule outcome for manual review."""
    return samples.audit_sample(Dataset(spark, folder).raw())


def sampled_payment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the payment report from a 10% sample of the clean trips."""
    return samples.sampled_payment_breakdown(Dataset(spark, folder).clean_trips())
