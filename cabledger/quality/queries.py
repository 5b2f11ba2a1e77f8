"""Entry points for running the data quality analyses on a data folder's raw table."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators.cleaning import clean, with_derived_columns
from cabledger.operators.rules import STANDARD_RULES
from cabledger.quality import deliveries, faults, intake, limits, losses
from cabledger.schema import (
    DERIVED_COLUMNS,
    DROPOFF,
    MONTH,
    PICKUP,
    RAW_COLUMNS,
    TRIP_SCHEMA,
)
from cabledger.sources.dataset import Dataset
from cabledger.sources.monthly import read_months


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the clean trips directly from the raw rows without writing them."""
    return Dataset(spark, folder).clean_trips()


def derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the derived columns and their inputs for every raw row, including invalid rows."""
    input_columns = (MONTH, PICKUP, DROPOFF, "trip_distance", "total_amount")
    return with_derived_columns(Dataset(spark, folder).raw()).select(
        *input_columns, *DERIVED_COLUMNS
    )


def rule_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows with a positive fare."""
    return _filter_by_rule(spark, folder, "negative_or_zero_fare")


def rule_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows with a positive distance."""
    return _filter_by_rule(spark, folder, "zero_distance")


def rule_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows with at least one passenger."""
    return _filter_by_rule(spark, folder, "zero_passenger_count")


def rule_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows whose dropoff is after their pickup."""
    return _filter_by_rule(spark, folder, "dropoff_before_pickup")


def rule_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows within the duration limit."""
    return _filter_by_rule(spark, folder, "outlier_long_trips")


def rule_cost_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows within the cost-per-mile limit."""
    return _filter_by_rule(spark, folder, "outlier_high_cost_per_mile")


def _filter_by_rule(spark: SparkSession, folder: str, rule_name: str) -> DataFrame:
    rules = [rule for rule in STANDARD_RULES if rule.name == rule_name]
    return clean(Dataset(spark, folder).raw(), rules).select(*RAW_COLUMNS)


def quality_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each rule removes when the rules are applied in order."""
    return losses.waterfall(Dataset(spark, folder).raw())


def rule_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each rule would remove independently, by failure reason."""
    return losses.failure_counts(Dataset(spark, folder).raw())


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per combination of failed rules."""
    return losses.overlap(Dataset(spark, folder).raw())


def vendor_quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Break down rule outcomes by vendor and month."""
    return losses.vendor_quality(Dataset(spark, folder).raw())


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the trips retained under alternative duration and cost limits."""
    return losses.threshold_sensitivity(Dataset(spark, folder).raw())


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the columns of the three incoming files with the raw table's schema."""
    dataset = Dataset(spark, folder)
    return intake.detect_schema_drift(
        spark, [*dataset.new_months, dataset.march_as_text], TRIP_SCHEMA
    )


def unusual_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rules whose January or February rejection rate far exceeds that of the loaded months."""
    dataset = Dataset(spark, folder)
    return intake.detect_unusual_losses(
        read_months(spark, dataset.new_months), dataset.raw()
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null count, distinct count and range of each column per month."""
    return deliveries.column_profile(Dataset(spark, folder).raw())


def late_and_stray_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips dated within and outside their source month, before and after cleaning."""
    return deliveries.late_and_stray_trips(Dataset(spark, folder).raw())


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report location usage, including locations missing from the lookup or unused by any trip."""
    dataset = Dataset(spark, folder)
    return deliveries.location_coverage(dataset.raw(), dataset.zones())


def total_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile totals against the sum of their charges, by month and vendor."""
    return deliveries.total_amount_reconciliation(Dataset(spark, folder).raw())


def month_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month distribution drift in the clean trips."""
    return deliveries.month_drift(Dataset(spark, folder).clean_trips())


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match reversals to the charges they cancel."""
    return faults.reversal_matching(Dataset(spark, folder).raw())


def settled_daily_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicates and reversed charges inflate daily trip counts and fares."""
    return faults.settled_daily_fares(Dataset(spark, folder).raw())


def near_duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find clean trips that are likely duplicates with slightly different pickup times."""
    return faults.near_duplicate_trips(Dataset(spark, folder).clean_trips())


def vendor_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods longer than an hour in which a vendor reported no trips."""
    return faults.vendor_reporting_gaps(Dataset(spark, folder).raw())


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find clean trips whose fare is an outlier for their route."""
    return faults.route_fare_outliers(Dataset(spark, folder).clean_trips())


def cost_limit_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's cost-per-mile limit by sigma clipping its clean trips."""
    return limits.cost_limit_clipping(Dataset(spark, folder).clean_trips())
