"""Model entry points that train on a data folder's raw table and evaluate on January."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabledger.models import anomalies, forecast, profiles, tariff, trip_models
from cabledger.schema import CARD, CASH, DURATION, PICKUP, RIDE_COLUMNS, ROUTE
from cabledger.sources.dataset import Dataset
from cabledger.sources.scratch import scratch_path

_INPUT_COLUMNS = (PICKUP, *ROUTE, "trip_distance")


def fare_tariff_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's base fare and per-mile and per-minute rates to show tariff changes."""
    return tariff.fit_tariff(Dataset(spark, folder).clean_trips())


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return January's trips with their actual and predicted durations."""
    dataset = Dataset(spark, folder)
    model_path = scratch_path(spark, "duration-model")
    trip_models.fit_duration(dataset.clean_trips(), model_path)
    scored = trip_models.with_predicted_minutes(
        dataset.clean_trips_of(dataset.january), model_path
    )
    return scored.select(*_INPUT_COLUMNS, DURATION, "predicted_minutes")


def cash_tip_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate tips for January's cash and card trips; card trips provide the ground truth."""
    dataset = Dataset(spark, folder)
    model_path = scratch_path(spark, "tip-model")
    trip_models.fit_tip(dataset.clean_trips(), model_path)
    paid_trips = dataset.clean_trips_of(dataset.january).filter(
        col("payment_type").isin(CARD, CASH)
    )
    scored = trip_models.with_estimated_tip(paid_trips, model_path)
    return scored.select(
        *_INPUT_COLUMNS, "fare_amount", "payment_type", "tip_amount", "estimated_tip"
    )


def cash_payment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return January's trips with the probability that each was paid in cash."""
    dataset = Dataset(spark, folder)
    model_path = scratch_path(spark, "cash-model")
    trip_models.fit_cash_payment(dataset.clean_trips(), model_path)
    scored = trip_models.with_cash_probability(
        dataset.clean_trips_of(dataset.january), model_path
    )
    return scored.select(*_INPUT_COLUMNS, "payment_type", "cash_probability")


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast for January's first week with prior-week and actual pickup counts."""
    dataset = Dataset(spark, folder)
    start_date = date.fromisoformat(f"{dataset.january.month}-01")
    week_forecast = forecast.forecast_week(dataset.clean_trips(), start_date)
    return forecast.with_actual_trips(
        week_forecast, dataset.clean_trips_of(dataset.january), start_date
    )


def zone_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup locations into four clusters by hourly demand profile."""
    return profiles.cluster_profiles(Dataset(spark, folder).clean_trips())


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score January's clean trips with an anomaly model trained on earlier trips."""
    dataset = Dataset(spark, folder)
    model_path = scratch_path(spark, "anomaly-model")
    anomalies.fit_normal_trips(dataset.clean_trips(), model_path)
    return anomalies.with_anomaly_scores(
        dataset.clean_trips_of(dataset.january), model_path
    ).select(
        *RIDE_COLUMNS,
        "ratecodeid",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "anomaly_score",
        "is_anomaly",
        "oddest_measure",
    )
