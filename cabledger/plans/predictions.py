"""Train models on the clean table, and score months with the latest version of each."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cabledger.models import anomalies, trip_models
from cabledger.plans.runs import Run
from cabledger.schema import MONTH
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse


class Model(NamedTuple):
    """Functions to fit and save a model, and to load and apply it, given clean trips and a path."""

    fit: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]


MODELS = {
    "duration": Model(trip_models.fit_duration, trip_models.with_predicted_minutes),
    "tip": Model(trip_models.fit_tip, trip_models.with_estimated_tip),
    "cash": Model(trip_models.fit_cash_payment, trip_models.with_cash_probability),
    "anomaly": Model(anomalies.fit_normal_trips, anomalies.with_anomaly_scores),
}


def train(run: Run, name: str, before_month: str | None = None) -> str:
    """Fit one of ``MODELS`` on all clean trips, or only on months before ``before_month``.

    The run number is the model version. A version is released only after it is fully saved, so
    a failed training run leaves the previous version in use. Returns the model path.
    """
    warehouse = run.warehouse
    trips = warehouse.clean.read()
    if before_month:
        trips = trips.filter(col(MONTH) < before_month)
    path = f"{_folder(warehouse, name)}/{run.number}"
    MODELS[name].fit(trips, path)
    warehouse.files.claim(f"{_folder(warehouse, name)}/released/{run.number}")
    return path


def score(warehouse: Warehouse, name: str, month: str) -> Table:
    """Score a month's clean trips and overwrite its partition in ``analytics.<name>_scores``."""
    versions = warehouse.files.names(f"{_folder(warehouse, name)}/released")
    if not versions:
        raise LookupError(f"no {name} model has been trained yet")
    latest_version = max(map(int, versions))
    trips = warehouse.clean.read_partitions(month)
    scored_df = MODELS[name].score(
        trips, f"{_folder(warehouse, name)}/{latest_version}"
    )
    table = warehouse.table(f"analytics.{name}_scores", MONTH)
    table.replace_partition(
        month, scored_df.withColumn("model_version", lit(latest_version))
    )
    return table


def _folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/models/{name}"
