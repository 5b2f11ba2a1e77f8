"""Score clean trips for multivariate anomalies.

Within a tariff, log-transformed distance, duration, fare and total are correlated. A trip's
score is its Mahalanobis distance from that distribution, so ten miles in two minutes is an
outlier although neither value is one on its own.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, log1p, signum

from cabledger.functions import clock
from cabledger.schema import (
    DROPOFF,
    FLAT_AIRPORT_RATE,
    NEGOTIATED_RATE,
    OUTER_AIRPORT_RATE,
    PICKUP,
    STANDARD_RATE,
)
from cabledger.sources.inline import inline_table

MEASURES = ("distance", "duration", "fare", "total")
ANOMALY_SCORE = 6.0

# Tariffs whose fares do not follow the meter are modeled separately. All other rate codes,
# including unknown ones, map to the standard rate.
_TARIFFS = (STANDARD_RATE, FLAT_AIRPORT_RATE, OUTER_AIRPORT_RATE, NEGOTIATED_RATE)

# Pseudo-count used to shrink each tariff's moments toward the global moments.
_PRIOR_TRIPS = 5

# Assume 5% noise on every measure; otherwise any deviation from a flat fare would be an anomaly.
_NOISE_VARIANCE = 0.05**2

_MEASURE_PAIRS = tuple(product(MEASURES, repeat=2))

# Model parameters: the mean vector and precision (inverse covariance) matrix of the log measures.
_MODEL_PARAM_COLUMNS = (
    *(f"center_{name}" for name in MEASURES),
    *(f"precision_{a}_{b}" for a, b in _MEASURE_PAIRS),
)


def fit_normal_trips(trips: DataFrame, path: str) -> None:
    """Fit the per-tariff anomaly model and save it to a new ``path``.

    Anomalies in the training data would inflate the covariance, so the model is refitted
    without the trips flagged by the first fit.
    """
    is_finite = "greatest(abs(trip_distance), abs(fare_amount), abs(total_amount)) < DOUBLE('inf')"
    features = _with_log_measures(trips.filter(is_finite))
    inliers = _score(features, _fit(features)).filter(
        col("anomaly_score") <= ANOMALY_SCORE
    )
    _fit(inliers).write.parquet(path)


def with_anomaly_scores(
    trips: DataFrame, path: str, limit: float = ANOMALY_SCORE
) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``oddest_measure`` using the saved model.

    ``oddest_measure`` is the measure with the largest absolute z-score given the other three.
    """
    z_score_structs = ", ".join(
        f"struct(abs(surprise_{name}) / sqrt(precision_{name}_{name}) AS odd, '{name}' AS name)"
        for name in MEASURES
    )
    return _score(
        _with_log_measures(trips), trips.sparkSession.read.parquet(path)
    ).select(
        *trips.columns,
        "anomaly_score",
        (col("anomaly_score") > limit).alias("is_anomaly"),
        expr(f"greatest({z_score_structs}).name AS oddest_measure"),
    )


def _with_log_measures(trips: DataFrame) -> DataFrame:
    measures = {
        "distance": col("trip_distance"),
        "duration": clock.seconds_between(PICKUP, DROPOFF) / clock.MINUTE,
        "fare": col("fare_amount"),
        "total": col("total_amount"),
    }
    tariff = expr(f"IF(ratecodeid IN {_TARIFFS}, ratecodeid, {STANDARD_RATE})")
    return trips.withColumn("tariff", tariff).withColumns(
        {
            f"log_{name}": signum(value) * log1p(F.abs(value))
            for name, value in measures.items()
        }
    )


def _fit(features: DataFrame) -> DataFrame:
    """Return one row of model parameters for each of the four tariffs."""
    mean_exprs = ", ".join(f"avg(log_{name})" for name in MEASURES)
    product_exprs = ", ".join(f"avg(log_{a} * log_{b})" for a, b in _MEASURE_PAIRS)
    moments = (
        features.groupBy("tariff")
        .agg(
            count("*").alias("trips"),
            expr(f"array({mean_exprs}) AS means"),
            expr(f"array({product_exprs}) AS products"),
        )
        .collect()
    )
    if not moments:
        raise ValueError("there are no trips to learn from")
    counts = {row.tariff: row.trips for row in moments}
    sums = {
        row.tariff: row.trips * np.array(row.means + row.products) for row in moments
    }
    prior = _PRIOR_TRIPS * sum(sums.values()) / sum(counts.values())
    smoothed = {
        t: (sums.get(t, 0) + prior) / (counts.get(t, 0) + _PRIOR_TRIPS)
        for t in _TARIFFS
    }
    return inline_table(
        features.sparkSession,
        [(tariff, *_params_from_moments(smoothed[tariff])) for tariff in _TARIFFS],
        tariff="bigint",
        **dict.fromkeys(_MODEL_PARAM_COLUMNS, "double"),
    )


def _params_from_moments(moments: np.ndarray) -> list[float]:
    """Convert concatenated first and second moments to means and a flattened precision matrix."""
    num_measures = len(MEASURES)
    means, second_moments = np.split(moments, [num_measures])
    covariance = second_moments.reshape(num_measures, num_measures) - np.outer(
        means, means
    )
    precision = np.linalg.inv(covariance + np.eye(num_measures) * _NOISE_VARIANCE)
    return [*means.tolist(), *precision.ravel().tolist()]


def _score(features: DataFrame, model_params: DataFrame) -> DataFrame:
    """Add the Mahalanobis distance as ``anomaly_score``, and a ``surprise_*`` column per measure.

    Each ``surprise_*`` is the measure's residual given the other measures, scaled by its precision.
    """
    centered = {name: f"(log_{name} - center_{name})" for name in MEASURES}
    scaled_residuals = {
        f"surprise_{a}": expr(
            " + ".join(f"precision_{a}_{b} * {centered[b]}" for b in MEASURES)
        )
        for a in MEASURES
    }
    squared_distance = " + ".join(
        f"{centered[name]} * surprise_{name}" for name in MEASURES
    )
    return (
        features.join(broadcast(model_params), "tariff")
        .withColumns(scaled_residuals)
        .withColumn("anomaly_score", expr(f"sqrt(greatest({squared_distance}, 0D))"))
    )
