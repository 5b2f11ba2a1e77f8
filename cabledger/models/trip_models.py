"""Predict a trip's duration, tip and payment method from its time, route and size.

All three are regularized Spark ML linear models with the same feature design: a piecewise
linear spline on the log of the trip's size (miles or fare), plus categorical effects for the
time of day and both locations. For training, sizes are bucketed and trips are aggregated into
weighted rows, so the row count levels off as trip volume grows.

Sizes are not clipped or imputed. The splines have a knot beyond the longest real trips, so the
effect of a meter fault, such as a thousand-mile reading, is learned from the data.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    nanvl,
    rint,
    tanh,
    weekday,
)

from cabledger.operators.rules import RuleThresholds
from cabledger.schema import CARD, CASH, DESTINATION, DURATION, ORIGIN
from cabledger.sources.scratch import cached, materialize_with_metrics

log = logging.getLogger(__name__)

# L2 regularization strength, expressed as a pseudo-count of trips with zero effect.
_PRIOR_TRIPS = 10.0
_SIZE_BUCKETS_PER_DOUBLING = 6
_NUM_HASHED_FEATURES = 1 << 14
_CATEGORICAL_COLUMNS = ("origin", "destination", "hour", "day_part", "weekend")

# Sizes are scaled to log2(size / typical) and saturate smoothly at this magnitude.
_MAX_DOUBLINGS = 8.0

# At this multiple of the expected amount, the log-scale excess is dampened by half.
_OUTLIER_FACTOR = 12.0


@dataclass(frozen=True)
class SolverSettings:
    """Stopping criteria: a fit converges once an iteration improves it by less than ``tolerance``.

    A model that has not converged after ``max_steps`` is still saved, and a warning is logged.
    """

    tolerance: float = 1e-5
    max_steps: int = 500


@dataclass(frozen=True)
class _SizeFeature:
    """A trip size column with its typical value and spline knots (``bends``)."""

    column: str
    typical: float
    bends: tuple[float, ...]

    def doublings(self, value: Column) -> Column:
        """Return the saturated log2 ratio to ``typical``. NaN maps to the max, zero to the min."""
        log_ratio = coalesce(
            log2(nanvl(value, lit(math.inf)) / self.typical), lit(-math.inf)
        )
        return tanh(log_ratio / _MAX_DOUBLINGS) * _MAX_DOUBLINGS


_DISTANCE_FEATURE = _SizeFeature("trip_distance", 2.0, (1.0, 8.0, 40.0))
_FARE_FEATURE = _SizeFeature("believed_fare", 12.0, (25.0,))


def fit_duration(
    trips: DataFrame, path: str, solver: SolverSettings = SolverSettings()
) -> None:
    """Fit the duration model on clean trips and save it to a new ``path``.

    The label is log-transformed, so traffic effects are multiplicative and long delays weigh less.
    """
    _fit_and_save(
        LinearRegression(solver="l-bfgs"),
        _build_training_data(trips, _DISTANCE_FEATURE, log1p(DURATION)),
        path,
        solver,
    )


def with_predicted_minutes(
    trips: DataFrame, path: str, limits: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Add ``predicted_minutes`` using the saved model, clamped between 0 and the duration limit."""
    minutes = least(greatest(expm1("prediction"), lit(0.0)), lit(limits.max_minutes))
    scored = LinearRegressionModel.load(path).transform(
        _encode_features(_with_features(trips, _DISTANCE_FEATURE), _DISTANCE_FEATURE)
    )
    return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def fit_tip(
    trips: DataFrame, path: str, solver: SolverSettings = SolverSettings()
) -> None:
    """Fit a model of the tip-to-fare ratio on card trips and save it to a new ``path``.

    A second model predicts the fare from distance and route. It distinguishes legitimate high
    fares, where tips scale with the fare, from meter faults, where they do not.
    """
    is_finite = greatest("fare_amount", "tip_amount") < math.inf
    card_trips = trips.filter(
        (col("payment_type") == CARD) & (col("tip_amount") >= 0) & is_finite
    )
    fare_data = _build_training_data(
        card_trips, _DISTANCE_FEATURE, log1p(F.abs("fare_amount"))
    )
    _fit_and_save(LinearRegression(solver="l-bfgs"), fare_data, f"{path}/fare", solver)

    # Weight trips by fare; otherwise a normal tip on a one-cent fare would dominate the fit.
    fare = col(_FARE_FEATURE.column)
    tip_rate = _dampen_outliers(col("tip_amount"), fare) / fare
    paid_trips = _with_adjusted_fare(card_trips, path).filter(fare > 0)
    tip_rate_data = _build_training_data(
        paid_trips, _FARE_FEATURE, tip_rate, weight=fare / _FARE_FEATURE.typical
    )
    _fit_and_save(
        LinearRegression(solver="l-bfgs"), tip_rate_data, f"{path}/share", solver
    )


def with_estimated_tip(trips: DataFrame, path: str) -> DataFrame:
    """Add ``estimated_tip``, the expected tip if paid by card, using the saved model."""
    features = _with_features(_with_adjusted_fare(trips, path), _FARE_FEATURE)
    scored = LinearRegressionModel.load(f"{path}/share").transform(
        _encode_features(features, _FARE_FEATURE)
    )
    tip = greatest(col("prediction") * col(_FARE_FEATURE.column), lit(0.0))
    return scored.select(*trips.columns, tip.alias("estimated_tip"))


def fit_cash_payment(
    trips: DataFrame, path: str, solver: SolverSettings = SolverSettings()
) -> None:
    """Fit a cash-versus-card classifier and save it to a new ``path``."""
    labeled_trips = trips.filter(col("payment_type").isin(CARD, CASH))
    is_cash = (col("payment_type") == CASH).cast("double")
    training_data = _build_training_data(
        labeled_trips, _DISTANCE_FEATURE, is_cash, classes=["payment_type"]
    )
    _fit_and_save(LogisticRegression(family="binomial"), training_data, path, solver)


def with_cash_probability(trips: DataFrame, path: str) -> DataFrame:
    """Add ``cash_probability`` using the saved model."""
    scored = LogisticRegressionModel.load(path).transform(
        _encode_features(_with_features(trips, _DISTANCE_FEATURE), _DISTANCE_FEATURE)
    )
    cash_probability = vector_to_array("probability")[1]
    return scored.select(*trips.columns, cash_probability.alias("cash_probability"))


class _TrainingData(NamedTuple):
    """Rows with ``features``, ``label`` and ``weight``, and the sum of the weights."""

    rows: DataFrame
    weight: float


def _build_training_data(
    trips: DataFrame,
    size_feature: _SizeFeature,
    label: Column,
    weight: Column | float = 1.0,
    classes: Sequence[str] = (),
) -> _TrainingData:
    size_bucket = (
        rint(col("size") * _SIZE_BUCKETS_PER_DOUBLING) / _SIZE_BUCKETS_PER_DOUBLING
    )
    weight_sum = F.sum(lit(weight))
    aggregated, metrics = materialize_with_metrics(
        _with_features(trips, size_feature)
        .groupBy(*_CATEGORICAL_COLUMNS, size_bucket.alias("size"), *classes)
        .agg(
            (F.sum(label * weight) / weight_sum).alias("label"),
            weight_sum.alias("weight"),
        ),
        weight=F.sum("weight"),
    )
    if not metrics["weight"]:
        raise ValueError("there are no trips to learn from")
    return _TrainingData(
        _encode_features(aggregated, size_feature).select(
            "features", "label", "weight"
        ),
        metrics["weight"],
    )


def _fit_and_save(
    estimator: Estimator,
    training_data: _TrainingData,
    path: str,
    solver: SolverSettings,
) -> None:
    estimator.setParams(
        weightCol="weight",
        regParam=_PRIOR_TRIPS / training_data.weight,
        standardization=False,
        tol=solver.tolerance,
        maxIter=solver.max_steps,
    )
    # Cache the input: Spark ML reads it three times, and feature hashing dominates the cost.
    with cached(training_data.rows) as encoded:
        model = estimator.fit(encoded)
    if model.summary.totalIterations >= solver.max_steps:
        log.warning(
            "the model at %s has not converged in %d steps", path, solver.max_steps
        )
    model.save(path)


def _with_features(trips: DataFrame, size_feature: _SizeFeature) -> DataFrame:
    """Add the feature columns. A null location contributes nothing to the prediction."""
    return trips.withColumns(
        {
            "origin": col(ORIGIN),
            "destination": col(DESTINATION),
            "hour": col("pickup_hour"),
            "day_part": floor(col("pickup_hour") / 4),
            "weekend": weekday("pickup_date") >= 5,
            "size": size_feature.doublings(col(size_feature.column)),
        }
    )


def _encode_features(features: DataFrame, size_feature: _SizeFeature) -> DataFrame:
    """Add the ``features`` vector. Hashing needs no vocabulary, so it handles unseen locations."""
    hinge_features = {
        f"past_bend_{i}": greatest(
            col("size") - size_feature.doublings(lit(knot)), lit(0)
        )
        for i, knot in enumerate(size_feature.bends)
    }
    hasher = FeatureHasher(
        inputCols=["size", *hinge_features, *_CATEGORICAL_COLUMNS],
        categoricalCols=list(_CATEGORICAL_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(features.withColumns(hinge_features))


def _with_adjusted_fare(trips: DataFrame, path: str) -> DataFrame:
    encoded = _encode_features(
        _with_features(trips, _DISTANCE_FEATURE), _DISTANCE_FEATURE
    )
    scored = LinearRegressionModel.load(f"{path}/fare").transform(encoded)
    adjusted_fare = _dampen_outliers(col("fare_amount"), exp("prediction"))
    return scored.select(*trips.columns, adjusted_fare.alias(_FARE_FEATURE.column))


def _dampen_outliers(amount: Column, expected: Column) -> Column:
    """Keep amounts up to several times ``expected``, and smoothly shrink larger ones toward it."""
    log_excess = greatest(F.log(amount / expected), lit(0.0))
    shrinkage = 1 - 1 / (1 + (log_excess / math.log(_OUTLIER_FACTOR)) ** 8)
    return nanvl(amount * exp(-log_excess * shrinkage), expected)
