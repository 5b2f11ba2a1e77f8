"""Estimate each month's tariff from the fares that were charged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, sqrt, var_pop, when

from cabledger.schema import DURATION, MAX_PLAUSIBLE_MILES, MONTH, STANDARD_RATE

# Miles and minutes are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariff(trips: DataFrame) -> DataFrame:
    """Fit each month's base fare and per-mile and per-minute rates on standard-rate trips.

    With two predictors, least squares has a closed form in the covariances, so one aggregation
    fits all months. The coefficients are null where miles and minutes are collinear or either
    is constant.
    """
    miles, fare = "trip_distance", "fare_amount"
    moments = (
        trips.filter(
            (col("ratecodeid") == STANDARD_RATE) & (col(miles) <= MAX_PLAUSIBLE_MILES)
        )
        .groupBy(MONTH)
        .agg(
            count("*").alias("total_trips"),
            avg(miles).alias("miles"),
            avg(DURATION).alias("minutes"),
            avg(fare).alias("fare"),
            var_pop(miles).alias("miles_miles"),
            var_pop(DURATION).alias("minutes_minutes"),
            var_pop(fare).alias("fare_fare"),
            covar_pop(miles, DURATION).alias("miles_minutes"),
            covar_pop(miles, fare).alias("miles_fare"),
            covar_pop(DURATION, fare).alias("minutes_fare"),
            # Merging partial variances leaves rounding error even when all values are equal.
            ((F.min(miles) < F.max(miles)) & (F.min(DURATION) < F.max(DURATION))).alias(
                "varied"
            ),
        )
    )
    variance_product = col("miles_miles") * col("minutes_minutes")
    determinant = variance_product - col("miles_minutes") ** 2
    safe_determinant = when(
        col("varied") & (determinant > variance_product * _COLLINEARITY_TOLERANCE),
        determinant,
    )
    per_mile = (
        expr("miles_fare * minutes_minutes - minutes_fare * miles_minutes")
        / safe_determinant
    )
    per_minute = (
        expr("minutes_fare * miles_miles - miles_fare * miles_minutes")
        / safe_determinant
    )
    residual_variance = expr(
        "fare_fare - per_mile * miles_fare - per_minute * minutes_fare"
    )
    return moments.withColumns({"per_mile": per_mile, "per_minute": per_minute}).select(
        MONTH,
        "total_trips",
        expr("fare - per_mile * miles - per_minute * minutes").alias("base_fare"),
        "per_mile",
        "per_minute",
        when(residual_variance < 0, 0.0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    )
