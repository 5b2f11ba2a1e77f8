"""Recover paid trips from quarantine by imputing invalid passenger counts, distances or times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cabledger.functions import clock
from cabledger.operators.cleaning import with_derived_columns
from cabledger.operators.cumulative import exact_quantiles
from cabledger.operators.rules import STANDARD_RULES, Rules, passes_all
from cabledger.schema import CLEAN_COLUMNS, DROPOFF, DURATION, PICKUP, ROUTE
from cabledger.sources.scratch import materialize

# Measures that can be imputed from clean trips on the same route, mapped to their source columns.
_IMPUTED_MEASURES = {
    "passengers": "passenger_count",
    "miles": "trip_distance",
    "minutes": DURATION,
}


def salvage(
    quarantined: DataFrame, trips: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Impute invalid values in quarantined rows and return the rows that then pass all rules.

    Imputation uses the median of the clean ``trips`` on the same route. Amounts and pickup times
    are never imputed. The result has the clean table's columns, plus ``failed_rules`` to show
    which values were imputed and ``route_trips``, the sample size for the medians.
    """
    imputed_dropoff = col(PICKUP) + clock.interval(clock.MINUTE) * col("minutes")
    imputations = {
        "passenger_count": when(
            _failed_any_rule("zero_passenger_count"), expr("BIGINT(passengers)")
        ),
        "trip_distance": when(_failed_any_rule("zero_distance"), col("miles")),
        DROPOFF: when(
            _failed_any_rule("dropoff_before_pickup", "outlier_long_trips"),
            imputed_dropoff,
        ),
    }
    medians = materialize(_compute_route_medians(trips))
    imputed_trips = quarantined.join(medians, list(ROUTE)).withColumns(
        {
            name: imputation.otherwise(col(name))
            for name, imputation in imputations.items()
        }
    )
    valid_trips = with_derived_columns(imputed_trips).filter(passes_all(rules))
    return valid_trips.select(*CLEAN_COLUMNS, "failed_rules", "route_trips")


def _failed_any_rule(*rule_names: str) -> Column:
    return expr(
        " OR ".join(f"find_in_set('{name}', failed_rules) > 0" for name in rule_names)
    )


def _compute_route_medians(trips: DataFrame) -> DataFrame:
    measures = [
        col(column).cast("double").alias(name)
        for name, column in _IMPUTED_MEASURES.items()
    ]
    unpivoted = trips.dropna(subset=ROUTE).unpivot(ROUTE, measures, "measure", "value")
    medians = (
        expr(f"max(median) FILTER (WHERE measure = '{name}') {name}")
        for name in _IMPUTED_MEASURES
    )
    return (
        exact_quantiles(unpivoted, [*ROUTE, "measure"], "value", {"median": 50})
        .groupBy(*ROUTE)
        .agg(*medians, F.max("total_trips").alias("route_trips"))
    )
