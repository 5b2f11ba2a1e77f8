"""Add derived columns and split raw rows into clean and rejected trips.

All transformations are row-level, need no shuffle, and support both batch and streaming input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabledger.functions import clock
from cabledger.functions.numbers import round_half_away
from cabledger.operators.rules import (
    EXACT_COST_PER_MILE,
    STANDARD_RULES,
    Rules,
    get_failed_rule_names,
    count_leading_passes,
    get_rule_outcome,
    passes_all,
)
from cabledger.schema import CLEAN_COLUMNS, DROPOFF, DURATION, PICKUP, RAW_COLUMNS


def with_derived_columns(raw: DataFrame) -> DataFrame:
    """Add duration, cost per mile, pickup date and pickup hour. Null inputs yield nulls."""
    return raw.withColumns(
        {
            DURATION: clock.minutes_between(PICKUP, DROPOFF),
            "cost_per_mile": round_half_away(expr(EXACT_COST_PER_MILE), 4),
            "pickup_date": clock.date_of(PICKUP),
            "pickup_hour": clock.hour_of(PICKUP),
        }
    )


def clean(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the rows that pass every rule, with the columns of the clean table."""
    return with_derived_columns(raw).filter(passes_all(rules)).select(*CLEAN_COLUMNS)


def get_rejected_rows(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the rows :func:`clean` rejects, with their first failed rule and all failed rules."""
    return (
        with_derived_columns(raw)
        .filter(count_leading_passes(rules) < len(rules))
        .select(
            *RAW_COLUMNS,
            get_rule_outcome(rules).alias("first_failed_rule"),
            get_failed_rule_names(rules).alias("failed_rules"),
        )
    )


def with_outcome(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add an ``outcome`` to every raw row: the first rule it fails, or ``'clean'``."""
    return with_derived_columns(raw).select(
        *RAW_COLUMNS, get_rule_outcome(rules).alias("outcome")
    )
