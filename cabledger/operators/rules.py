"""Ordered data quality rules that determine which trips are clean.

A rule is a Spark SQL predicate over the raw and derived columns. A row passes only if the
predicate is true, so a null result counts as a failure.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, when

from cabledger.schema import DROPOFF, DURATION, PICKUP

CLEAN_OUTCOME = "clean"

# The cost threshold is checked before rounding. A zero distance yields a null cost.
EXACT_COST_PER_MILE = "try_divide(total_amount, trip_distance)"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the standard rules. The fare and distance minimums are exclusive."""

    min_fare: float = 0.0
    min_distance: float = 0.0
    min_passengers: int = 1
    max_minutes: int = 180
    max_cost_per_mile: float = 100.0


@dataclass(frozen=True)
class Rule:
    """A named predicate that valid rows satisfy, with the rejection reason for rows that fail."""

    name: str
    keeps: str
    reason: str

    @property
    def fails(self) -> str:
        """The SQL predicate for rows that fail the rule. Never evaluates to null."""
        return f"(({self.keeps}) IS NOT TRUE)"


Rules = Sequence[Rule]


def get_validity_rules(
    thresholds: RuleThresholds = RuleThresholds(),
) -> tuple[Rule, ...]:
    """Return rules that reject records that cannot represent a paid trip."""
    return (
        Rule(
            "negative_or_zero_fare",
            f"fare_amount > DOUBLE('{thresholds.min_fare}')",
            f"no fare above {thresholds.min_fare:g} dollars: a void, a refund or a blank record",
        ),
        Rule(
            "zero_distance",
            f"trip_distance > DOUBLE('{thresholds.min_distance}')",
            f"no distance above {thresholds.min_distance:g} miles: the meter saw no ride",
        ),
        Rule(
            "zero_passenger_count",
            f"passenger_count >= {thresholds.min_passengers}",
            f"passengers missing or fewer than {thresholds.min_passengers}: nobody was entered",
        ),
        Rule(
            "dropoff_before_pickup",
            f"{DROPOFF} > {PICKUP}",
            "the ride does not end after it starts: the times are unusable",
        ),
    )


def get_outlier_rules(
    thresholds: RuleThresholds = RuleThresholds(),
) -> tuple[Rule, ...]:
    """Return rules that reject trips with a possible but implausible duration or cost."""
    return (
        Rule(
            "outlier_long_trips",
            f"{DURATION} <= {thresholds.max_minutes}",
            f"over {thresholds.max_minutes} minutes: the meter was probably left running",
        ),
        Rule(
            "outlier_high_cost_per_mile",
            f"{EXACT_COST_PER_MILE} <= DOUBLE('{thresholds.max_cost_per_mile}')",
            f"total missing or over {thresholds.max_cost_per_mile:g} dollars a mile: "
            "amount and distance do not fit together",
        ),
    )


def get_cleaning_rules(
    thresholds: RuleThresholds = RuleThresholds(),
) -> tuple[Rule, ...]:
    """Return the six standard rules in the order used to attribute rejected rows."""
    return get_validity_rules(thresholds) + get_outlier_rules(thresholds)


STANDARD_RULES = get_cleaning_rules()


def passes_all(rules: Rules) -> Column:
    """Build the filter for clean rows as a plain conjunction, to allow predicate pushdown."""
    return expr(" AND ".join(f"({rule.keeps})" for rule in rules) or "TRUE")


def count_leading_passes(rules: Rules) -> Column:
    """Count the rules a row passes before its first failure; ``len(rules)`` for a clean row."""
    branches = " ".join(
        f"WHEN {rule.fails} THEN {index}" for index, rule in enumerate(rules)
    )
    return expr(f"CASE {branches} ELSE {len(rules)} END") if rules else lit(0)


def get_outcome_name(pass_count: Column, rules: Rules) -> Column:
    """Map a :func:`count_leading_passes` value to the first failed rule's name, or ``'clean'``."""
    return lit([*(rule.name for rule in rules), CLEAN_OUTCOME])[pass_count]


def get_rule_outcome(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or ``'clean'``."""
    return get_outcome_name(count_leading_passes(rules), rules)


def get_failed_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of all rules a row fails; empty for a clean row."""
    return concat_ws(",", *(when(expr(rule.fails), rule.name) for rule in rules))
