"""Rejection metrics for the cleaning rules. Each analysis scans the raw rows once."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cabledger.functions.numbers import percent
from cabledger.operators.cleaning import with_derived_columns
from cabledger.operators.rules import (
    EXACT_COST_PER_MILE,
    STANDARD_RULES,
    Rules,
    count_leading_passes,
    get_outcome_name,
    passes_all,
    get_validity_rules,
)
from cabledger.schema import DURATION, MONTH

MINUTE_LIMITS = (60, 120, 180, 240, 360)
COST_LIMITS = (25, 50, 100, 200)


def count_remaining_rows(passes_col: str, rules: Rules) -> Column:
    """Build an aggregate array of the input row count and the rows remaining after each rule.

    ``passes_col`` names a column from :func:`~cabledger.operators.rules.count_leading_passes`.
    """
    return array(*(count_if(col(passes_col) >= step) for step in range(len(rules) + 1)))


def waterfall(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count rows removed and remaining per rule, attributing each row to its first failed rule."""
    return compute_waterfall_by(raw, [], rules).drop("raw_rows")


def compute_waterfall_by(
    raw: DataFrame, keys: Sequence[str], rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute a :func:`waterfall` for each group, including the group's ``raw_rows``."""
    remaining, index = col("left"), col("index")
    removed = remaining[index] - remaining[index + 1]
    return (
        with_derived_columns(raw)
        .withColumn("passes", count_leading_passes(rules))
        .groupBy(*keys)
        .agg(count_remaining_rows("passes", rules).alias("left"))
        .select(
            "*", posexplode(lit([rule.name for rule in rules])).alias("index", "step")
        )
        .select(
            *keys,
            (index + 1).alias("step_no"),
            "step",
            remaining[0].alias("raw_rows"),
            removed.alias("removed"),
            zeroifnull(percent(removed, remaining[0])).alias("removed_pct"),
            remaining[index + 1].alias("remaining"),
        )
    )


def failure_counts(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count rows that pass, fail on a value or fail on a null, for each rule independently.

    ``failed_only_this`` is the number of rows the clean table would gain without that rule.
    """

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("row_count"))))

    steps = [
        struct(
            lit(step_no).alias("step_no"),
            lit(rule.name).alias("step"),
            count_rows_where(passed).alias("kept"),
            count_rows_where(~passed).alias("failed_value"),
            count_rows_where(passed.isNull()).alias("failed_missing"),
            count_rows_where(col("failed") == lit([rule.name])).alias(
                "failed_only_this"
            ),
        )
        for step_no, (rule, passed) in enumerate(
            zip(rules, _get_rule_result_columns(rules)), start=1
        )
    ]
    return (
        _count_rule_results(raw, rules)
        .agg(array(*steps).alias("steps"))
        .select(inline("steps"))
    )


def overlap(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count rows per combination of failed rules. Clean rows are labeled ``'none'``."""
    combinations = (
        _count_rule_results(raw, rules)
        .groupBy("failed")
        .agg(F.sum("row_count").alias("row_count"))
    )
    failed_rule_count = size("failed")
    return combinations.select(
        when(failed_rule_count == 0, "none")
        .otherwise(array_join("failed", ","))
        .alias("failed_rules"),
        failed_rule_count.alias("rules_failed"),
        "row_count",
        percent("row_count", combinations.agg(F.sum("row_count")).scalar()).alias(
            "pct"
        ),
    )


def count_outcomes(
    raw: DataFrame, keys: Sequence[str], rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count rows per group and ``outcome`` (first failed rule, or 'clean'). Supports streaming."""
    return (
        with_derived_columns(raw)
        .groupBy(*keys, count_leading_passes(rules).alias("passes"))
        .agg(count("*").alias("row_count"))
        .select(
            *keys, get_outcome_name(col("passes"), rules).alias("outcome"), "row_count"
        )
    )


def with_outcome_shares(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``pct``, each outcome's percentage of its group, to a :func:`count_outcomes` result."""
    group_total = F.sum("row_count").over(Window.partitionBy(*keys))
    return counts.withColumn("pct", percent("row_count", group_total))


def vendor_quality(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count rows by month, vendor and outcome to show which vendors send invalid records."""
    keys = [MONTH, "vendorid"]
    return with_outcome_shares(count_outcomes(raw, keys, rules), keys)


def threshold_sensitivity(
    raw: DataFrame,
    minute_limits: Sequence[int] = MINUTE_LIMITS,
    cost_limits: Sequence[int] = COST_LIMITS,
    other_rules: Rules = get_validity_rules(),
) -> DataFrame:
    """Compute the clean trip count and average fare for each pair of duration and cost limits.

    Each row is counted once, in the bucket for the tightest limits it satisfies. Each pair of
    limits then sums the few buckets it covers.
    """
    is_valid = passes_all(other_rules)
    buckets = (
        with_derived_columns(raw)
        .groupBy(
            when(is_valid, _get_tightest_limit(col(DURATION), minute_limits)).alias(
                "minutes"
            ),
            _get_tightest_limit(expr(EXACT_COST_PER_MILE), cost_limits).alias("cost"),
        )
        .agg(count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    )

    def sum_within_limits(max_minutes: int, max_cost: int) -> Column:
        predicate = f"minutes <= {max_minutes} AND cost <= {max_cost}"
        return expr(
            f"struct({max_minutes} AS max_minutes, {max_cost} AS max_cost_per_mile, "
            f"sum(trips) FILTER (WHERE {predicate}) AS kept, "
            f"sum(fares) FILTER (WHERE {predicate}) AS kept_fares)"
        )

    pair_totals = array(
        *(sum_within_limits(*pair) for pair in product(minute_limits, cost_limits))
    )
    return (
        buckets.agg(pair_totals.alias("pairs"), F.sum("trips").alias("raw_rows"))
        .select(inline("pairs"), "raw_rows")
        .select(
            "max_minutes",
            "max_cost_per_mile",
            zeroifnull("kept").alias("kept_trips"),
            zeroifnull(percent("kept", "raw_rows")).alias("kept_pct"),
            try_divide("kept_fares", "kept").alias("avg_fare_amount"),
        )
    )


def _get_tightest_limit(value: Column, limits: Sequence[int]) -> Column:
    return coalesce(*(when(value <= limit, limit) for limit in sorted(limits)))


def _get_rule_result_columns(rules: Rules) -> list[Column]:
    return [col(f"verdict_{index}") for index in range(len(rules))]


def _count_rule_results(raw: DataFrame, rules: Rules) -> DataFrame:
    """Count rows per combination of rule results (true, false or null) and list ``failed`` rules."""
    rule_results = (
        expr(rule.keeps).alias(f"verdict_{index}") for index, rule in enumerate(rules)
    )
    failed_rule_names = (
        when(~passed.eqNullSafe(True), rule.name)
        for rule, passed in zip(rules, _get_rule_result_columns(rules))
    )
    return (
        with_derived_columns(raw)
        .groupBy(*rule_results)
        .agg(count("*").alias("row_count"))
        .withColumn("failed", array_compact(array(*failed_rule_names)))
    )
