"""Column expressions for rounding, currency amounts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)


def round_half_away(value: Column, digits: int = 0) -> Column:
    """Scale a double by ``10**digits``, round halves away from zero and scale back.

    Spark's ``round`` uses the decimal string form, so it rounds 1.005 to 1.01 although that
    double lies below the midpoint. This uses binary arithmetic and is several times faster.
    """
    factor = 10.0**digits
    scaled = value * factor if digits else value
    nearest = rint(scaled)
    is_midpoint = F.abs(scaled - nearest) == 0.5
    rounded = when(is_midpoint, scaled + signum(scaled) * 0.5).otherwise(nearest)
    return rounded / factor if digits else rounded


def to_cents(dollars_col: str) -> Column:
    """Convert a dollar column to integer cents so that sums are exact in any order."""
    return round_half_away(col(dollars_col) * 100).try_cast("bigint")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null where ``total`` is 0."""
    return try_divide((col(part) if isinstance(part, str) else part) * 100.0, total)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, which is exact even for counts beyond double precision."""
    return call_function("div", dividend, divisor)


def canonical_double(value: Column) -> Column:
    """Normalize -0.0 to 0.0 and all NaNs to one bit pattern, for keys compared as bytes."""
    return nanvl(value + 0.0, lit(float("nan")))
