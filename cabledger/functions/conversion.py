"""Strict casts from source columns to a table's column types."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Valid formats for values in a string column. Spark's casts accept far more, such as
# "NaN", "1e5" or a bare year, and would turn malformed fields into plausible values.
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?[0-9]{1,18}(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_TIME_TYPES = (TimestampNTZType, TimestampType)
_TEXT_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, NUMBER_PATTERN),
    (DateType, DATE_PATTERN),
    (_TIME_TYPES, TIME_PATTERN),
)


def is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether every source value can be cast to the target type without validation."""
    return (
        source_type == target_type
        or isinstance(source_type, NullType)
        or isinstance(target_type, StringType)
        or (isinstance(source_type, IntegralType) and isinstance(target_type, LongType))
        or (
            isinstance(source_type, NumericType) and isinstance(target_type, DoubleType)
        )
        or (
            isinstance(source_type, (DateType, *_TIME_TYPES))
            and isinstance(target_type, _TIME_TYPES)
        )
    )


def is_present_sql(col_name: str, source_type: DataType) -> str:
    """Return a SQL predicate that checks a source field is neither null nor a blank string."""
    if isinstance(source_type, StringType):
        return f"(trim(`{col_name}`) != '') IS TRUE"
    return f"`{col_name}` IS NOT NULL"


def convert(col_name: str, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to the target type, returning null for missing or invalid values.

    Fractional values cast to an integer type round half to even. Incompatible types, such as
    a timestamp in a numeric column, always yield null because they suggest misaligned columns.
    """
    return expr(
        f"try_cast({_cast_input_sql(f'`{col_name}`', source_type, target_type)} AS {target_type.simpleString()})"
    )


def _cast_input_sql(
    value_sql: str, source_type: DataType, target_type: DataType
) -> str:
    """Return SQL that validates or rounds a cast's input, since a plain cast is too permissive."""
    if is_safe_cast(source_type, target_type):
        return value_sql
    if isinstance(source_type, StringType):
        for types, pattern in _TEXT_PATTERNS:
            if isinstance(target_type, types):
                return rf"IF({value_sql} RLIKE r'\A *{pattern} *\z', {value_sql}, NULL)"
        return value_sql
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return (
            f"bround({value_sql})"
            if isinstance(source_type, DecimalType)
            else f"rint({value_sql})"
        )
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return value_sql
    return "NULL"
