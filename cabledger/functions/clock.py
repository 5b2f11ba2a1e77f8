"""Arithmetic on local clock times (``timestamp_ntz``).

Spark's ``date_trunc`` and ``timestampdiff`` pass such times through the session's time
zone, which shifts those that fall into a daylight saving gap, and they build calendar
objects for every row. The functions here count seconds instead, so they give the same
result in every session and cost next to nothing in a scan. They take column names.
Zoned timestamps must pass :func:`in_zone` first, as they do when a file is loaded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, date_format, expr, lit

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _time_bucket_sql(time_col: str, bucket_seconds: int) -> str:
    ntz_sql = f"CAST(`{time_col}` AS TIMESTAMP_NTZ)"
    # unix_timestamp truncates toward zero, so measure pre-epoch times from year 1 to round down.
    pre_epoch_sql = f"BIGINT({ntz_sql} - {_YEAR_ONE}) - BIGINT({_EPOCH} - {_YEAR_ONE})"
    return f"floor(IF({ntz_sql} >= {_EPOCH}, unix_timestamp({ntz_sql}), {pre_epoch_sql}) / {bucket_seconds})"


def _seconds_sql(interval_sql: str) -> str:
    return f"(({interval_sql}) DIV INTERVAL '0.000001' SECOND) / 1e6"


def to_local_time(time_col: str, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, regardless of the session time zone."""
    utc_time = expr(
        f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros(`{time_col}`)"
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket; bucket 0 starts at 1970-01-01."""
    return expr(_time_bucket_sql(time_col, bucket_seconds))


def time_bucket_start(bucket_col: str, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return expr(f"{_EPOCH} + INTERVAL '{bucket_seconds}' SECOND * `{bucket_col}`")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the signed number of minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    return expr(
        f"{_time_bucket_sql(end_col, MINUTE)} - {_time_bucket_sql(start_col, MINUTE)}"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed elapsed time in fractional seconds."""
    return expr(_seconds_sql(f"`{end_col}` - `{start_col}`"))


def epoch_seconds(time_col: str) -> Column:
    """Seconds since 1970-01-01 00:00:00 on the same clock, with their fraction."""
    return expr(_seconds_sql(f"`{time_col}` - {_EPOCH}"))


def interval(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic and duration comparisons."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def date_of(time_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return expr(f"date_from_unix_date(INT({_time_bucket_sql(time_col, DAY)}))")


def hour_of(time_col: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return expr(f"INT(pmod({_time_bucket_sql(time_col, HOUR)}, 24))")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``, the label format of monthly files."""
    return date_format(date_col, "yyyy-MM")
