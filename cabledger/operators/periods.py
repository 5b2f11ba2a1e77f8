"""Ordering and date coverage of the monthly source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, get, posexplode

from cabledger.functions import clock
from cabledger.schema import MONTH


def month_sequence(df: DataFrame) -> DataFrame:
    """Return each distinct ``source_month``, with its predecessor in ``df`` as ``previous_month``.

    The collected array is small: one entry per monthly file.
    """
    months = (
        df.select(MONTH).distinct().agg(array_sort(collect_list(MONTH)).alias("labels"))
    )
    return months.select("labels", posexplode("labels").alias("index", MONTH)).select(
        MONTH, get("labels", col("index") - 1).alias("previous_month")
    )


def is_delivered_on_time() -> Column:
    """Return whether ``pickup_date`` falls in the month of the row's source file.

    A date with at least one such trip is a *service day*. Other dates appear only because of
    late-arriving trips or incorrect timestamps, and would bias daily averages downward.
    """
    return clock.month_label("pickup_date") == col(MONTH)
