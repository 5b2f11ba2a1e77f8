"""Exact running totals and quantiles over groups of any size.

A window sorts each group in a single task, which scales poorly under skew, such as when one
route or month holds a third of the rows. Instead, rows are range-partitioned into blocks of
roughly equal size, regardless of group boundaries. Each block is summed independently, and
only one subtotal per block and group is carried forward as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from cabledger.sources.scratch import materialize


def assign_sorted_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add a ``block`` partition ID that increases with ``order_col`` within each group.

    The result is materialized because range boundaries come from a sample, and all downstream
    consumers must see the same ones.
    """
    partitioned_df = df.repartitionByRange(*keys, order_col)
    return materialize(partitioned_df.withColumn("block", spark_partition_id()))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<name>`` and the group total ``all_<name>`` for each of ``sum_cols``.

    The running total covers the group's rows up to the current one by ``order_col``, including
    ties. Tied rows go to the same task, so pre-aggregate equal values to avoid skew.
    """
    blocks = assign_sorted_blocks(df, keys, order_col)
    block_keys = [*keys, "block"]
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order_col)

    # The group-level windows process only one row per block, regardless of group size.
    block_offsets = (
        blocks.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *(col(name).alias(f"at_{name}") for name in block_keys),
            *(
                F.sum(name).over(offset_window).alias(f"carried_{name}")
                for name in sum_cols
            ),
            *(F.sum(name).over(group_window).alias(f"all_{name}") for name in sum_cols),
        )
    )
    return (
        blocks.withColumns(
            {f"local_{name}": F.sum(name).over(block_window) for name in sum_cols}
        )
        .join(
            block_offsets,
            expr(" AND ".join(f"`{name}` <=> `at_{name}`" for name in block_keys)),
        )
        .selectExpr(
            *df.columns,
            *(
                f"local_{name} + zeroifnull(carried_{name}) AS running_{name}"
                for name in sum_cols
            ),
            *(f"all_{name}" for name in sum_cols),
        )
    )


def quantile_of_counts(value_col: str, percent: int) -> Column:
    """Build an aggregate for the smallest value that at least ``percent`` of trips do not exceed.

    Expects one row per value, with its ``running_trips`` and the group's ``all_trips``.
    """
    return expr(
        f"min(`{value_col}`) FILTER (WHERE running_trips * 100 >= all_trips * {percent})"
    )


def exact_quantiles(
    trips: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the named percentiles and the non-null count, ``total_trips``, for each group."""
    value_counts = (
        trips.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("trips"))
    )
    quantiles = (
        quantile_of_counts(value_col, percent).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        with_running_totals(value_counts, keys, value_col, ["trips"])
        .groupBy(*keys)
        .agg(F.sum("trips").alias("total_trips"), *quantiles)
    )
