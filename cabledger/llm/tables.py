"""DataFrame utilities shared by several operators."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cabledger.sources.scratch import materialize, materialize_with_metrics

# With a few numeric columns, this many rows take about 100 MB as a broadcast hash table.
BROADCAST_ROWS = 1_000_000


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in (0, 1) that is deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a table of a few numeric columns and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts joined to it. Larger tables use a shuffle join.
    """
    lookup_df, metrics = materialize_with_metrics(df)
    return broadcast(lookup_df) if metrics["rows"] <= BROADCAST_ROWS else lookup_df


def repartition_and_group(df: DataFrame, num_groups: int, *key: str) -> GroupedData:
    """Repartition and group small, compute-heavy data that Spark would coalesce into one task.

    Extra partitions reduce the chance that two groups hash to the same partition.
    """
    return df.repartition(4 * num_groups, *key).groupBy(*key)


class CumulativeOffsets(NamedTuple):
    """The ``rows`` with their ``position``, and ``totals`` with total ``weight`` per ``key``."""

    rows: DataFrame
    totals: DataFrame


def compute_cumulative_offsets(
    df: DataFrame, key: str, order: Column, weight: Column, ties: Sequence[str] = ()
) -> CumulativeOffsets:
    """Compute the exclusive prefix sum of ``weight`` within each key.

    ``order`` is a :func:`hash_uniform` value. To handle skew, each key is split into range buckets
    on that value, which are summed separately and then offset. The result does not depend on the
    number of buckets. ``df`` is evaluated once eagerly, and again when the result is used.
    """
    num_buckets = max(
        256, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed = df.select(
        struct("*").alias("row"),
        col(key).alias("key"),
        floor(order * num_buckets).alias("slice"),
        struct(order, *ties).alias("order"),
        weight.alias("weight"),
    )

    def sum_preceding(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("weight").over(running_window) - col("weight")

    offsets = materialize(
        bucketed.groupBy("key", "slice")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("offset", sum_preceding(Window.partitionBy("key").orderBy("slice")))
    )
    position = col("offset") + sum_preceding(
        Window.partitionBy("key", "slice").orderBy("order")
    )
    joined = bucketed.join(offsets.drop("weight"), ["key", "slice"])
    totals = offsets.groupBy("key").agg(F.sum("weight").alias("weight"))
    return CumulativeOffsets(joined.select("row.*", position.alias("position")), totals)
