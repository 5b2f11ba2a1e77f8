"""Scale parallelism to keep task size bounded in high-cardinality aggregations."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from cabledger.session import defaulting_to

ROWS_PER_TASK = 500_000

# AQE coalesces shuffle partitions by compressed size; they are far larger in a hash table.
_MERGED_BYTES = 16 << 20


def scale_parallelism_for(df: DataFrame) -> AbstractContextManager[None]:
    """Count ``df`` and return a context manager that scales scan and shuffle parallelism to it.

    An aggregation task holds all of its groups in memory, both before and after the shuffle.
    Spark derives the task count from the available cores and the session config, so task size
    would otherwise grow with the table.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    scan_partitions = max(num_tasks, spark.sparkContext.defaultParallelism)
    shuffle_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(scan_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            shuffle_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_MERGED_BYTES),
    }
    return defaulting_to(spark, settings)
