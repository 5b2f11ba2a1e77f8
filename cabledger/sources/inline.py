"""Build small DataFrames from rows defined in code."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def inline_table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Build a single-partition DataFrame; keyword arguments map column names to SQL types.

    The rows are embedded as one JSON literal, so unlike ``createDataFrame`` this needs no
    Python worker.
    """
    records_json = json.dumps(
        [dict(zip(column_types, row, strict=True)) for row in rows]
    )
    fields = ", ".join(
        f"`{name}`: {sql_type}" for name, sql_type in column_types.items()
    )
    parsed = from_json(
        lit(records_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
