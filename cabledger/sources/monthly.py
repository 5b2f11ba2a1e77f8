"""Readers for the monthly trip source files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cabledger.functions import clock
from cabledger.operators.conform import conform
from cabledger.schema import MONTH
from cabledger.sources.filesystem import Files

_MONTH_PATTERN = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


@dataclass(frozen=True)
class MonthlyFile:
    """A month label (``yyyy-MM``) and the path to its source Parquet file or folder.

    Time-zone-aware timestamps are converted to local time in ``time_zone`` on read.
    """

    month: str
    path: str
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        checked_month(self.month)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the file with its source schema, converting timestamps to local time."""
        return self.with_clock_times(self.as_delivered(spark))

    def with_clock_times(self, df: DataFrame) -> DataFrame:
        """Convert time-zone-aware timestamp columns to local time in ``time_zone``."""
        tz_cols = (name for name, data_type in df.dtypes if data_type == "timestamp")
        return df.withColumns(
            {name: clock.to_local_time(name, self.time_zone) for name in tz_cols}
        )

    def as_delivered(self, spark: SparkSession) -> DataFrame:
        """Read the file with its source schema unchanged.

        Each month is scanned separately, because Parquet cannot merge schemas with type drift.
        """
        if not Files(spark, self.path).exists(self.path):
            raise FileNotFoundError(f"no file for {self.month} at {self.path}")
        return spark.read.parquet(self.path)


def checked_month(label: str) -> str:
    """Validate that ``label`` is a month in ``yyyy-MM`` format and return it."""
    if not _MONTH_PATTERN.fullmatch(label):
        raise ValueError(f"a month must be written as yyyy-MM, not {label!r}")
    return label


def files_for_months(pattern: str, first: str, last: str) -> list[MonthlyFile]:
    """Return one file per month from ``first`` to ``last``, inclusive.

    ``{month}`` in ``pattern`` is replaced with each month's label.
    """
    ordinals = range(_month_to_ordinal(first), _month_to_ordinal(last) + 1)
    if not ordinals:
        raise ValueError(f"the last month, {last}, lies before the first, {first}")
    labels = (f"{ordinal // 12:04d}-{ordinal % 12 + 1:02d}" for ordinal in ordinals)
    return [MonthlyFile(label, pattern.replace("{month}", label)) for label in labels]


def as_raw_rows(df: DataFrame, schema: StructType, month: str) -> DataFrame:
    """Conform source rows to ``schema`` and add the month column."""
    return conform(df, schema).withColumn(MONTH, lit(month))


def read_months(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Union monthly files into one raw DataFrame, conformed to the first file's schema."""
    source_dfs = [file.read(spark) for file in files]
    schema = source_dfs[0].schema
    raw_dfs = (
        as_raw_rows(df, schema, file.month) for file, df in zip(files, source_dfs)
    )
    return reduce(DataFrame.union, raw_dfs)


def _month_to_ordinal(month: str) -> int:
    year, month_number = map(int, checked_month(month).split("-"))
    return year * 12 + month_number - 1
