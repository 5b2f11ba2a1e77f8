"""Parquet-backed tables with append, overwrite and partition overwrite operations."""

import json
from collections.abc import Collection, Iterable
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cabledger.session import UNSORTED_WRITES, defaulting_to
from cabledger.sources.filesystem import Files

META_SUFFIX = ".meta"

# Spark writes an empty-string partition value under this name, and would read it back as null.
_EMPTY_TEXT = "__HIVE_DEFAULT_PARTITION__"

# Spark replaces a partition only after it is fully written, but clears an unpartitioned folder
# before writing. Unpartitioned tables therefore keep all their files in this placeholder partition.
_SOLE_COLUMN, _SOLE_VALUE = "table_part", "all"

# Each open file buffers one row group, so this bounds the memory of a task with concurrent writers.
_ROW_GROUP_BYTES = 32 << 20

# A task that hits the concurrent writer limit sorts its remaining rows in memory, so cap its input
# at one row group. Spark adds a 4 MiB open cost per file, giving at most eight files per task, so
# a task that reads a table partitioned by month never hits the limit.
_WRITE_SETTINGS = {
    **UNSORTED_WRITES,
    "spark.sql.files.maxPartitionBytes": str(_ROW_GROUP_BYTES),
}


def write_partitioned(
    df: DataFrame, folder: str, mode: str, *columns: str, **options: str
) -> None:
    """Write Parquet partitioned by ``columns`` without sorting the rows first."""
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(**options)
    with defaulting_to(df.sparkSession, _WRITE_SETTINGS):
        writer.parquet(folder, mode, list(columns))


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has created."""


class Table:
    """A Parquet table at ``path``, optionally partitioned by ``partition_by``.

    Any Parquet reader can open the folder. The schema is stored in the sidecar ``<path>.meta``,
    so an empty table still has one. The schema file also marks the table as managed by this
    package: a folder that contains unmanaged files is never written to.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.meta_path = f"{self.path}{META_SUFFIX}"
        self._schema_path = f"{self.meta_path}/schema.json"

    @cached_property
    def files(self) -> Files:
        return Files(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.files.exists(self._schema_path)

    def schema(self) -> StructType:
        """Return the stored schema, or raise :class:`MissingTableError` if the table is missing."""
        if not self.exists():
            raise MissingTableError(f"no table at {self.path}")
        return StructType.fromJson(json.loads(self.files.read_text(self._schema_path)))

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table; an existing table keeps its schema and data."""
        if self.exists():
            return
        if self.files.names(self.path):
            raise FileExistsError(
                f"{self.path} holds files that are no table of this package"
            )
        self.files.make_folder(self.path)
        self._record_schema(schema)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._read_folders(self.path)

    def read_partitions(self, *values: str) -> DataFrame:
        """Read the given partitions without listing the files of any other partition."""
        folders = self.partition_folders()
        selected_folders = [folders[value] for value in folders if value in values]
        return self._read_folders(*selected_folders).filter(
            col(self.partition_by).isin(*values)
        )

    def partitions(self) -> list[str]:
        """List the partition values that have files, without reading any data."""
        folders = self.partition_folders()
        return [value for value in folders if self.files.first_name(folders[value])]

    def partition_folders(self) -> dict[str, str]:
        """Map each partition value to its folder, including partitions emptied by an overwrite."""
        prefix = f"{self.partition_by}="
        folders = {}
        for name in self.files.names(self.path):
            if name.startswith(prefix):
                value = name.removeprefix(prefix)
                folders["" if value == _EMPTY_TEXT else unquote(value)] = (
                    f"{self.path}/{name}"
                )
        return folders

    def versions(self) -> dict[str, str]:
        """Return a fingerprint for each partition that changes whenever its files do.

        Files are immutable and uniquely named, so an append changes the file count and a rewrite
        changes every name. This takes two requests per partition, regardless of its file count.
        """
        return {
            value: f"{self.files.usage(folder)} {self.files.first_name(folder)}"
            for value, folder in self.partition_folders().items()
        }

    def has_rows(self, value: str) -> bool:
        """Return whether a partition has any rows, or ``False`` if the table is missing."""
        return (
            value in self.partition_folders()
            and not self.read_partitions(value).isEmpty()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: use ``changes.append_once`` if the write may be retried."""
        self.write_files(df, self.path, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``.

        Existing rows are kept until all new rows are written, so readers do not see an empty
        table during the write, and a failed write leaves the table unchanged.
        """
        self.create_if_absent(df.schema)
        names = self.files.names(self.path)
        if unpartitioned := [name for name in names if "=" not in name]:
            raise FileExistsError(
                f"{self.path} holds {unpartitioned[0]} outside of any partition"
            )
        self._replace_folders([f"{self.path}/{name}" for name in names], df)
        if self.schema() != df.schema.toNullable():
            self._record_schema(df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark writes them to a staging folder and moves each into place once every task has
        succeeded, so readers never see a partially written partition.
        """
        self.write_files(df, self.path, "overwrite", partitionOverwriteMode="dynamic")

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty.

        Columns that are not in the table schema are dropped.
        """
        partition_df = df.withColumn(self.partition_by, lit(value))
        self.create_if_absent(partition_df.schema)
        self.replace_listed_partitions([value], partition_df.to(self.schema()))

    def replace_listed_partitions(self, values: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, truncating those that receive no rows."""
        folders = self.partition_folders()
        self._replace_folders(
            [folders[value] for value in folders if value in values], df
        )

    def write_files(
        self, df: DataFrame, folder: str, mode: str, **options: str
    ) -> None:
        """Write ``df`` to a folder with this table's partitioning, creating the table if needed."""
        self.create_if_absent(df.schema)
        if not self.partition_by:
            df = df.withColumn(_SOLE_COLUMN, lit(_SOLE_VALUE))
        write_partitioned(
            df, folder, mode, self.partition_by or _SOLE_COLUMN, **options
        )

    def _read_folders(self, *folders: str) -> DataFrame:
        schema = self.schema()
        if not folders:
            return self.spark.range(0).to(schema)
        reader = self.spark.read.schema(schema)
        if not self.partition_by:
            return reader.parquet(*folders, recursiveFileLookup=True)
        df = reader.option("basePath", self.path).parquet(*folders)
        if self.files.exists(f"{self.path}/{self.partition_by}={_EMPTY_TEXT}"):
            df = df.fillna("", [self.partition_by])
        return df if df.columns == schema.names else df.select(*schema.names)

    def _replace_folders(self, folders: Iterable[str], df: DataFrame) -> None:
        """Like :meth:`replace_partitions`, but also truncate any of ``folders`` that get no rows.

        Every write uses new file names, so a remaining old file marks a folder as not overwritten.
        """
        previous_files = {folder: self.files.first_name(folder) for folder in folders}
        self.replace_partitions(df)
        for folder, name in previous_files.items():
            if name and self.files.exists(f"{folder}/{name}"):
                empty_df = self._read_folders()
                self.write_files(
                    empty_df, folder, "overwrite", partitionOverwriteMode="static"
                )

    def _record_schema(self, schema: StructType) -> None:
        self.files.write_text(self._schema_path, schema.toNullable().json())


class ReadOnlyTable(Table):
    """An externally managed Parquet table that jobs can read but not write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self._schema = schema

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def schema(self) -> StructType:
        return self._schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)

    def create_if_absent(self, schema: StructType) -> None:
        """Raise ``PermissionError``. Every write calls this first, so all writes are rejected."""
        raise PermissionError(f"the table at {self.path} is read-only")
