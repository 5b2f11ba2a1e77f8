"""Warehouse layout: tables, reports and streaming checkpoints under one root folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cabledger.schema import MONTH
from cabledger.sources.filesystem import Files
from cabledger.sources.scratch import scratch_path
from cabledger.sources.table import META_SUFFIX, Table


@dataclass(frozen=True)
class TableNames:
    """Names of the raw and clean tables, as ``namespace.table``."""

    raw: str = "raw.trips"
    clean: str = "analytics.clean_trips"


class Warehouse:
    """Storage for one deployment. Table ``namespace.name`` is stored at ``<root>/namespace/name``.

    All state is kept in files, so a new session can resume where an earlier one stopped.
    With ``in_catalog``, the raw and clean tables are also registered in the session catalog
    for SQL access.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: TableNames = TableNames(),
        in_catalog: bool = False,
    ):
        self.spark = spark
        self.files = Files(spark, root)
        self.root = self.files.qualified(root)
        self.names = names
        self.in_catalog = in_catalog

        self.raw = self.table(names.raw, MONTH)
        self.clean = self.table(names.clean, MONTH)
        self.unreadable_rows = self.table("quarantine.unreadable_rows", MONTH)
        self.rejected_trips = self.table("quarantine.rejected_trips", MONTH)
        self.audit_trail = self.table("audit.trail")
        self.run_history = self.table("audit.runs")
        self.report_folder = f"{self.root}/reports"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared folder that is deleted on application exit."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the table ``namespace.name``, which may not exist yet."""
        namespace, table = _split_table_name(name)
        return Table(self.spark, f"{self.root}/{namespace}/{table}", partition_by)

    def table_names(self) -> list[str]:
        """List all existing tables as ``namespace.name``."""
        return [
            f"{namespace}.{name.removesuffix(META_SUFFIX)}"
            for namespace in self.files.names(self.root)
            for name in self.files.names(f"{self.root}/{namespace}")
            if name.endswith(META_SUFFIX)
        ]

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def create_namespaces(self) -> None:
        """Create the namespaces for the raw and clean tables if they do not exist."""
        for name in (self.names.raw, self.names.clean):
            namespace, _ = _split_table_name(name)
            folder = f"{self.root}/{namespace}"
            self.files.make_folder(folder)
            if self.in_catalog:
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_to_sql_literal(folder)}"
                )

    def update_catalog(self) -> None:
        """Register the existing raw and clean tables in the catalog and sync their partitions."""
        if not self.in_catalog:
            return
        self.create_namespaces()
        for name, table in ((self.names.raw, self.raw), (self.names.clean, self.clean)):
            if table.exists():
                self._register(name, table)

    def _register(self, name: str, table: Table) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema().toDDL()}) USING parquet "
            f"PARTITIONED BY ({table.partition_by}) LOCATION {_to_sql_literal(table.path)}"
        )
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        location = details.filter("col_name = 'Location'").first()
        if location is None or self.files.qualified(location.data_type) != table.path:
            raise ValueError(
                f"the catalog already has a table {name} that is not {table.path}"
            )
        self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def _split_table_name(name: str) -> tuple[str, str]:
    namespace, _, table = name.partition(".")
    if not (namespace.isidentifier() and table.isidentifier()):
        raise ValueError(f"a table name must look like namespace.table, not {name!r}")
    return namespace, table


def _to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
