"""Access to the folder of Parquet tables used by the predefined queries.

It contains the current raw table (``trips_raw``), the zone lookup table (``zone_lookup``) and
the monthly files pending ingestion (``trip_file_*``).
"""

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators.cleaning import clean
from cabledger.schema import RAW_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA
from cabledger.sources.monthly import MonthlyFile, as_raw_rows
from cabledger.sources.table import ReadOnlyTable
from cabledger.sources.warehouse import Warehouse


class Dataset:
    """The tables in ``folder``. Each is a file or a folder of files called ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw_path = f"{folder}/trips_raw.parquet"
        self.raw_table = ReadOnlyTable(spark, self.raw_path, RAW_SCHEMA)
        self.zones_path = f"{folder}/zone_lookup.parquet"
        self.reissued_december = MonthlyFile(
            "2022-12", f"{folder}/trip_file_dec.parquet"
        )
        self.january = MonthlyFile("2023-01", f"{folder}/trip_file_jan.parquet")
        self.february = MonthlyFile("2023-02", f"{folder}/trip_file_feb.parquet")
        self.march_as_text = MonthlyFile("2023-03", f"{folder}/trip_file_mar.parquet")
        self.new_months = (self.january, self.february)

    def raw(self) -> DataFrame:
        """Read the full raw table."""
        return self.spark.read.schema(RAW_SCHEMA).parquet(self.raw_path)

    def clean_trips(self) -> DataFrame:
        """Return the raw rows that pass the standard cleaning rules, with derived columns."""
        return clean(self.raw())

    def zones(self) -> DataFrame:
        """Read the zone lookup table."""
        return self.spark.read.schema(ZONE_SCHEMA).parquet(self.zones_path)

    def raw_rows_of(self, file: MonthlyFile) -> DataFrame:
        """Read a monthly file and conform it to the raw table schema."""
        return as_raw_rows(file.read(self.spark), TRIP_SCHEMA, file.month)

    def clean_trips_of(self, file: MonthlyFile) -> DataFrame:
        """Read and clean a monthly file, returning trips in the clean table schema."""
        return clean(self.raw_rows_of(file))

    def attached_warehouse(self) -> Warehouse:
        """Create a scratch warehouse that references this dataset's raw table as read-only."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.raw = self.raw_table
        return warehouse

    def loaded_warehouse(self) -> Warehouse:
        """Create a scratch warehouse seeded with a copy of this dataset's raw table."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.raw.replace(self.raw())
        return warehouse

    def loaded_and_cleaned_warehouse(self) -> Warehouse:
        """Create a :meth:`loaded_warehouse` and populate its clean table."""
        warehouse = self.loaded_warehouse()
        warehouse.clean.replace(self.clean_trips())
        return warehouse
