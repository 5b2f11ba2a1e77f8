"""Lossless reading and writing of RFC 4180 CSV.

The one exception is the empty field, which represents both null and the empty string.
"""

import csv
import io
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cabledger.sources.filesystem import Files

_DIALECT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # If unset, the parser defaults to NUL and strips that character from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Values may contain newlines, so files are not splittable. This limits each to about 200 MB.
_ROWS_PER_FILE = 1_000_000

# Single-file exports are concatenated on the driver, so larger reports are rejected.
MAX_SINGLE_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class CsvExport:
    """The path of an export and its schema, which CSV does not preserve."""

    path: str
    schema: StructType = field(repr=False)
    spark: SparkSession = field(repr=False)

    def read(self) -> DataFrame:
        """Read the exported rows with their original schema."""
        return read_csv(self.spark, self.path, self.schema)


def write_csv_folder(rows: DataFrame, parent: str, name: str) -> CsvExport:
    """Write any number of rows in parallel to ``<parent>/<name>``, with a header in each file.

    Overwrites an existing export. Raises ``FileExistsError`` if the folder holds anything else.
    """
    folder = f"{parent}/{_validate_name(name)}"
    for entry in Files(rows.sparkSession, folder).names(folder):
        if not (entry.startswith("part-") and entry.endswith(".csv")):
            raise FileExistsError(
                f"{folder} holds {entry}, which is not part of a CSV export"
            )
    _build_writer(rows).option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        folder, "overwrite", header=True
    )
    return CsvExport(folder, rows.schema, rows.sparkSession)


def write_csv_file(rows: DataFrame, parent: str, name: str) -> CsvExport:
    """Write a report to a single file, ``<parent>/<name>.csv``, preserving row order.

    Part files are written in parallel and concatenated only when all are complete, so a
    failed report leaves the existing file intact. Intended for summaries; export trips with
    :func:`write_csv_folder`.
    """
    path = f"{parent}/{_validate_name(name)}.csv"
    fs = Files(rows.sparkSession, parent)
    with fs.work_folder(f"{parent}/.parts") as staging_path:
        _build_writer(rows).mode("append").csv(
            staging_path, header=False, compression="none"
        )
        sorted_parts = sorted(
            fs.names(staging_path), key=lambda part: int(part.split("-")[1])
        )
        _, size_bytes = fs.usage(staging_path)
        if size_bytes <= MAX_SINGLE_FILE_BYTES:
            fs.write_text(
                path,
                _format_header(rows.columns),
                (f"{staging_path}/{part}" for part in sorted_parts),
            )
            return CsvExport(path, rows.schema, rows.sparkSession)
    raise ValueError(
        f"{name} has {size_bytes} bytes, too many for one file; export it as a folder"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported file or folder. A header mismatch or malformed record fails the job."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        path, header=True, enforceSchema=False, multiLine=True, mode="FAILFAST"
    )


def _build_writer(rows: DataFrame) -> DataFrameWriter:
    # An unquoted null in a single-column row is an empty line, which writers and readers skip.
    empty_value = '""' if len(rows.columns) == 1 else ""
    writer = rows.write.options(**_DIALECT, **_TIME_FORMATS)
    return writer.options(nullValue=empty_value, emptyValue=empty_value)


def _format_header(columns: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


def _validate_name(name: str) -> str:
    if not name or name.startswith((".", "_")) or "/" in name:
        raise ValueError(f"{name!r} cannot name an export")
    return name
