"""Synthetic trip data for tests. None of the records represents a real ride."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cabledger.operators.cleaning import clean
from cabledger.schema import (
    DESTINATION,
    DROPOFF,
    MONTH,
    ORIGIN,
    PICKUP,
    RAW_SCHEMA,
    TRIP_SCHEMA,
)
from cabledger.sources.monthly import MonthlyFile

RAW_ARROW_SCHEMA = to_arrow_schema(RAW_SCHEMA)
TYPED_ARROW_SCHEMA = to_arrow_schema(TRIP_SCHEMA)
TEXT_ARROW_SCHEMA = pa.schema(
    [(name, pa.string()) for name in TYPED_ARROW_SCHEMA.names]
)

_DRIFTED_TYPES = {
    "passenger_count": "float64",
    "ratecodeid": "float64",
    "payment_type": "int32",
}
DRIFTED_ARROW_SCHEMA = pa.schema(
    [
        (field.name, _DRIFTED_TYPES.get(field.name, field.type))
        for field in TYPED_ARROW_SCHEMA
    ]
)


def parse_time(value):
    """Parse an ISO timestamp, defaulting the date to 2023-01-10. Non-strings are returned as is."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(value if "-" in value else f"2023-01-10 {value}")


def make_trip(
    pickup="08:00",
    dropoff=timedelta(minutes=30),
    origin=100,
    destination=200,
    **overrides,
):
    """Build a raw trip record whose default values pass every cleaning rule."""
    start = parse_time(pickup)
    end = (
        (start and start + dropoff)
        if isinstance(dropoff, timedelta)
        else parse_time(dropoff)
    )
    row = {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: end,
        "passenger_count": 2,
        "trip_distance": 5.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        ORIGIN: origin,
        DESTINATION: destination,
        "payment_type": 1,
        "fare_amount": 15.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 3.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 19.3,
        "congestion_surcharge": 0.0,
        "airport_fee": None,
        MONTH: "2023-01",
    }
    assert overrides.keys() <= row.keys()
    return row | overrides


def make_trips_failing_each_rule():
    """Return one valid trip, followed by one trip per rule with that rule as its first failure."""
    return [
        make_trip(),
        make_trip("09:00", fare_amount=0.0),
        make_trip("10:00", trip_distance=0.0),
        make_trip("11:00", passenger_count=0),
        make_trip("12:30", "12:00"),
        make_trip("13:00", "17:00"),
        make_trip("14:00", trip_distance=0.1, total_amount=153.3),
    ]


def as_text(row):
    return {name: None if value is None else str(value) for name, value in row.items()}


def raw_rows(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, RAW_ARROW_SCHEMA), RAW_SCHEMA
    )


def clean_rows(spark, rows):
    return clean(raw_rows(spark, rows))


def write_rows(path, rows, schema=RAW_ARROW_SCHEMA):
    table = pa.Table.from_pylist(rows, schema)
    if schema is DRIFTED_ARROW_SCHEMA:
        table = table.rename_columns([*schema.names[:-1], "airport_surcharge"])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def add_data_file(folder, rows, schema=RAW_ARROW_SCHEMA):
    """Write rows to a uniquely named Parquet file in ``folder`` and return its path."""
    return write_rows(Path(folder) / f"{uuid.uuid4().hex}.parquet", rows, schema)


def make_monthly_file(folder, month, rows, schema=TYPED_ARROW_SCHEMA):
    return MonthlyFile(month, add_data_file(folder, rows, schema))


def values(df, *columns):
    """Collect columns as a sorted list of tuples, nulls first. A single column returns scalars."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 and columns != ("*",) else rows
