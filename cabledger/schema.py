"""Column names, table schemas and code lists for trip records."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ORIGIN = "pulocationid"
DESTINATION = "dolocationid"
MONTH = "source_month"
DURATION = "trip_duration_minutes"

ROUTE = (ORIGIN, DESTINATION)

# The columns of a monthly file, in file order. Timestamps are local time without a time zone.
TRIP_SCHEMA = StructType(
    [
        StructField("vendorid", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField(ORIGIN, LongType()),
        StructField(DESTINATION, LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)

RAW_SCHEMA = StructType([*TRIP_SCHEMA, StructField(MONTH, StringType())])

CLEAN_SCHEMA = StructType(
    [
        *RAW_SCHEMA,
        StructField(DURATION, LongType()),
        StructField("cost_per_mile", DoubleType()),
        StructField("pickup_date", DateType()),
        StructField("pickup_hour", IntegerType()),
    ]
)

ZONE_SCHEMA = StructType(
    [
        StructField("locationid", LongType()),
        StructField("borough", StringType()),
        StructField("zone_name", StringType()),
        StructField("service_zone", StringType()),
    ]
)

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.names)
DERIVED_COLUMNS = CLEAN_COLUMNS[len(RAW_COLUMNS) :]

# Trips have no ID. These columns and the fare form the natural key of a ride.
RIDE_COLUMNS = ("vendorid", PICKUP, DROPOFF, ORIGIN, DESTINATION)

# The amounts that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Payment type codes and their report labels.
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
}
OTHER_PAYMENT_LABEL = "Other"
CARD = 1
CASH = 2

# Rate codes (ratecodeid).
STANDARD_RATE = 1
FLAT_AIRPORT_RATE = 2
OUTER_AIRPORT_RATE = 3
NEGOTIATED_RATE = 5

# Distances above this threshold pass the cleaning rules but indicate a meter fault.
MAX_PLAUSIBLE_MILES = 100.0
