"""Entry points for trying the streaming jobs on a data folder.

Each function streams all available files in the folder into a new scratch warehouse
and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from cabledger.operators.cleaning import clean
from cabledger.schema import MONTH
from cabledger.sources.dataset import Dataset
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming import summaries, trips
from cabledger.streaming.runner import read_file_stream
from cabledger.streaming.spells import PickupSessions


def stream_ingest_months(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest January, restart with February added, and return monthly totals of the raw table."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for available_files in ([dataset.january], dataset.new_months):
        for source in available_files:
            trips.load_arriving_month(warehouse, source).awaitTermination()
    return (
        warehouse.raw.read()
        .groupBy(MONTH)
        .agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum("passenger_count")).alias("passengers"),
            count_if(col("airport_fee") > 0).alias("airport_fee_rows"),
        )
    )


def stream_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean table from a stream of raw trips and return it."""
    raw, warehouse = _set_up_raw_stream(spark, folder)
    trips.clean_arriving_trips(raw, warehouse).awaitTermination()
    return warehouse.clean.read()


def stream_dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream, keeping the first occurrence of each trip."""
    raw, warehouse = _set_up_raw_stream(spark, folder)
    trips.pass_on_new_trips(raw, warehouse).awaitTermination()
    return trips.first_seen_table(warehouse).read()


def stream_reversal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for trips that were both charged and reversed."""
    raw, warehouse = _set_up_raw_stream(spark, folder)
    trips.alert_on_reversals(raw, warehouse).awaitTermination()
    return trips.reversal_alerts_table(warehouse).read()


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts of rejected rows by data quality rule and month."""
    raw, warehouse = _set_up_raw_stream(spark, folder)
    summaries.track_quality_counts(raw, warehouse).awaitTermination()
    return summaries.quality_counts_table(warehouse).read()


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily summary, updated incrementally as trips arrive."""
    raw, warehouse = _set_up_raw_stream(spark, folder)
    summaries.track_daily_summary(clean(raw), warehouse).awaitTermination()
    return summaries.daily_summary_table(warehouse).read().drop("year")


def stream_pickup_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current top 20 pickup locations by trip count."""
    raw, warehouse = _set_up_raw_stream(spark, folder)
    summaries.track_pickup_ranking(clean(raw), warehouse).awaitTermination()
    return summaries.pickup_ranking_table(warehouse).read()


def stream_borough_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return pickups per borough in one-hour windows that slide every 15 minutes."""
    raw, warehouse = _set_up_raw_stream(spark, folder)
    zones = Dataset(spark, folder).zones()
    summaries.track_borough_demand(clean(raw), zones, warehouse).awaitTermination()
    return summaries.borough_demand_table(warehouse).read().drop("month")


def stream_zone_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return pickup sessions per location, split at gaps longer than 15 minutes."""
    raw, warehouse = _set_up_raw_stream(spark, folder)
    sessions = PickupSessions(warehouse)
    sessions.start(clean(raw)).awaitTermination()
    return sessions.read()


def _set_up_raw_stream(spark: SparkSession, folder: str) -> tuple[DataFrame, Warehouse]:
    return read_file_stream(spark, Dataset(spark, folder).raw_path), Warehouse.scratch(
        spark
    )
