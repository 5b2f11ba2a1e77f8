"""Streaming queries for trip ingestion, cleaning, deduplication and reversal detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from cabledger.functions.numbers import canonical_double
from cabledger.operators.cleaning import clean, get_rejected_rows
from cabledger.operators.rules import STANDARD_RULES, Rules
from cabledger.plans.ingest import create_raw_table, get_expected_file_schema
from cabledger.plans.receipts import CleaningMarkers
from cabledger.quality.faults import REVERSAL_KEY, get_charges_and_reversals
from cabledger.schema import MONTH, TRIP_COLUMNS
from cabledger.sources.changes import append_once, is_applied
from cabledger.sources.monthly import MonthlyFile, as_raw_rows
from cabledger.sources.table import Table
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.runner import (
    LARGE_STATE_SETTINGS,
    BatchId,
    make_append_sink,
    read_file_stream,
    start,
)


def first_seen_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`pass_on_new_trips`."""
    return warehouse.table("live.first_seen_trips")


def reversal_alerts_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`alert_on_reversals`."""
    return warehouse.table("live.reversal_alerts")


def load_arriving_month(
    warehouse: Warehouse,
    source: MonthlyFile,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append a month's incoming files to the raw table exactly once.

    Each month runs as a separate stream because schemas vary by month. A month already loaded
    by a batch job raises ``ValueError``, since the stream would ingest it again.
    """
    spark = warehouse.spark
    query_name = f"load-{source.month}"
    has_checkpoint = warehouse.files.exists(warehouse.checkpoint_folder(query_name))
    if not has_checkpoint and warehouse.raw.has_rows(source.month):
        raise ValueError(f"month {source.month} is already loaded")
    file_schema = source.as_delivered(spark).schema
    stream_df = read_file_stream(spark, source.path, file_schema, files_per_batch)
    source_df = source.with_clock_times(stream_df)
    create_raw_table(warehouse, source_df.schema)
    raw_df = as_raw_rows(
        source_df, get_expected_file_schema(warehouse.raw), source.month
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        append_once(warehouse.raw, batch_df, batch_id.name)
        warehouse.update_catalog()

    return start(raw_df, warehouse, query_name, write_batch, every=every)


def clean_arriving_trips(
    raw: DataFrame,
    warehouse: Warehouse,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid trips to the clean table and rejected rows to the quarantine table.

    Each table tracks its own committed batches, so a failure between the two writes is safe.
    Rows from a month already cleaned by a batch job fail the stream, as they may be duplicates.
    """
    markers = CleaningMarkers(warehouse)
    warehouse.clean.create_if_absent(clean(raw, rules).schema)
    warehouse.rejected_trips.create_if_absent(get_rejected_rows(raw, rules).schema)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not is_applied(warehouse.clean, batch_id.name):
            if batch_id.number == 0:
                markers.adopt(warehouse.clean.partitions())
            _check_months_not_cleaned(batch_df, markers)
        append_once(warehouse.clean, clean(batch_df, rules), batch_id.name)
        append_once(
            warehouse.rejected_trips, get_rejected_rows(batch_df, rules), batch_id.name
        )
        warehouse.update_catalog()

    return start(raw, warehouse, "clean-trips", write_batch, every=every)


def pass_on_new_trips(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream, appending only the first occurrence of each trip."""
    new_trips_df = emit_when_complete(raw, TRIP_COLUMNS, [lit(True)])
    return _start_append_stream(
        new_trips_df, warehouse, "first-seen-trips", first_seen_table(warehouse), every
    )


def alert_on_reversals(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one alert per trip as soon as both a charge and a reversal have arrived for it."""
    is_charge = col("is_charge")
    alerts_df = emit_when_complete(
        get_charges_and_reversals(raw), REVERSAL_KEY, [is_charge, ~is_charge]
    )
    return _start_append_stream(
        alerts_df, warehouse, "reversal-alerts", reversal_alerts_table(warehouse), every
    )


def emit_when_complete(
    df: DataFrame, keys: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Emit each key once, as soon as all ``conditions`` have been met. Requires update mode.

    Each condition must be met by at least one row of the key. The state stores the first and last
    matching batch timestamp per key and condition; a condition is newly met if both equal the
    current batch timestamp. Unlike ``dropDuplicates`` or a stream-stream join, an aggregation
    combines duplicates before the shuffle, so a heavily duplicated trip does not cause skew.

    There is no watermark, because duplicates and reversals can arrive arbitrarily late. The state
    therefore grows by one entry per key.
    """
    batch_time = current_timestamp()
    double_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, DoubleType)
    ]
    # Canonicalize doubles because the state store compares keys as bytes.
    timestamped_df = df.withColumns(
        {"seen": batch_time, **{key: canonical_double(col(key)) for key in double_keys}}
    )
    agg_exprs = []
    all_met = lit(True)
    any_newly_met = lit(False)
    for i, condition in enumerate(conditions):
        seen_at = when(condition, col("seen"))
        first_seen_col = f"from_{i}"
        last_seen_col = f"until_{i}"
        agg_exprs += [
            F.min(seen_at).alias(first_seen_col),
            F.max(seen_at).alias(last_seen_col),
        ]
        all_met &= col(first_seen_col).isNotNull()
        any_newly_met |= (col(first_seen_col) == batch_time) & (
            col(last_seen_col) == batch_time
        )
    return (
        timestamped_df.groupBy(*keys)
        .agg(*agg_exprs)
        .filter(all_met & any_newly_met)
        .select(*keys)
    )


def _check_months_not_cleaned(batch_df: DataFrame, markers: CleaningMarkers) -> None:
    for (month,) in (
        batch_df.select(MONTH).distinct().collect() if markers.any() else []
    ):
        if markers.covers(month or ""):
            raise ValueError(
                f"a batch job has cleaned month {month}; load its rows and refresh"
            )


def _start_append_stream(
    df: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    table: Table,
    every: str | None,
) -> StreamingQuery:
    table.create_if_absent(df.schema)
    return start(
        df,
        warehouse,
        query_name,
        make_append_sink(table),
        "update",
        every,
        LARGE_STATE_SETTINGS,
    )
