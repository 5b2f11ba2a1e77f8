"""Incremental sessionization of pickups by location.

Sessions are split at midnight and partitioned by day. A batch therefore rewrites only the days it
has trips for, even if a busy location's session spans months, and the query itself is stateless.
Session segments that meet at midnight are merged on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions import clock
from cabledger.schema import ORIGIN, PICKUP
from cabledger.sources.changes import append_once, is_applied, rewrite_once
from cabledger.sources.scratch import cached
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.runner import BatchId, start

_LOCATION = "pickup_location_id"


class PickupSessions:
    """Streaming job that maintains pickup sessions in ``table``.

    Pickups at most ``max_gap_seconds`` apart belong to the same session.
    """

    def __init__(self, warehouse: Warehouse, max_gap_seconds: int = 900):
        self.warehouse = warehouse
        self.max_gap_seconds = max_gap_seconds
        self.table = warehouse.table("live.pickup_spells_by_day", "day")

    def start(self, trips: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume sessionizing a stream of clean trips."""
        self.table.create_if_absent(self._stretches(trips).schema)
        return start(
            trips, self.warehouse, "pickup-spells-by-day", self._take_in, every=every
        )

    def read(self) -> DataFrame:
        """Return one row per session. At most two segments per location and day are shuffled."""
        gap = clock.interval(self.max_gap_seconds)
        midnight = col("day").cast("timestamp_ntz")
        is_near_midnight = (col("first_pickup") - gap < midnight) | (
            col("last_pickup") + gap >= midnight + clock.interval(clock.DAY)
        )
        segments = self.table.read()
        merged_sessions = self._joined(segments.filter(is_near_midnight), [_LOCATION])
        return merged_sessions.unionByName(
            segments.filter(~is_near_midnight).drop("day")
        )

    def _take_in(self, trips: DataFrame, batch: BatchId) -> None:
        if is_applied(self.table, batch.name):
            return
        with cached(self._stretches(trips)) as new_segments:
            days = {day for (day,) in new_segments.select("day").distinct().collect()}
            existing_days = days & set(self.table.partition_folders())
            segments = new_segments.unionByName(
                self.table.read_partitions(*existing_days)
            ).repartition("day")
            write_once = rewrite_once if existing_days else append_once
            write_once(
                self.table, self._joined(segments, ["day", _LOCATION]), batch.name
            )

    def _stretches(self, trips: DataFrame) -> DataFrame:
        """Pre-aggregate trips into session segments by location, day and time bucket.

        A bucket is no longer than the session gap, so its trips belong to one session. This also
        limits skew: even the busiest location has at most one row per bucket each day.
        """
        day = clock.date_of(PICKUP).cast("string").alias("day")
        bucket = clock.time_bucket(PICKUP, self.max_gap_seconds).alias("slot")
        return (
            trips.filter(col(ORIGIN).isNotNull())
            .groupBy(col(ORIGIN).alias(_LOCATION), day, bucket)
            .agg(
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
                count("*").alias("total_trips"),
            )
            .drop("slot")
        )

    def _joined(self, segments: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge segments in each group that overlap or are at most ``max_gap_seconds`` apart."""
        window = Window.partitionBy(*keys).orderBy("first_pickup")
        prev_end = F.max("last_pickup").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            col("first_pickup") - clock.interval(self.max_gap_seconds) <= prev_end
        )
        return (
            segments.withColumn("opens_spell", when(is_within_gap, 0).otherwise(1))
            .withColumn("spell", F.sum("opens_spell").over(window))
            .groupBy(*keys, "spell")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("total_trips").alias("total_trips"),
            )
            .drop("spell")
        )
