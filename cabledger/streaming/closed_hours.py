"""Finalized hourly pickup counts, published once and never updated.

Spark's built-in watermark is unsuitable: a single bad meter timestamp in 2036 would close every
hour, and late rows would be silently dropped. Here, event time advances only to hours with enough
traffic within their source file's month, and late trips for closed hours are retained.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, median, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions import clock
from cabledger.operators.periods import is_delivered_on_time
from cabledger.schema import MONTH, ORIGIN, PICKUP
from cabledger.sources.changes import append_once
from cabledger.sources.scratch import cached
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.runner import BatchId, start

_STREAM = "closed-hours"
_LOCATION_HOUR_KEY = ("pickup_location_id", "hour_start")

# In hours since the Unix epoch. This sentinel leaves every hour open before the first batch.
_FIRST_HOUR = -(2**40)


class ClosedHours:
    """Streaming job that maintains ``published`` counts, ``waiting`` counts and ``late`` trips.

    An hour closes once event time is ``grace_seconds`` past its end. Event time is the last pickup
    of the latest hour with at least ``min_locations`` pickup locations and ``min_share`` of the
    busiest candidate hour's traffic, so isolated or sparse bad timestamps cannot advance it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        grace_seconds: int = 2 * clock.HOUR,
        min_locations: int = 3,
        min_share: float = 0.05,
    ):
        self.warehouse = warehouse
        self.grace_seconds = grace_seconds
        self.min_locations = min_locations
        self.min_share = min_share
        self.published = warehouse.table("live.closed_hour_counts")
        self.late = warehouse.table("live.late_trips")
        # Batches alternate between two partitions, so a replay can still read its input state.
        self.waiting = warehouse.table("live.open_hour_counts", "turn")
        self._clock_folder = f"{self.waiting.meta_path}/first_open_hour"

    def start(self, trips: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the hourly aggregation of a stream of clean trips."""
        counts = _count_trips_by_hour(trips)
        self.late.create_if_absent(trips.schema)
        self.published.create_if_absent(counts.drop("time_reached").schema)
        self.waiting.create_if_absent(
            counts.withColumn("turn", lit(_get_batch_parity(0))).schema
        )
        return start(trips, self.warehouse, _STREAM, self._take_in, every=every)

    def account(self) -> DataFrame:
        """Return the published, waiting and late trip counts for each location and hour."""
        last_batch = self.warehouse.files.count(self._clock_folder) - 1
        tables = {
            "published_trips": self.published.read(),
            "waiting_trips": self._waiting_after(last_batch),
            "late_trips": _count_trips_by_hour(self.late.read()),
        }
        renamed_dfs = (
            df.withColumnRenamed("total_trips", name) for name, df in tables.items()
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), renamed_dfs
        )
        return union_df.groupBy(*_LOCATION_HOUR_KEY).agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in tables)
        )

    def _take_in(self, trips: DataFrame, batch: BatchId) -> None:
        counts = (
            _count_trips_by_hour(trips)
            .unionByName(
                self._waiting_after(batch.number - 1), allowMissingColumns=True
            )
            .groupBy(*_LOCATION_HOUR_KEY)
            .agg(
                expr("sum(total_trips) total_trips"),
                expr("max(time_reached) time_reached"),
            )
            .withColumn("hour", clock.time_bucket("hour_start", clock.HOUR))
        )
        with cached(counts):
            self._distribute(trips, counts, batch)

    def _distribute(self, trips: DataFrame, counts: DataFrame, batch: BatchId) -> None:
        """Advance the watermark (the first open hour) and write late, published and waiting rows.

        Each step depends only on this batch and the previous one, so replays are deterministic.
        """
        previous_watermark = watermark = self._first_open_hour(batch.number - 1)
        event_time = self._time_reached(counts)
        if event_time is not None:
            watermark = max(watermark, (event_time - self.grace_seconds) // clock.HOUR)

        if not counts.filter(counts.hour < previous_watermark).isEmpty():
            late_trips = trips.filter(
                clock.time_bucket(PICKUP, clock.HOUR) < previous_watermark
            )
            append_once(self.late, late_trips.hint("rebalance"), batch.name)
        if watermark > previous_watermark:
            closed_counts = counts.filter(
                counts.hour.between(previous_watermark, watermark - 1)
            )
            append_once(self.published, closed_counts.hint("rebalance"), batch.name)
        open_counts = counts.filter(counts.hour >= watermark)
        self.waiting.replace_partition(
            _get_batch_parity(batch.number), open_counts.hint("rebalance")
        )
        self.warehouse.files.write_text(
            f"{self._clock_folder}/{batch.number}", str(watermark)
        )

    def _time_reached(self, counts: DataFrame) -> int | None:
        """Return the latest event time among hours that meet the traffic thresholds, if any.

        Traffic is based on the median count per location, so duplicates of a trip cannot skew it.
        """
        hourly_stats = (
            counts.dropna(subset="time_reached")
            .groupBy("hour")
            .agg(
                count("*").alias("locations"),
                (count("*") * median("total_trips")).alias("traffic"),
                F.max("time_reached").alias("time_reached"),
            )
            .filter(col("locations") >= self.min_locations)
        )
        is_busy = (
            col("traffic")
            >= hourly_stats.agg(F.max("traffic") * self.min_share).scalar()
        )
        return hourly_stats.filter(is_busy).agg(F.max("time_reached")).first()[0]

    def _waiting_after(self, batch_number: int) -> DataFrame:
        return self.waiting.read_partitions(_get_batch_parity(batch_number))

    def _first_open_hour(self, after_batch: int) -> int:
        if after_batch < 0:
            return _FIRST_HOUR
        return int(
            self.warehouse.files.read_text(f"{self._clock_folder}/{after_batch}")
        )


def _count_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Count trips by location, hour and source month.

    ``time_reached`` is the latest trusted pickup time, in epoch seconds.
    """
    return (
        trips.groupBy(
            ORIGIN,
            clock.time_bucket(PICKUP, clock.HOUR).alias("hour"),
            "pickup_date",
            MONTH,
        )
        .agg(count("*").alias("total_trips"), F.max(PICKUP).alias(PICKUP))
        .select(
            col(ORIGIN).alias("pickup_location_id"),
            clock.time_bucket_start("hour", clock.HOUR).alias("hour_start"),
            "total_trips",
            when(is_delivered_on_time(), clock.time_bucket(PICKUP, 1)).alias(
                "time_reached"
            ),
        )
    )


def _get_batch_parity(batch_number: int) -> str:
    return "odd" if batch_number % 2 else "even"
