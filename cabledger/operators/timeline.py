"""Time series operators: peak concurrency, time to next event, burst and gap detection.

These avoid self-joining trips and sorting all trips for a location, vendor or day in a single
task. Time is bucketed into slots, and rows are pre-aggregated map-side by timestamp or slot.
Windows then run over the timestamps in one slot, or over one summary row per slot, so their
size is bounded by the time range rather than by trip volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    session_window,
    when,
    xxhash64,
)

from cabledger.functions import clock
from cabledger.operators.cumulative import with_running_totals
from cabledger.sources.scratch import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

# Burst detection slot length, in multiples of the max gap, so few events are near a boundary.
_GAPS_PER_SLOT = 120

# As-of join slot length, in multiples of the max wait, so few events are replicated to two slots.
_WAITS_PER_SLOT = 8


def compute_daily_peak_concurrency(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    slots_per_day: int,
    only_at_starts: bool = False,
) -> DataFrame:
    """Compute the maximum number of concurrent intervals per date and non-null ``keys``.

    Intervals are half-open, ``[start_col, end_col)``, and must end after they start. Returns the
    keys, ``date``, ``starts`` (intervals that began that day), ``peak`` and its earliest timestamp
    ``peak_at``. With ``only_at_starts``, intervals carried over midnight cannot set a peak alone.

    The first scan counts starts and ends per slot, which prunes most slots of a day. The second
    sorts only the timestamps in the remaining candidate slots. Any ``slots_per_day`` that divides
    a day into whole seconds gives the same result; pruning works best with slots several times
    shorter than a typical interval.
    """
    if clock.DAY % slots_per_day:
        raise ValueError(
            f"a day cannot be cut into {slots_per_day} slots of whole seconds"
        )
    deltas = _get_concurrency_deltas(intervals, keys, start_col, end_col).withColumns(
        {
            "slot": clock.time_bucket("instant", clock.DAY // slots_per_day),
            "can_peak": expr("is_start" if only_at_starts else "change > 0"),
        }
    )
    candidate_slots = materialize(
        _find_candidate_peak_slots(deltas, keys, slots_per_day)
    )
    slot_window = (
        Window.partitionBy("slot", *keys)
        .orderBy("instant")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        deltas.join(candidate_slots, ["slot", *keys])
        .groupBy(*candidate_slots.columns, "instant")
        .agg(F.sum("change").alias("change"), F.max("can_peak").alias("can_peak"))
        .withColumn("level", col("opening_level") + F.sum("change").over(slot_window))
        .filter("can_peak AND level > 0")
        .groupBy(clock.date_of("instant").alias("date"), *keys, "starts")
        .agg(expr("min(struct(-level AS depth, instant)) AS best"))
        .selectExpr(
            *keys, "date", "starts", "-best.depth AS peak", "best.instant AS peak_at"
        )
    )


def _get_concurrency_deltas(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Emit +1 at each interval's start and at every midnight it crosses, and -1 at its end."""
    is_start = expr("day = first_day")
    is_end = expr("day > last_day")
    event_time = (
        when(is_start, col(start_col))
        .when(is_end, col(end_col))
        .otherwise(clock.time_bucket_start("day", clock.DAY))
    )
    return (
        intervals.withColumns(
            {
                "first_day": clock.time_bucket(start_col, clock.DAY),
                "last_day": clock.time_bucket(end_col, clock.DAY),
            }
        )
        .withColumn("day", expr("explode(sequence(first_day, last_day + 1))"))
        .select(
            *keys,
            event_time.alias("instant"),
            when(is_end, -1).otherwise(1).alias("change"),
            is_start.alias("is_start"),
        )
    )


def _find_candidate_peak_slots(
    deltas: DataFrame, keys: Sequence[str], slots_per_day: int
) -> DataFrame:
    """Return the slots whose concurrency upper bound reaches a known level for that day.

    The upper bound assumes that no interval ends within the slot.
    """
    day_window = Window.partitionBy("day", *keys)
    return (
        deltas.groupBy("slot", *keys)
        .agg(
            F.sum("change").alias("net_change"),
            expr("count_if(change > 0) AS opened"),
            count_if("is_start").alias("starts"),
            F.max("can_peak").alias("can_peak"),
        )
        .withColumn("day", expr(f"floor(slot / {slots_per_day})"))
        .withColumn(
            "closing_level", F.sum("net_change").over(day_window.orderBy("slot"))
        )
        .filter("can_peak")
        .withColumns(
            {
                "opening_level": expr("closing_level - net_change"),
                "known_level": F.max("closing_level").over(day_window),
                "starts": F.sum("starts").over(day_window),
            }
        )
        .filter("opening_level + opened >= known_level")
        .select("slot", *keys, "opening_level", "starts")
    )


def compute_waits_for_next_event(
    df: DataFrame, key: str, time_col: str, is_event_col: str, max_wait_seconds: int
) -> DataFrame:
    """Compute the time from each non-event row to the next event with the same non-null key.

    This is a forward as-of join. Returns one row per key and non-event timestamp, with the row
    count ``waiting`` and the ``wait_seconds`` until the earliest strictly later event, or null if
    there is none within ``max_wait_seconds``. The input is scanned once. Events near the start of
    a slot are replicated to the previous slot so that its last rows can match them.
    """
    slot_seconds = max_wait_seconds * _WAITS_PER_SLOT
    current_slot = clock.time_bucket(time_col, slot_seconds)
    should_replicate = col(is_event_col) & (
        clock.time_bucket(time_col, max_wait_seconds) % _WAITS_PER_SLOT == 0
    )
    target_slots = sequence(current_slot - should_replicate.cast("int"), current_slot)
    # Sorting in descending order gives an expanding frame, which Spark evaluates in linear time.
    # On timestamp ties the event sorts last, so it falls outside the non-event row's frame.
    lookahead_window = (
        Window.partitionBy("slot", key)
        .orderBy(desc(time_col), is_event_col)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        df.groupBy(key, time_col, is_event_col)
        .agg(count("*").alias("waiting"))
        .withColumn("slot", explode(target_slots))
        .withColumn(
            "next_event",
            F.min(when(col(is_event_col), col(time_col))).over(lookahead_window),
        )
        .filter(~col(is_event_col))
        .withColumn("wait", clock.seconds_between(time_col, "next_event"))
        .withColumn("wait_seconds", expr(f"IF(wait <= {max_wait_seconds}, wait, NULL)"))
        .select(key, time_col, "waiting", "wait_seconds")
    )


def find_event_bursts(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Sessionize each group's events into bursts with gaps of at most ``max_gap_seconds``.

    A burst spans at least two distinct timestamps. Returns the keys, ``first_time``, ``last_time``
    and ``events``. Session windows are computed within each slot. Isolated events away from slot
    boundaries, the vast majority, are dropped early; the remaining sessions are merged across
    boundaries.
    """
    slot_seconds = max_gap_seconds * _GAPS_PER_SLOT
    gap = clock.interval(max_gap_seconds)
    first_time = col("first_time")
    last_time = col("last_time")
    slot_start = clock.time_bucket_start("slot", slot_seconds)
    is_near_boundary = (first_time - gap < slot_start) | (
        last_time + gap >= slot_start + gap * _GAPS_PER_SLOT
    )
    partial_sessions = (
        events.select(*keys, time_col)
        .groupBy(
            # Spark sorts fastest when the leading sort key has high cardinality.
            xxhash64(*keys).alias("sort_key"),
            *keys,
            clock.time_bucket(time_col, slot_seconds).alias("slot"),
            session_window(time_col, f"{max_gap_seconds} seconds"),
        )
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            count("*").alias("events"),
        )
        .filter((first_time < last_time) | is_near_boundary)
    )
    group_window = Window.partitionBy(*keys).orderBy("first_time")
    continues_session = first_time - gap <= lag("last_time").over(group_window)
    return (
        partial_sessions.withColumn(
            "opens_run", when(continues_session, 0).otherwise(1)
        )
        .withColumn("run", F.sum("opens_run").over(group_window))
        .groupBy(*keys, "run")
        .agg(
            F.min(first_time).alias("first_time"),
            F.max(last_time).alias("last_time"),
            F.sum("events").alias("events"),
        )
        .filter(first_time < last_time)
        .drop("run")
    )


def find_event_gaps(
    events: DataFrame, key: str, time_col: str, min_seconds: int
) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between consecutive events for each non-null key.

    Returns the key, ``start``, ``end``, ``seconds`` and ``events_between``, the number of events
    for other keys strictly inside the gap. A gap cannot fit within a slot of ``min_seconds``, so
    one summary row per slot is enough to detect them all. ``events_between`` is a difference of
    running counts, for which only the slots where a gap starts or ends are read again.
    """
    bucketed_events = events.withColumn(
        "slot", clock.time_bucket(time_col, min_seconds)
    )
    slot_summaries = materialize(
        bucketed_events.groupBy(key, "slot").agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            count("*").alias("events"),
        )
    )
    gap_start = lag("last_time").over(Window.partitionBy(key).orderBy("slot"))
    gap_boundaries = materialize(
        slot_summaries.select(
            key, gap_start.alias("start"), col("first_time").alias("end")
        )
        .withColumn("seconds", clock.seconds_between("start", "end"))
        .filter(col("seconds") > min_seconds)
        .withColumn(time_col, explode(array("start", "end")))
    )
    boundary_slots = gap_boundaries.select(
        clock.time_bucket(time_col, min_seconds).alias("slot")
    )
    boundary_slot_events = bucketed_events.join(
        boundary_slots, "slot", "left_semi"
    ).select(time_col, lit(1))
    event_counts = (
        slot_summaries.join(boundary_slots, "slot", "left_anti")
        .select(col("first_time").alias(time_col), "events")
        .union(boundary_slot_events)
        .groupBy(time_col)
        .agg(F.sum("events").alias("events"))
    )
    events_between_expr = (
        f"sum(IF(`{time_col}` = end, running_events - events, -running_events))"
    )
    return (
        gap_boundaries.join(
            with_running_totals(event_counts, [], time_col, ["events"]), time_col
        )
        .groupBy(key, "start", "end", "seconds")
        .agg(expr(events_between_expr).alias("events_between"))
    )
