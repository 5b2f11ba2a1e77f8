"""Test the timeline operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, time, timedelta
from itertools import pairwise

import pyarrow as pa
import pytest

from cabledger.operators.timeline import (
    find_event_bursts,
    compute_daily_peak_concurrency,
    find_event_gaps,
    compute_waits_for_next_event,
)
from tests.support.comparison import assert_same_rows

# The events span the Unix epoch, where time bucket indexes change sign.
START_TIME = datetime(1969, 12, 30, 22)


def generate_events(count=300, hours=52):
    """Generate (key, timestamp) pairs with many ties, on and near time bucket boundaries."""
    rng = random.Random(11)
    offsets = [timedelta(seconds=seconds) for seconds in (0, 0, 0, 1e-6, -1e-6, 30, 60)]
    return [
        (
            rng.choice([1, 1, 1, 2, 3]),
            START_TIME
            + timedelta(minutes=20 * rng.randrange(hours * 3))
            + rng.choice(offsets),
        )
        for _ in range(count)
    ]


def to_dataframe(spark, rows, schema):
    column_names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))), schema)


def group_times_by_key(events):
    return {
        key: sorted(ts for event_key, ts in events if event_key == key)
        for key, _ in events
    }


@pytest.mark.parametrize("only_at_starts", [False, True])
@pytest.mark.parametrize("slots_per_day", [1, 72])
def test_daily_peak_concurrency(spark, slots_per_day, only_at_starts):
    rng = random.Random(2)
    intervals = [
        (key, start, start + timedelta(minutes=rng.choice([1, 20, 40, 60, 200, 3000])))
        for key, start in generate_events()
    ]
    expected = []
    for key in (1, 2, 3):
        key_intervals = [interval[1:] for interval in intervals if interval[0] == key]
        for day in (START_TIME.date() + timedelta(days) for days in range(7)):
            starts = [start for start, _ in key_intervals if start.date() == day]
            candidate_times = (
                starts if only_at_starts else [datetime.combine(day, time()), *starts]
            )
            concurrency = {
                ts: sum(start <= ts < end for start, end in key_intervals)
                for ts in sorted(candidate_times)
            }
            if any(concurrency.values()):
                peak_time = max(concurrency, key=concurrency.get)
                expected.append(
                    (key, day, len(starts), concurrency[peak_time], peak_time)
                )
    input_df = to_dataframe(
        spark, intervals, "key bigint, start timestamp_ntz, end timestamp_ntz"
    )
    result_df = compute_daily_peak_concurrency(
        input_df, ["key"], "start", "end", slots_per_day, only_at_starts
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("limit", [60, 3600])
def test_waits_for_next_event(spark, limit):
    rows = [(key, ts, i % 2 == 0) for i, (key, ts) in enumerate(generate_events())]
    event_times_by_key = group_times_by_key([row[:2] for row in rows if row[2]])
    expected = []
    for (key, ts), waiting_count in Counter(
        row[:2] for row in rows if not row[2]
    ).items():
        waits = [
            (event_ts - ts).total_seconds() for event_ts in event_times_by_key[key]
        ]
        wait = min((seconds for seconds in waits if 0 < seconds <= limit), default=None)
        expected.append((key, ts, waiting_count, wait))
    input_df = to_dataframe(
        spark, rows, "key bigint, time timestamp_ntz, is_event boolean"
    )
    result_df = compute_waits_for_next_event(input_df, "key", "time", "is_event", limit)
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("gap", [30, 60, 1200])
def test_event_bursts(spark, gap):
    long_burst = [(None, START_TIME + timedelta(seconds=gap * i)) for i in range(400)]
    events = generate_events() + long_burst
    expected = []
    for key, timestamps in group_times_by_key(events).items():
        bursts = [[timestamps[0]]]
        for prev_ts, ts in pairwise(timestamps):
            if ts - prev_ts > timedelta(seconds=gap):
                bursts.append([])
            bursts[-1].append(ts)
        expected += [
            (key, burst[0], burst[-1], len(burst))
            for burst in bursts
            if burst[0] < burst[-1]
        ]
    input_df = to_dataframe(spark, events, "key bigint, time timestamp_ntz")
    assert_same_rows(
        find_event_bursts(input_df, ["key"], "time", gap).collect(), expected
    )


@pytest.mark.parametrize("least", [1200, 3600])
def test_event_gaps(spark, least):
    events = generate_events()
    expected = [
        (key, start, end, seconds, sum(start < ts < end for _, ts in events))
        for key, timestamps in group_times_by_key(events).items()
        for start, end in pairwise(timestamps)
        if (seconds := (end - start).total_seconds()) > least
    ]
    input_df = to_dataframe(spark, events, "key bigint, time timestamp_ntz")
    assert_same_rows(
        find_event_gaps(input_df, "key", "time", least).collect(), expected
    )
