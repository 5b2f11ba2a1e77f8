import math
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

from cabledger.functions import clock
from cabledger.functions.conversion import convert
from cabledger.functions.hashing import fingerprint
from cabledger.functions.numbers import to_cents, round_half_away
from tests.support.trips import parse_time

EPOCH = datetime(1970, 1, 1)
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, schema=None, **columns):
    rows = spark.createDataFrame(pa.table(columns), schema).select(expression).collect()
    return [value for (value,) in rows]


def evaluate_on_timestamps(spark, expression, **columns):
    schema = ", ".join(f"{name} timestamp_ntz" for name in columns)
    return evaluate_expression(spark, expression, schema, **columns)


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("10:00:59", "10:01:00", 1),
        ("10:00:00", "10:00:59.999999", 0),
        ("10:00:00", "13:00:59", 180),
        ("10:00:59", "13:01:00", 181),
        ("10:00:30", "09:59:45", -1),
        ("1969-12-31 23:58:30", "1970-01-01 00:00:10", 2),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00", 1),
        ("2022-03-13 01:50", "2022-03-13 02:10", 20),
        ("2022-11-06 00:50", "2022-11-06 02:10", 80),
    ],
)
def test_minutes_between_counts_wall_clock_minute_boundaries(
    spark, start, end, minutes
):
    assert evaluate_on_timestamps(
        spark,
        clock.minutes_between("a", "b"),
        a=[parse_time(start)],
        b=[parse_time(end)],
    ) == [minutes]


@hypothesis_settings
@given(st.lists(st.datetimes(), min_size=40, max_size=40))
def test_clock_functions_match_python_datetime_for_any_year(spark, times):
    parts = struct(clock.time_bucket("t", 900), clock.date_of("t"), clock.hour_of("t"))
    expected = [
        ((t - EPOCH) // timedelta(seconds=900), t.date(), t.hour) for t in times
    ]
    assert [
        tuple(row) for row in evaluate_on_timestamps(spark, parts, t=times)
    ] == expected


def test_time_bucket_start_converts_bucket_index_to_timestamp(spark):
    actual = evaluate_expression(
        spark, clock.time_bucket_start("n", clock.HOUR), n=[-1, 0, 457538]
    )
    assert actual == [
        parse_time("1969-12-31 23:00"),
        EPOCH,
        parse_time("2022-03-13 02:00"),
    ]


@pytest.mark.parametrize(
    ("value", "digits", "rounded"),
    [
        (2.5, 0, 3.0),
        (-2.5, 0, -3.0),
        (0.49999999999999994, 0, 0.0),
        (1.005, 2, 1.0),
        (0.125, 2, 0.13),
        (1e300, 4, 1e300),
        (-math.inf, 4, -math.inf),
    ],
)
def test_rounds_exact_halves_away_from_zero(spark, value, digits, rounded):
    assert evaluate_expression(spark, round_half_away(col("x"), digits), x=[value]) == [
        rounded
    ]


@hypothesis_settings
@given(
    st.lists(
        st.integers(-(10**9), 10**9).map(lambda n: n / 200), min_size=40, max_size=40
    )
)
def test_to_cents_matches_exact_arithmetic(spark, amounts):
    def to_exact_cents(amount):
        abs_cents = math.floor(abs(Fraction(amount * 100)) + Fraction(1, 2))
        return -abs_cents if amount < 0 else abs_cents

    assert evaluate_expression(spark, to_cents("x"), x=amounts) == [
        to_exact_cents(amount) for amount in amounts
    ]


def convert_values(spark, input_values, target_type):
    source_type = (
        spark.createDataFrame(pa.table({"x": input_values})).schema["x"].dataType
    )
    return evaluate_expression(
        spark, convert("x", source_type, target_type), x=input_values
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_conversion_rounds_half_to_even_and_returns_null_on_overflow(
    spark, session_settings, ansi
):
    session_settings({"spark.sql.ansi.enabled": ansi})
    actual = convert_values(
        spark, [0.5, 1.5, 1.7, 2.5, -1.5, 1e19, math.nan, math.inf], LongType()
    )
    assert actual == [0, 2, 2, 2, -2, None, None, None]
    assert convert_values(spark, [Decimal("2.5"), Decimal("3.5")], LongType()) == [2, 4]
    assert convert_values(spark, [7, 2**40], IntegerType()) == [7, None]


# The malformed values below are synthetic test data.
@pytest.mark.parametrize(
    ("target", "readable", "unreadable"),
    [
        (
            LongType(),
            {" 12 ": 12, "+7": 7, "-007": -7, "9" * 18: 10**18 - 1},
            ["1.0", "9" * 19, "1 2", "２", "1\n", "\t1", "-", "1L"],
        ),
        (
            DoubleType(),
            {"12.50": 12.5, " -3": -3.0, "+0.1": 0.1},
            ["12,50", "$7.40", ".5", "5.", "1e3", "NaN", "Infinity", "1d", "−4.00"],
        ),
        (
            TimestampNTZType(),
            {
                " 2023-03-12 02:30:00 ": parse_time("2023-03-12 02:30"),
                "2024-02-29 00:00:00": parse_time("2024-02-29"),
            },
            [
                "2023-02-29 08:15:00",
                "2023-03-14 24:00:00",
                "2023-03-14 23:59:60",
                "0000-01-01 00:00:00",
                "2023-03-14T08:15:00",
                "2023-3-14 08:15:00",
                "2023-03-14 08:15:00.5",
                "2023-03-14",
            ],
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, target, readable, unreadable):
    actual = convert_values(spark, [*readable, *unreadable], target)
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_incompatible_types_convert_to_null(spark):
    assert convert_values(spark, [parse_time("08:00")], DoubleType()) == [None]
    assert convert_values(spark, [5], TimestampNTZType()) == [None]


def test_fingerprint_distinguishes_null_position_but_not_signed_zero(spark):
    a = [1.0, None, 0.0, -0.0]
    b = [None, 1.0, 2.0, 2.0]
    fingerprints = evaluate_expression(spark, fingerprint(["a", "b"]), a=a, b=b)
    assert fingerprints[0] != fingerprints[1]
    assert fingerprints[2] == fingerprints[3]
