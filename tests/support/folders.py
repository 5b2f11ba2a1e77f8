"""Generate complete synthetic data folders for tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql.pandas.types import to_arrow_schema

from cabledger.schema import (
    CHARGE_COLUMNS,
    DROPOFF,
    MONTH,
    PICKUP,
    TRIP_COLUMNS,
    ZONE_SCHEMA,
)
from tests.support.trips import (
    DRIFTED_ARROW_SCHEMA,
    TEXT_ARROW_SCHEMA,
    TYPED_ARROW_SCHEMA,
    as_text,
    make_trip,
    write_rows,
)

ZONES = [
    {
        "locationid": 1,
        "borough": "North",
        "zone_name": 'Quay, "old"',
        "service_zone": "Core",
    },
    {
        "locationid": 2,
        "borough": "North",
        "zone_name": 'Quay, "old"',
        "service_zone": None,
    },
    {
        "locationid": 3,
        "borough": "Süd ",
        "zone_name": "Field",
        "service_zone": "Airport",
    },
    {"locationid": 4, "borough": None, "zone_name": None, "service_zone": "airport"},
    {
        "locationid": 5,
        "borough": "Unknown",
        "zone_name": "Nowhere",
        "service_zone": "Outer",
    },
]

# Synthetic malformed strings for the tests.
FLAGS = [
    *["N", "Y", "n", "", " N", "N "],
    *["a,b", '"Y"', "N\\", '\\"', "N\nN", "N\r\nN", "N\r", "Ｎ", "#"],
]
UNREADABLE = [
    *["two", "1,5", "$3", "２", "1e3", "NaN", "1.", ".5", "1\n", "\t1", "9" * 19],
    "2023-02-30 08:00:00",
]

_SECONDS = [-61, 0, 0.5, 59, 600, 900, 900, 1800, 1800, 3600, 10741, 10800, 10859, 4e7]
_MILES = [0.0, -0.0, -1.0, 0.125, 1.0, 1.0, 2.0, 2.0, 3.2, 20.0, 100.0, 5e3]

# Pickups cluster around these timestamps: midnights, both DST transitions and the Unix epoch.
_PICKUP_TIMES = {
    "2022-10": [
        "2022-10-03 08:00",
        "2022-10-31 23:30",
        "2022-03-13 01:45",
        "1969-12-31 23:30",
    ],
    "2022-11": [
        "2022-11-06 01:00",
        "2022-11-13 01:00",
        "2022-10-31 23:30",
        "2036-02-07 06:00",
    ],
    "2022-12": ["2022-12-24 18:00", "2022-12-31 23:00", "2022-11-06 01:00"],
    "2023-01": ["2023-01-01 00:00", "2023-01-05 12:00", "2022-12-31 23:00"],
}


def write_folder(folder, raw=(), december=(), january=(), february=(), march=()):
    """Write all tables of a data folder. The raw table is split over several files."""
    for part in range(3):
        write_rows(folder / "trips_raw.parquet" / f"{part}.parquet", list(raw[part::3]))
    write_rows(folder / "trip_file_dec.parquet", list(december), TYPED_ARROW_SCHEMA)
    write_rows(folder / "trip_file_jan.parquet", list(january), TYPED_ARROW_SCHEMA)
    write_rows(folder / "trip_file_feb.parquet", list(february), DRIFTED_ARROW_SCHEMA)
    write_rows(folder / "trip_file_mar.parquet", list(march), TEXT_ARROW_SCHEMA)
    write_rows(folder / "zone_lookup.parquet", ZONES, to_arrow_schema(ZONE_SCHEMA))
    return str(folder)


def write_edge_case_folder(folder, seed=7):
    """Write a small dataset of ties, boundary values, nulls, duplicates and fractional seconds."""
    rng = random.Random(seed)
    raw = [
        row
        for month in ("2022-10", "2022-11", "2022-12")
        for row in _generate_month_rows(rng, month, 350)
    ]
    raw += [
        make_trip(f"2022-10-{day:02d} 12:00", source_month="2022-10")
        for day in range(1, 31)
    ]
    raw += [rng.choice(raw) | {MONTH: "2022-12"} for _ in range(40)]
    raw += [
        make_trip("2022-11-20 10:00", origin=1, destination=2, source_month="2022-11")
    ] * 600
    raw.append(make_trip(fare_amount=0.0, source_month="2022-09"))
    rng.shuffle(raw)

    december = [row for row in raw if row[MONTH] == "2022-12" and rng.random() < 0.8]
    december += [_amend_row(rng, row) for row in rng.sample(december, 120)]
    december += _generate_month_rows(rng, "2022-12", 20)
    february = [
        row
        | {
            "passenger_count": rng.choice(
                [0.4, 0.5, 1.0, 1.5, 1.7, 2.5, 3.5, -0.5, None]
            )
        }
        for row in _generate_month_rows(rng, "2023-01", 100)
    ]
    march = [
        _corrupt_row(rng, as_text(row))
        for row in _generate_month_rows(rng, "2023-01", 200)
    ]
    return write_folder(
        folder,
        raw,
        december,
        _generate_month_rows(rng, "2023-01", 150),
        february,
        march,
    )


def _generate_month_rows(rng, month, count):
    rows = []
    for _ in range(count):
        row = _generate_trip(rng, month)
        rows.append(row)
        if rng.random() < 0.15:
            shift = timedelta(
                seconds=rng.choice([0, 30, 60, 60.000001, 120, 900, 3600])
            )
            rows.append(
                row | {PICKUP: row[PICKUP] + shift, DROPOFF: row[DROPOFF] + shift}
            )
        if rng.random() < 0.25:
            row[rng.choice(TRIP_COLUMNS)] = None
        if rng.random() < 0.06:
            amount_cols = (
                col for col in (*CHARGE_COLUMNS, "total_amount") if row[col] is not None
            )
            rows += [row | {col: -row[col] for col in amount_cols}] * rng.choice(
                [1, 1, 2]
            )
        if rng.random() < 0.04:
            rows.append(row | {"tolls_amount": -0.0})
    return rows


def _generate_trip(rng, month):
    offset = timedelta(
        minutes=rng.choice([0, 0, 15, 30, 30, 45, 60, 90, 150, 211]),
        seconds=rng.choice([0, 0, 0, 0.000001, 30, 59, 59.999999]),
    )
    duration_seconds = rng.choice(_SECONDS)
    fare = rng.choice(
        [0.0, 0.004, 7.5, 10.0, 10.0, 10.0, 10.0, 10.5, 10.5, 11.0, 12.505, 95.0]
    )
    tip = rng.choice([0.0, 0.005, 0.5, 2.0, 2.1, 9.0, -1.0])
    return make_trip(
        datetime.fromisoformat(rng.choice(_PICKUP_TIMES[month])) + offset,
        timedelta(seconds=duration_seconds),
        origin=rng.choice([1, 1, 1, 2, 3, 4, 5, rng.randrange(-2, 40)]),
        destination=rng.choice([1, 2, 2, 3, 4, 5, 999, rng.randrange(-2, 40)]),
        vendorid=rng.choice([1, 2, 2, 6]),
        passenger_count=rng.choice([0, 1, 1, 1, 1, 2, 2, 6]),
        trip_distance=rng.choice(_MILES),
        ratecodeid=rng.choice([1, 1, 1, 2, 99]),
        store_and_fwd_flag=rng.choice(FLAGS),
        payment_type=rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 5, 6]),
        fare_amount=fare,
        tip_amount=tip,
        total_amount=rng.choice([fare + tip + 1.3] * 2 + [12.5, 100.0, 100.001, -4.0]),
        airport_fee=rng.choice([None, 0.0, 1.5]),
        source_month=month,
    )


def _amend_row(rng, row):
    col, value = rng.choice(
        [
            ("total_amount", 50.0),
            ("total_amount", None),
            ("passenger_count", None),
            ("store_and_fwd_flag", "\U0001f695"),
            ("store_and_fwd_flag", "Ｙ"),
            ("airport_fee", 9.0),
        ]
    )
    return row | {col: value}


def _corrupt_row(rng, row):
    for _ in range(rng.choice([0, 0, 1, 1, 3])):
        col = rng.choice(TRIP_COLUMNS)
        row[col] = rng.choice([*UNREADABLE, "", "  ", f"  {row[col]} ", "+7", "-007"])
    return row
