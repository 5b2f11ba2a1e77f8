"""Checks on files that are not loaded yet. The damaged values are made up for the tests."""

import math
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cabledger.plans.inspection import inspect_file
from cabledger.quality import intake, queries
from cabledger.schema import TRIP_SCHEMA
from cabledger.sources.dataset import Dataset
from tests.support.trips import (
    DRIFTED_ARROW_SCHEMA,
    TYPED_ARROW_SCHEMA,
    make_monthly_file,
    raw_rows,
    make_trip,
    values,
)


def is_parseable(value, target_type):
    if target_type == "string" or not isinstance(value, str):
        return True
    text = value.strip(" ")
    if target_type != "timestamp_ntz":
        fraction_pattern = r"(\.[0-9]+)?" if target_type == "double" else ""
        return bool(re.fullmatch(r"[+-]?[0-9]{1,18}" + fraction_pattern, text))
    try:
        return len(text) == 19 and str(datetime.fromisoformat(text)) == text
    except ValueError:
        return False


def test_schema_drift_matches_brute_force_check(spark, any_folder):
    dataset, expected = Dataset(spark, any_folder), []
    for file in (*dataset.new_months, dataset.march_as_text):
        columns = zip(TRIP_SCHEMA, pq.read_table(file.path).to_pydict().items())
        for position, (field, (name, cells)) in enumerate(columns, start=1):
            target_type = field.dataType.simpleString()
            non_blank = [
                cell for cell in cells if cell is not None and str(cell).strip(" ")
            ]
            num_malformed = sum(
                not is_parseable(cell, target_type) for cell in non_blank
            )
            num_fractional = sum(
                isinstance(cell, float) and cell % 1 != 0 for cell in non_blank
            )
            num_rounded = num_fractional if target_type == "bigint" else 0
            expected.append(
                (file.month, position, name, len(non_blank), num_malformed, num_rounded)
            )
    result_df = queries.schema_drift(spark, any_folder)
    assert (
        values(result_df.drop("column_name", "column_type", "delivered_type"), "*")
        == expected
    )


@pytest.mark.parametrize(
    ("bad", "good", "is_unusual"),
    [(40, 60, True), (2, 1, False), (1400, 8600, False), (0, 100, False)],
    ids=["four times as many", "too few to tell", "certain but slight", "none"],
)
def test_flags_only_large_and_significant_drop_rate_increases(
    spark, bad, good, is_unusual
):
    history_df = raw_rows(spark, [make_trip(fare_amount=None)] + [make_trip()] * 9)
    incoming_df = raw_rows(
        spark, [make_trip(fare_amount=0.0)] * bad + [make_trip()] * good
    )
    flagged_df = intake.detect_unusual_losses(incoming_df, history_df).filter(
        "is_unusual"
    )
    assert values(flagged_df, "step") == ["negative_or_zero_fare"] * is_unusual


def test_inspection_distinguishes_schema_drift_from_invalid_data(
    spark, warehouse, tmp_path
):
    warehouse.raw.replace(raw_rows(spark, [make_trip()] * 10))
    rows = [make_trip(passenger_count=0.4)] * 9 + [make_trip(ratecodeid=math.inf)]
    assert inspect_file(
        warehouse, make_monthly_file(tmp_path, "2023-02", rows, DRIFTED_ARROW_SCHEMA)
    ) == [
        ("passenger_count has type double, not bigint", False),
        ("passenger_count would be rounded in 9 rows", False),
        ("ratecodeid has type double, not bigint", False),
        ("ratecodeid is unreadable in 1 rows", True),
        ("payment_type has type int, not bigint", False),
        ("airport_fee is delivered as airport_surcharge", False),
        (
            "zero_passenger_count would remove 90.00% of the rows, against 0.00% so far",
            True,
        ),
    ]
    missing_column_file = make_monthly_file(
        tmp_path, "2023-02", [make_trip()], TYPED_ARROW_SCHEMA.remove(3)
    )
    assert inspect_file(warehouse, missing_column_file) == [
        ("has 18 columns, not 19", True)
    ]


def test_skips_drop_rate_check_without_baseline_month(spark, warehouse, tmp_path):
    warehouse.raw.replace(raw_rows(spark, [make_trip()]))
    redelivered_file = make_monthly_file(
        tmp_path, "2023-01", [make_trip(fare_amount=0.0)] * 50
    )
    assert inspect_file(warehouse, redelivered_file) == []
