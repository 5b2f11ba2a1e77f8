import random

import pyarrow as pa

import pytest

from cabledger.operators.cumulative import (
    exact_quantiles,
    assign_sorted_blocks,
    with_running_totals,
)
from tests.support.trips import values

pytestmark = pytest.mark.usefixtures("fully_spread")

# Small inputs would otherwise be coalesced into a single block.
MANY_BLOCKS = {"spark.sql.shuffle.partitions": "8"}


def generate_skewed_rows():
    rng = random.Random(3)
    return [
        {
            "key": rng.choice([1, 1, 1, 1, 2, 3, None]),
            "x": rng.randrange(200),
            "n": n % 5,
        }
        for n in range(900)
    ]


def test_running_totals_carry_over_block_boundaries(spark, session_settings):
    session_settings(MANY_BLOCKS)
    rows = generate_skewed_rows()
    input_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    actual = with_running_totals(input_df, ["key"], "x", ["n"]).collect()

    assert len(actual) == len(rows)
    for row in actual:
        group = [other for other in rows if other["key"] == row.key]
        assert row.running_n == sum(
            other["n"] for other in group if other["x"] <= row.x
        )
        assert row.all_n == sum(other["n"] for other in group)


def test_skewed_key_is_split_across_blocks(spark, session_settings):
    session_settings(MANY_BLOCKS)
    input_df = spark.createDataFrame(pa.Table.from_pylist(generate_skewed_rows()))
    block_sizes = values(
        assign_sorted_blocks(input_df, ["key"], "x").groupBy("block").count(), "count"
    )
    assert max(block_sizes) < sum(block_sizes) / 5


def test_exact_quantiles_use_nearest_rank(spark, session_settings):
    session_settings(MANY_BLOCKS)
    input_df = spark.range(102).selectExpr(
        "1 AS key", "IF(id BETWEEN 1 AND 100, id, NULL) AS x"
    )
    quantiles_df = exact_quantiles(
        input_df, ["key"], "x", {"low": 7, "middle": 50, "top": 100}
    )
    assert quantiles_df.collect() == [(1, 100, 7, 50, 100)]
