import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cabledger.llm import tables
from cabledger.llm.components import connected_components, union
from cabledger.llm.expressions import running_totals
from cabledger.llm.group_links import link_within_groups
from cabledger.llm.text import WORD_PATTERN, Words, chunk_slices
from tests.llm.support import physical_plan, find_component_roots, table


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\v\f\r\x1c\xa0aé😀\0", max_size=12), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts)[1:])
    flat_words = words.distinct.take(words.codes).to_pylist()
    actual = [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(WORD_PATTERN, text) for text in texts[1:]]


def test_chunks_contain_each_text_once_without_splitting():
    texts = pa.array(["a" * size for size in (0, 40, 3, 250, 0, 90, 20)])
    chunks = [texts[row_slice] for row_slice in chunk_slices(texts, 100)]
    assert len(chunks) > 2
    assert pa.concat_arrays(chunks) == texts


def test_running_totals_across_strides(spark):
    arrays = [list(range(size)) for size in (0, 1, 63, 64, 65, 200)]
    df = table(spark, [(numbers,) for numbers in arrays], "numbers array<int>")
    actual = [
        totals for (totals,) in df.select(running_totals(col("numbers"))).collect()
    ]
    assert actual == [list(accumulate(numbers)) for numbers in arrays]


def test_cumulative_offsets_are_exclusive_prefix_sums_in_hash_order(spark):
    df = spark.range(900).selectExpr(
        "id", "IF(id < 800, 0, id % 3) AS key", "id % 7 AS size"
    )
    hashed_df = df.withColumn("order", tables.hash_uniform("id"))
    actual = tables.compute_cumulative_offsets(
        hashed_df, "key", col("order"), col("size")
    ).rows.toPandas()
    for _, group in actual.sort_values("order").groupby("key"):
        assert (
            group.position.tolist() == (group["size"].cumsum() - group["size"]).tolist()
        )


def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    for row_count in (10, 11):
        joined_df = spark.range(100).join(
            tables.materialize_lookup_table(spark.range(row_count)), "id"
        )
        assert ("Broadcast" in physical_plan(joined_df)) == (row_count == 10)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (70, 99),
    ]
    actual = connected_components(table(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == [(n, 0) for n in range(1, 60)] + [
        (n, 70) for n in range(71, 100)
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_local_union_find_matches_brute_force(edges):
    src, dst = np.array(edges).T
    roots = np.arange(20)
    adjacency = np.zeros((20, 20), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    union(roots, src, dst)
    assert roots.tolist() == find_component_roots(adjacency)


def test_link_within_groups_finds_matches_across_blocks(spark):
    # A clique, a chain, pairs and singletons, each spread over blocks of about ten members.
    values = (
        [0] * 60
        + list(range(10, 40))
        + [100 + 5 * (i // 2) for i in range(40)]
        + [900, 950]
    )

    def make_matcher(payloads):
        return (
            lambda i, candidates: np.abs(np.array(payloads)[candidates] - payloads[i])
            <= 1
        )

    members_df = table(
        spark,
        [(7, node, value, 1, len(values), 75) for node, value in enumerate(values)],
        "group long, node long, payload long, weight long, total_weight long, hub long",
    )
    edges = np.array(
        link_within_groups(members_df, make_matcher, block_weight=10).collect()
    )
    roots = np.arange(len(values))
    union(roots, *edges.T)
    assert roots.tolist() == find_component_roots(
        np.abs(np.subtract.outer(values, values)) <= 1
    )
