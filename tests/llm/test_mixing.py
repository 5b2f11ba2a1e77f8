import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabledger.llm import mixing
from cabledger.llm.text import word_count
from tests.llm.support import physical_plan, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {name: 0.0 for name in sizes}, budget * sum(
        sizes.values()
    )
    uncapped = {name for name in sizes if weights[name]}
    while uncapped:
        budget_per_weight = remaining_budget / sum(weights[name] for name in uncapped)
        capped = {
            name
            for name in uncapped
            if budget_per_weight * weights[name] > max_epochs * sizes[name]
        }
        if not capped:
            return targets | {
                name: budget_per_weight * weights[name] for name in uncapped
            }
        targets |= {name: max_epochs * sizes[name] for name in capped}
        remaining_budget, uncapped = (
            remaining_budget - sum(targets[name] for name in capped),
            uncapped - capped,
        )
    return targets


def run_mix(docs_df, **options):
    sizes_df = mixing.compute_document_sizes(docs_df, word_count("text"))
    sources_df = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(sizes_df), [5, 2, 1]
    )
    targets_df = mixing.with_targets(sources_df, budget=1.5, max_epochs=2)
    return mixing.mix_documents(docs_df, sizes_df, targets_df, **options), targets_df


@pytest.mark.parametrize("budget", [0.1, 1.5, 3.0])
def test_targets_match_iterative_budget_redistribution(spark, budget):
    sizes = {
        "a": 10,
        "b": 900,
        "c": 0,
        "d": 300,
        "e": 2000,
        "f": 50,
        "g": 70,
        None: 400,
    }
    weights = {
        "a": 5.0,
        "b": 2.0,
        "c": 1.0,
        "d": 5.0,
        "e": 2.0,
        "f": 0.0,
        "g": None,
        None: 1.0,
    }
    rows = [(name, sizes[name], weights[name]) for name in sizes]
    sources_df = table(spark, rows, "source string, source_size long, weight double")
    actual = (
        mixing.with_targets(sources_df, budget, 2).select("source", "target").collect()
    )
    assert dict(actual) == pytest.approx(
        compute_expected_targets(sizes, weights, budget, 2)
    )


def test_mix_meets_targets_regardless_of_partitioning(spark, session_settings):
    source_names = ["Z", "", "hot", "hot", "hot", "hot", "é", None]
    rows = [(i, source_names[i % 8], "word " * (i % 23)) for i in range(2000)]
    rows += [
        (1, "", "word"),
        (None, "Z", "no id"),
        (-1, "void", None),
        (-2, "Z", "long " * 5000),
    ]
    docs_df = with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA)).withColumn(
        "shard", lit(-1)
    )
    result_df, targets = run_mix(docs_df, min_shards=6, block_size=100)
    actual = result_df.collect()
    assert result_df.columns == [*docs_df.columns, "epoch"]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", physical_plan(result_df)
    )

    targets = {row.source: row for row in targets.collect()}
    assert [targets[name].weight for name in ("", "Z", "hot", "void", "é", None)] == [
        5,
        2,
        1,
    ] * 2
    for source, expected in targets.items():
        source_rows = [row for row in actual if row.source == source]
        max_doc_words = max(
            len((text or "").split()) for _, name, text in rows if name == source
        )
        assert (
            abs(sum(len(row.text.split()) for row in source_rows) - expected.target)
            <= max_doc_words / 2
        )
        assert {row.epoch for row in source_rows} <= {0, 1}
    occurrences = Counter((row.doc_id, row.epoch) for row in actual)
    assert all(
        count == (2 if doc_id == 1 else 1) for (doc_id, _), count in occurrences.items()
    )
    for shard in range(6):
        shard_sources = [row.source for row in actual if row.shard == shard]
        assert (
            sum(a != b for a, b in zip(shard_sources, shard_sources[1:]))
            > len(shard_sources) / 2
        )

    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shard_size = math.ceil(sum(row.target for row in targets.values()) / 6) + 1
    rerun_df, _ = run_mix(
        docs_df.repartition(5), min_shards=1, shard_size=shard_size, block_size=100
    )
    assert Counter(rerun_df.collect()) == Counter(actual)


def test_empty_input_returns_no_rows(spark):
    assert run_mix(table(spark, [], DOCUMENT_SCHEMA), min_shards=2)[0].collect() == []


@pytest.mark.parametrize("shards", [1, 300])
def test_split_quotas_covers_each_quota_and_balances_shards(spark, shards):
    quotas = {"a": 30_000, "b": 69_990, "c": 13}
    quotas_df = table(spark, quotas.items(), "source_key string, quota long")
    splits = mixing.split_quotas(quotas_df, shards).toPandas().sort_values("first")
    for source, source_splits in splits.groupby("source_key"):
        assert [*source_splits["first"], quotas[source]] == [
            0,
            *source_splits.blocks.cumsum(),
        ]
    blocks_per_shard = splits.groupby("shard").blocks.sum()
    assert (
        blocks_per_shard.index.tolist() == list(range(shards))
        and np.ptp(blocks_per_shard) <= 1
    )
    if (
        shards > 1
    ):  # a source's variance across shards should match a global random shuffle
        stddev = splits[splits.source_key == "a"].blocks.std()
        assert stddev == pytest.approx(
            math.sqrt(100_003 / shards * 0.3 * 0.7), rel=0.15
        )


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population_size, draws = (lit(n).cast("long") for n in (7, 10, 6))
    sample = mixing.hypergeometric(successes, population_size, draws, col("id"))
    actual = dict(
        spark.range(20_000).groupBy(sample).agg(F.count("*") / 20_000).collect()
    )
    expected = {
        k: math.comb(7, k) * math.comb(3, 6 - k) / math.comb(10, 6) for k in range(3, 7)
    }
    assert actual == pytest.approx(expected, abs=0.01)
