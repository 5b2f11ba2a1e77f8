import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, cos, sin, xxhash64

from cabledger.llm import dimension_scan, neighbours
from cabledger.llm.dimension_scan import (
    ColumnBlocks,
    random_rotation,
    scan_with_pruning,
)
from cabledger.llm.neighbours import SearchSettings, find_nearest_neighbours
from cabledger.llm.vectors import normalize_rows
from tests.llm.support import embeddings
from tests.support.tasks import recorded_tasks


def generate_vectors(shape):
    rng = np.random.default_rng(7)
    noise = rng.normal(size=(3000, 40))
    if shape == "even":
        return normalize_rows(noise)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] + 0.4 * noise
    vectors[::3] = vectors[0]
    return (
        vectors * np.where(np.arange(3000) % 3, rng.lognormal(0, 0.3, 3000), 3)[:, None]
    )


@pytest.mark.parametrize("shape", ["even", "clustered with a hot vector"])
def test_recall_against_brute_force(spark, shape):
    vectors = generate_vectors(shape)
    df = embeddings(spark, vectors)
    settings = SearchSettings(
        audit_queries=60, training_rows=1000, shard_rows=700, task_queries=100
    )
    result = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20, settings)
    actual = result.neighbours.toPandas().sort_values("rank")
    assert result.probed_lists < result.lists

    hits = 0
    for query in range(0, 3000, 20):
        top_k, products = actual[actual.query_id == query], (
            vectors * vectors[query]
        ).sum(axis=1)
        products[query] = -np.inf
        assert top_k["rank"].tolist() == list(range(1, 21))
        assert top_k.score.to_numpy() == pytest.approx(
            products[top_k.vec_id], rel=1e-12
        )
        assert top_k.vec_id.tolist() == sorted(
            top_k.vec_id, key=lambda i: (-products[i], i)
        )
        hits += np.isin(top_k.vec_id, np.argsort(-products, kind="stable")[:20]).sum()
    assert hits / len(actual) >= 0.9
    assert result.recall() == pytest.approx(hits / len(actual), abs=0.05)


def test_returns_all_valid_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 0.0],
        [5.0, 5.0],
    ]
    vectors = [*invalid, [1.0, 0.0], [2.0], [2.0, 9.0], [2.0, 9.0], [-1.0, 0.0]]
    df = embeddings(spark, vectors, [*range(6), None, 10, 13, 12, 12, 11])
    result_df = find_nearest_neighbours(df, df.filter("vec_id <= 10"), k=20).neighbours
    assert result_df.dtypes[:2] == [("query_id", "bigint"), ("rank", "int")]
    expected = [(10, 1, 12, 2), (10, 2, 12, 2), (10, 3, 13, 2), (10, 4, 11, -1)]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_returns_no_neighbours_without_candidates(spark, vectors):
    df = embeddings(spark, vectors)
    assert find_nearest_neighbours(df, df).neighbours.collect() == []


def test_prunes_distant_candidates_before_reading_later_dimensions():
    rng = np.random.default_rng(3)
    vectors = normalize_rows(rng.normal(size=(2000, 64)))
    vectors[:50] = normalize_rows(vectors[0] + rng.normal(0, 0.03, (50, 64)))
    blocks = ColumnBlocks(vectors @ random_rotation(64))
    read_counts = []

    class SpyArray(np.ndarray):
        def take(self, indices, axis):
            read_counts.append(len(indices))
            return np.asarray(self).take(indices, axis)

    blocks.parts[-1] = blocks.parts[-1].view(SpyArray)
    thresholds = np.full(2000, 0.85)
    _, rows, products = scan_with_pruning(
        blocks, np.array([0]), thresholds, blocks, slice(0, 2000)
    )
    assert rows.tolist() == list(range(50))
    assert products == pytest.approx(vectors[:50] @ vectors[0])
    assert max(read_counts) < 100


def test_avoids_per_pair_block_copies_while_most_pairs_are_unpruned():
    blocks = ColumnBlocks(generate_vectors("even")[:100])

    class NoCopyArray(np.ndarray):
        def take(self, indices, axis):
            pytest.fail(f"a block was copied for {len(indices)} pairs")

    blocks.parts[1:] = [part.view(NoCopyArray) for part in blocks.parts[1:]]
    query, _, _ = scan_with_pruning(
        blocks, np.arange(100), np.full(100, -0.2), blocks, slice(0, 100)
    )
    assert len(query) > 100 * 100 / 2


@pytest.mark.parametrize("bar", [-np.inf, -0.2, 0.0, 0.3, 0.9, 2.0])
def test_keeps_only_pairs_within_distance_bound_after_every_block(monkeypatch, bar):
    # A bound this strict also prunes pairs that would qualify once all dimensions are read.
    monkeypatch.setattr(dimension_scan, "SIGNIFICANCE", 0.5)
    vectors = generate_vectors("even")[:300]
    query_ids = np.arange(0, 100, 3)
    blocks = ColumnBlocks(vectors)
    query, row, products = scan_with_pruning(
        blocks, query_ids, np.full(300, bar), blocks, slice(100, 300)
    )

    distances = ((vectors[query_ids, None] - vectors[100:]) ** 2).cumsum(axis=2)
    within_bound = [
        distances[:, :, dims - 1]
        <= dimension_scan._distance_share_upper_bound(dims, 40) * (2 - 2 * bar)
        for dims in (16, 32, 40)
    ]
    expected = [
        (query_ids[i], 100 + j) for i, j in np.argwhere(np.all(within_bound, axis=0))
    ]
    assert list(zip(query, row)) == expected
    assert products == pytest.approx((vectors[query] * vectors[row]).sum(axis=1))


def test_computes_exact_scores_only_for_top_k_candidates(monkeypatch):
    vectors = generate_vectors("even")[:500]
    ids = np.arange(500)
    candidates = pa.table(
        {"vec_id": ids, "embedding": vectors.tolist(), "list": ids * 0}
    )
    query_table = pa.table(
        {"query": ids[:10], "query_id": ids[:10], "embedding": vectors[:10].tolist()}
    )
    index = neighbours._InvertedLists(vectors[:1], np.array([500]), shard_rows=500)
    original_exact = neighbours._exact
    scored_rows = []

    def spy_exact(queries, query, vectors, row):
        scored_rows.extend(row)
        return original_exact(queries, query, vectors, row)

    monkeypatch.setattr(neighbours, "_exact", spy_exact)
    actual = neighbours._scan_shard(query_table, candidates, index, probes=1, k=5)
    expected = np.argsort(-vectors[:10] @ vectors.T, axis=1)[:, 1:6]
    assert actual["vec_id"].to_pylist() == expected.ravel().tolist()
    assert len(scored_rows) == 10 * 5


@pytest.mark.parametrize(
    ("probes", "k", "expected"),
    [
        (1, 1, [1]),
        (1, 2, [1, 2, 3]),
        (2, 1, [1, 2]),
        (1, 5, [0, 1, 2, 3]),
        (4, 1, [0, 1, 2, 3]),
    ],
)
def test_probes_tied_lists_in_order_until_enough_candidates(probes, k, expected):
    centroids = np.array([[0.0, 1.0], [1.0, 0.0], [1.0, 0.0], [1.0, 0.0]])
    index = neighbours._InvertedLists(centroids, np.array([9, 2, 0, 3]), shard_rows=100)
    assert (
        np.flatnonzero(index.probed(np.array([[2.0, 0.0]]), probes, k)).tolist()
        == expected
    )


def test_breaks_ties_at_rank_k_by_smallest_id_with_duplicate_rows(spark):
    # All candidates score 1, but their rotated dot products differ due to rounding.
    ids = [0, 0, None, 1, *range(60, 0, -1)]
    vectors = [[1.0, 0.0, 0.0]] * 3 + [[1.0, vec_id / 1e3, 0.7] for vec_id in ids[3:]]
    df = embeddings(spark, vectors, ids)
    result = find_nearest_neighbours(
        df, df.filter("vec_id = 0"), 3, SearchSettings(max_lists=1)
    )
    expected = [(0, 1, 1, 1.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]
    assert sorted(result.neighbours.collect()) == sorted(2 * expected)


def test_training_sample_shuffle_does_not_grow_with_task_count(spark, tmp_path):
    vector = array(sin("id"), cos("id")).alias("embedding")
    df = spark.range(4000, numPartitions=8).select(col("id").alias("vec_id"), vector)
    with recorded_tasks(spark, tmp_path) as tasks:
        neighbours._build_index(df, 4000, 2, SearchSettings(training_rows=500))
    assert 500 <= max(task.rows_shuffled for task in tasks) < 2 * 500


@pytest.mark.parametrize("distinct", [1, 3, 500, 1000])
def test_sample_selects_smallest_hashes_regardless_of_duplicates(spark, distinct):
    ids = [i % distinct for i in range(1000)]
    df = embeddings(spark, [[1.0, float(i)] for i in ids], ids).select(
        "vec_id", "embedding"
    )
    expected = df.orderBy(xxhash64("vec_id", "embedding")).limit(50).toArrow()
    assert neighbours._sample_by_hash(df, 1000, 50).equals(expected)
