import math

import numpy as np

from cabledger.llm import hnsw
from cabledger.llm.embedding_duplicates import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    find_embedding_duplicates,
)
from cabledger.llm.vectors import normalize_rows
from tests.llm.support import embeddings, find_component_roots


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(900, 32)))
    angles = np.arange(12)[:, None] * 0.25
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:200]
            + rng.normal(0, 0.057, (200, 32)),  # pairs near the threshold
            base_vectors[200]
            + rng.normal(0, 0.03, (500, 32)),  # cluster with a third of all rows
            np.tile(base_vectors[201], (20, 1)),
            base_vectors[201:204] * 1e6,
            np.cos(angles) * np.eye(32)[0]
            + np.sin(angles) * np.eye(32)[1],  # transitive chain
        ]
    )
    vectors = rng.permutation(vectors)
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    roots = find_component_roots(adjacency)
    link_counts = adjacency.sum(axis=1) - 1
    result_df = find_embedding_duplicates(embeddings(spark, vectors), shard_rows=450)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(result_df.collect()) == [
        (i, link_counts[i], root, i == root) for i, root in enumerate(roots)
    ]


def test_links_duplicates_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    vectors = [
        *invalid_vectors,
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300],
        [0.0, 1.0],
        [0.0, 1.0],
    ]
    actual = find_embedding_duplicates(
        embeddings(spark, vectors, [*range(7), 8, 8, 9, None, 10])
    ).collect()
    expected = [(i, 0, i, True) for i in [*range(7), None, 10]]
    expected += [(8, 2, 8, True), (8, 2, 8, True), (9, 2, 8, False)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []


def test_tuning_widens_beam_to_reach_target_recall_on_degraded_graph():
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.normal(size=(1500, 48)))
    queries = normalize_rows(vectors + rng.normal(0, 0.03, vectors.shape))
    graph = hnsw.Graph.build(vectors, follow_from=0.95)
    assert [len(layer) for layer in graph.layers] == [1500, 93, 5]
    assert tune_beam_width(graph, queries, 0.95, 0.98) == INITIAL_BEAM_WIDTH

    # The second round of edge removal leaves many nodes unreachable at any beam width.
    for is_navigable in (True, False):
        graph.layers[0][rng.random(graph.layers[0].shape) < 0.65] = -1
        beam_width = tune_beam_width(graph, queries, 0.95, 0.98)
        assert (
            beam_width > INITIAL_BEAM_WIDTH
            and (beam_width <= hnsw.MAX_BEAM_WIDTH) == is_navigable
        )
        assert (
            sum(
                len(matches)
                for _, matches in graph.search(queries[600:900], beam_width, 0.95)
            )
            >= 285
        )


def test_large_duplicate_cluster_does_not_degrade_recall():
    rng = np.random.default_rng(6)
    vectors = normalize_rows(rng.normal(size=(3000, 48)))
    vectors[::3] = normalize_rows(vectors[0] + rng.normal(0, 0.01, (1000, 48)))
    graph = hnsw.Graph.build(vectors, follow_from=0.95)
    assert set(graph.leaders[::3]) == {0}
    assert tune_beam_width(graph, vectors, 0.95, 0.99) == INITIAL_BEAM_WIDTH


def test_search_finds_cluster_member_via_its_leader():
    angles = np.array([0.0, 0.3, 0.6])
    *indexed_vectors, query = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = hnsw.Graph.build(np.array(indexed_vectors), follow_from=0.95)
    assert graph.leaders.tolist() == [0, 0]
    assert next(graph.search(query[None], INITIAL_BEAM_WIDTH, 0.95)).tolist() == [
        [0],
        [0],
    ]
