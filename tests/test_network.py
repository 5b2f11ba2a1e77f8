"""Validate the graph algorithms against brute-force implementations on dense matrices."""

from datetime import timedelta

import numpy as np
import pytest

from cabledger.network import queries
from cabledger.network.catchments import catchments
from cabledger.network.communities import communities
from cabledger.network.flow_rank import flow_rank
from cabledger.network.travel_times import travel_times
from cabledger.plain_sql import expand_includes
from tests.support.comparison import assert_same_rows, fetch_sql_rows
from tests.support.trips import clean_rows, make_trip, values

pytestmark = pytest.mark.usefixtures("fully_spread")


def read_durations_by_route(data_dir, table="trips_raw"):
    """Return the sorted durations of clean trips, keyed by (origin, destination)."""
    sql = f"""
        SELECT pulocationid, dolocationid, list_sort(list(${{duration}})) FROM {table}
        WHERE ${{is_clean}} AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY ALL"""
    return {row[:2]: row[2] for row in fetch_sql_rows(expand_includes(sql), data_dir)}


def to_adjacency_matrix(routes, ids=None):
    ids = ids or sorted({location for route in routes for location in route})
    matrix = np.zeros((len(ids), len(ids)))
    for (origin, destination), durations in routes.items():
        matrix[ids.index(origin), ids.index(destination)] = len(durations)
    return ids, matrix


def exclude_self_loops(routes):
    return {
        route: durations for route, durations in routes.items() if route[0] != route[1]
    }


def create_trips_for_routes(spark, routes):
    return clean_rows(
        spark, [make_trip(origin=src, destination=dst) for src, dst in routes]
    )


def test_flow_rank_matches_exact_pagerank(spark, any_folder):
    ids, adjacency = to_adjacency_matrix(read_durations_by_route(any_folder))
    out_degree = adjacency.sum(axis=1)
    transitions = 0.85 * adjacency / np.maximum(out_degree, 1)[:, None]
    scores = np.linalg.solve(np.eye(len(ids)) - transitions.T, np.ones(len(ids)))
    expected = zip(
        ids,
        scores / scores.sum(),
        map(int, out_degree),
        map(int, adjacency.sum(axis=0)),
    )
    assert_same_rows(queries.zone_flow_rank(spark, any_folder).collect(), expected)


def test_flow_rank_converges_on_two_node_cycle(spark):
    scores = values(
        flow_rank(create_trips_for_routes(spark, [(1, 2), (2, 1), (3, 1)])),
        "location_id",
        "score",
    )
    assert_same_rows(scores, [(1, 18 / 37), (2, 343 / 740), (3, 0.05)])


def test_travel_times_match_floyd_warshall(spark, any_folder):
    routes = exclude_self_loops(read_durations_by_route(any_folder))
    frequent_routes = {
        route: times for route, times in routes.items() if len(times) >= 3
    }
    edge_weights = {
        route: times[(len(times) - 1) // 2] for route, times in frequent_routes.items()
    }
    ids, _ = to_adjacency_matrix(routes)
    cost = np.full((len(ids), len(ids)), np.inf)
    for (origin, destination), minutes in edge_weights.items():
        cost[ids.index(origin), ids.index(destination)] = minutes * 1000 + 1
    for k in range(len(ids)):
        cost = np.minimum(cost, cost[:, [k]] + cost[[k], :])
    expected = [
        (
            ids[i],
            ids[j],
            *divmod(int(cost[i, j]), 1000),
            edge_weights.get((ids[i], ids[j])),
        )
        for i, j in np.argwhere(np.isfinite(cost))
        if i != j
    ]
    assert_same_rows(queries.zone_travel_times(spark, any_folder).collect(), expected)


def test_travel_times_prefer_zero_weight_path_over_slower_direct_edge(spark):
    hops = [
        make_trip("08:00", timedelta(seconds=5), origin=n, destination=n + 1)
        for n in range(7)
    ]
    result_df = travel_times(
        clean_rows(spark, [*hops, make_trip(origin=0, destination=7)] * 3)
    )
    assert result_df.filter("origin_id = 0 AND destination_id = 7").collect() == [
        (0, 7, 0, 7, 30)
    ]


def test_catchments_span_long_chains_and_cycles(spark):
    chain = [(n, n + 1) for n in range(40)]
    cycle_with_tail = [(100 + n, 100 + (n + 1) % 7) for n in range(7)] + [(50, 103)]
    result_df = catchments(
        create_trips_for_routes(spark, [*chain, *cycle_with_tail, (60, 60)])
    )
    assert set(values(result_df, "catchment_id", "catchment_size")) == {
        (0, 41),
        (50, 8),
    }


def test_matrix_balancing_matches_iterative_proportional_fitting(spark, any_folder):
    base_routes = read_durations_by_route(any_folder)
    new_routes = read_durations_by_route(any_folder, "trip_file_jan")
    ids, _ = to_adjacency_matrix(base_routes | new_routes)
    matrix, target = (
        to_adjacency_matrix(base_routes, ids)[1],
        to_adjacency_matrix(new_routes, ids)[1],
    )
    for axis in (1, 0) * 20:
        sums = matrix.sum(axis=axis, keepdims=True)
        matrix = (
            matrix / np.where(sums > 0, sums, 1) * target.sum(axis=axis, keepdims=True)
        )
    expected = [
        (a, b, len(base_routes[a, b]), matrix[ids.index(a), ids.index(b)])
        for a, b in base_routes
    ]
    assert_same_rows(
        queries.route_matrix_balancing(spark, any_folder).collect(), expected
    )


def test_no_node_move_or_community_merge_improves_modularity(spark, any_folder):
    ids, adjacency = to_adjacency_matrix(
        exclude_self_loops(read_durations_by_route(any_folder))
    )
    assignments = values(queries.zone_communities(spark, any_folder), "*")
    assert [row[0] for row in assignments] == ids
    if not ids:
        return
    weights = (adjacency + adjacency.T) / (2 * adjacency.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    ids, labels = np.array(ids), np.array([row[1] for row in assignments])
    actual_modularity = compute_modularity(labels)
    assert [row[2] for row in assignments] == pytest.approx(
        [actual_modularity] * len(ids), abs=1e-12
    )
    assert assignments[0][2] >= 0
    for target in set(labels):
        assert ids[labels == target].min() == target
        for move_mask in [
            *(ids == location for location in ids),
            *(labels == c for c in set(labels)),
        ]:
            assert (
                compute_modularity(np.where(move_mask, target, labels))
                <= actual_modularity + 0.001
            )


def test_detects_communities_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    clique_edges = [
        (a, b) for clique in cliques for a in clique for b in clique if a < b
    ]
    result_df = communities(
        create_trips_for_routes(
            spark, [*clique_edges, (5, 10), (15, 20), (25, 30), (35, 0)]
        )
    )
    expected = [(location, clique[0]) for clique in cliques for location in clique]
    assert values(result_df, "location_id", "community_id") == expected
