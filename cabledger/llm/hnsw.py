"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Based on Malkov and Yashunin, with inserts and searches batched for numpy vectorization.
Vectors must be in random order, so that layer ``l`` can hold the first ``n / DEGREE**l``.
Each layer is a matrix with one adjacency list per node, padded with -1.

A large cluster of near-duplicates would saturate any beam that reaches it. To avoid this, a vector
very close to an earlier one gets no edges. As in leader-follower clustering, it becomes a follower
of the earlier vector and is retrieved through that leader.
"""

from collections.abc import Iterator

import numpy as np

from cabledger.llm.vectors import row_blocks

DEGREE = 16
MAX_DEGREE = 2 * DEGREE
MAX_BEAM_WIDTH = 256

_BUILD_BEAM_WIDTH = 48
_DESCENT_BEAM_WIDTH = 4
_BEAM_PER_EXPANSION = 16
_SEARCH_BATCH_SIZE = 256


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from the bottom up."""
    sizes = [num_nodes]
    while sizes[-1] > MAX_DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    return sizes


class Graph:
    """HNSW index holding vectors, layers (bottom up) and each vector's leader (possibly itself)."""

    def __init__(
        self, vectors: np.ndarray, layers: list[np.ndarray], leaders: np.ndarray
    ):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers
        self.leaders = leaders

    @classmethod
    def build(cls, vectors: np.ndarray, follow_from: float) -> "Graph":
        """Build the graph by inserting vectors in batches of increasing size.

        ``follow_from`` is the minimum cosine at which a vector becomes a follower of another.
        """
        layers = [
            np.full((size, MAX_DEGREE), -1, np.int32)
            for size in layer_sizes(len(vectors))
        ]
        graph = cls(vectors, layers, np.arange(len(vectors)))
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + _SEARCH_BATCH_SIZE, len(vectors)),
            )
            graph._insert(batch, follow_from)
            num_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query, node) pairs whose node or a follower may reach ``min_cosine``.

        Above ``MAX_BEAM_WIDTH``, fall back to brute force, which is cheaper and finds every match.
        """
        thresholds = self._bars(min_cosine)
        for rows in row_blocks(len(queries), _SEARCH_BATCH_SIZE):
            block = queries[rows].astype(np.float32)
            if beam_width > MAX_BEAM_WIDTH:
                query_idx, match_idx = np.nonzero(block @ self.vectors.T >= thresholds)
            else:
                nodes, cosines = self._entry(block)
                for level in reversed(range(len(self.layers))):
                    width = _DESCENT_BEAM_WIDTH if level else beam_width
                    nodes, cosines = self._walk(
                        block, nodes, cosines, self.layers[level], width
                    )
                is_match = cosines >= thresholds[nodes]
                query_idx = np.nonzero(is_match)[0]
                match_idx = nodes[is_match]
            yield np.stack([query_idx + rows.start, match_idx])

    def _bars(self, min_cosine: float) -> np.ndarray:
        """Return per-node thresholds: ``min_cosine`` relaxed by the farthest follower's angle."""
        followers = np.flatnonzero(self.leaders != np.arange(len(self.leaders)))
        cosines = (self.vectors[followers] * self.vectors[self.leaders[followers]]).sum(
            axis=1
        )
        max_angles = np.zeros(len(self.leaders))
        np.maximum.at(
            max_angles, self.leaders[followers], np.arccos(np.clip(cosines, -1, 1))
        )
        thresholds = np.cos(
            np.minimum(np.arccos(max(min_cosine, -1)) + max_angles, np.pi)
        )
        thresholds[followers] = np.inf
        return thresholds

    def _entry(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros((len(queries), 1), np.int32), queries @ self.vectors[:1].T

    def _walk(
        self,
        queries: np.ndarray,
        nodes: np.ndarray,
        cosines: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, best nodes first, until the whole beam is expanded."""
        padding = ((0, 0), (0, max(0, beam_width - nodes.shape[1])))
        nodes = np.pad(nodes[:, :beam_width], padding, constant_values=-1)
        cosines = np.pad(cosines[:, :beam_width], padding, constant_values=-np.inf)
        unexpanded = nodes >= 0
        # The padding value -1 indexes the extra column, which is marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[np.arange(len(queries))[:, None], nodes] = visited[:, -1] = True

        while (active := np.flatnonzero(unexpanded.any(axis=1))).size:
            expansions = range(0, beam_width, _BEAM_PER_EXPANSION)
            candidates = np.hstack(
                [
                    self._expand(layer, nodes, unexpanded, visited, active)
                    for _ in expansions
                ]
            )
            candidate_cosines = (
                self.vectors.take(candidates, axis=0) @ queries[active, :, None]
            )[:, :, 0]
            candidate_cosines[candidates < 0] = -np.inf
            best = np.argsort(-np.hstack([cosines[active], candidate_cosines]), axis=1)[
                :, :beam_width
            ]
            for current, new in (
                (nodes, candidates),
                (cosines, candidate_cosines),
                (unexpanded, candidates >= 0),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), best, axis=1
                )
        return nodes, cosines

    @staticmethod
    def _expand(
        layer: np.ndarray,
        nodes: np.ndarray,
        unexpanded: np.ndarray,
        visited: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Mark each row's best unexpanded node as expanded and return its unvisited neighbours."""
        best = unexpanded[rows].argmax(axis=1)
        unexpanded[rows, best] = False
        neighbours = layer[nodes[rows, best]]
        was_visited = visited[rows[:, None], neighbours]
        visited[rows[:, None], neighbours] = True
        return np.where(was_visited, -1, neighbours)

    def _insert(self, batch: np.ndarray, follow_from: float) -> None:
        queries = self.vectors[batch]
        nearest_by_layer = []
        nodes, cosines = self._entry(queries)
        for layer in reversed(self.layers):
            beam_width = (
                _BUILD_BEAM_WIDTH if batch[0] < len(layer) else _DESCENT_BEAM_WIDTH
            )
            nodes, cosines = self._walk(queries, nodes, cosines, layer, beam_width)
            nearest_by_layer.append(nodes)

        # Vectors in the same batch are not in the graph yet, so compare them directly.
        batch_cosines = queries @ queries.T
        is_leader = cosines[:, 0] < follow_from
        self.leaders[batch[~is_leader]] = nodes[~is_leader, 0]
        is_later_duplicate = np.triu(batch_cosines >= follow_from, 1)
        for i in np.flatnonzero(is_later_duplicate.any(axis=1)):
            is_follower = is_later_duplicate[i] & is_leader & is_leader[i]
            self.leaders[batch[is_follower]], is_leader[is_follower] = batch[i], False

        for layer, nearest in zip(reversed(self.layers), nearest_by_layer, strict=True):
            if (rows := np.flatnonzero(is_leader & (batch < len(layer)))).size:
                new_nodes = batch[rows]
                peers = new_nodes[
                    np.argsort(-batch_cosines[np.ix_(rows, rows)], axis=1)[
                        :, : DEGREE // 2
                    ]
                ]
                peers[peers == new_nodes[:, None]] = -1
                selected = self._diverse(
                    new_nodes, np.hstack([nearest[rows], peers]), DEGREE
                )
                layer[new_nodes, :DEGREE] = selected
                self._link_back(
                    layer,
                    selected[selected >= 0],
                    new_nodes[np.nonzero(selected >= 0)[0]],
                )

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse edges from targets to new nodes, and prune adjacency lists that overflow."""
        order = np.argsort(targets, kind="stable")
        nodes, starts, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        rows = np.repeat(np.arange(len(nodes)), counts)
        new_neighbours = np.full((len(nodes), counts.max()), -1, np.int32)
        new_neighbours[rows, np.arange(len(order)) - starts[rows]] = new_nodes[order]
        adjacency_lists = -np.sort(-np.hstack([layer[nodes], new_neighbours]), axis=1)
        overflows = adjacency_lists[:, MAX_DEGREE] >= 0
        layer[nodes] = adjacency_lists[:, :MAX_DEGREE]
        layer[nodes[overflows]] = self._diverse(
            nodes[overflows], adjacency_lists[overflows], MAX_DEGREE
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` neighbours per node with the HNSW selection heuristic.

        Take candidates nearest first, skipping any closer to a selected neighbour than to the node.
        """
        cosines = (self.vectors[candidates] @ self.vectors[nodes, :, None])[:, :, 0]
        candidates = np.take_along_axis(
            candidates, np.argsort(-cosines, axis=1), axis=1
        )
        candidate_vectors = self.vectors[candidates]
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > -np.sort(-cosines, axis=1)[:, None, :]
        )
        is_selected = candidates >= 0
        for i in range(candidates.shape[1]):
            is_selected[:, i + 1 :] &= ~(
                occludes[:, i, i + 1 :] & is_selected[:, i, None]
            )
        selected_idx = np.argsort(~is_selected, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(
            np.where(is_selected, candidates, -1), selected_idx, axis=1
        )
