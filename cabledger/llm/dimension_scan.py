"""Scan a list of vectors in blocks of dimensions, pruning unlikely candidates early.

After a random rotation, the first ``d`` of ``D`` coordinates contribute about ``d / D`` of any
squared distance. A partial distance thus tests the hypothesis that a candidate is within range
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search"). For inner products, ``x``
scores at least ``s`` for ``q`` if and only if ``|q - x|^2 <= |q|^2 + |x|^2 - 2 s``.
"""

import numpy as np

from cabledger.llm.vectors import row_blocks

BLOCK_DIMENSIONS = 16
# A candidate is pruned once its partial distance is this many standard errors too large.
SIGNIFICANCE = 3.5

# Small enough that the blocks copied for a batch of pairs fit in the CPU cache.
_PAIR_BATCH_SIZE = 2048


def random_rotation(dimensions: int) -> np.ndarray:
    """Return a random orthogonal matrix, using a fixed seed for reproducibility."""
    return np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    ).Q


class ColumnBlocks:
    """Rotated vectors split into blocks of dimensions, with cumulative squared norms per block."""

    def __init__(self, rotated: np.ndarray):
        self.spans = row_blocks(rotated.shape[1], BLOCK_DIMENSIONS)
        self.parts = [np.ascontiguousarray(rotated[:, span]) for span in self.spans]
        self.squares = np.cumsum(
            [(part * part).sum(axis=1) for part in self.parts], axis=0
        )


def scan_with_pruning(
    queries: ColumnBlocks,
    active_queries: np.ndarray,
    thresholds: np.ndarray,
    listed: ColumnBlocks,
    rows: slice,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, row index, inner product) for pairs that meet the query's threshold.

    Pairs are tested after each block and pruned on their first failure. While most remain active,
    each block is one dense matrix product. Later blocks are read only for the remaining pairs.
    """
    dimensions = listed.spans[-1].stop

    def compute_pruning_bound(
        block: int, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return the minimum partial inner product a pair needs after this block."""
        # Rearrange "partial distance <= share * allowed distance" into query and row terms.
        share = _distance_share_upper_bound(listed.spans[block].stop, dimensions)
        query_terms = (
            queries.squares[block]
            - share * queries.squares[-1]
            + 2 * share * thresholds
        )
        row_terms = listed.squares[block, rows] - share * listed.squares[-1, rows]
        return (query_terms / 2)[query_idx] + (row_terms / 2)[row_idx - rows.start]

    candidate_rows = np.arange(rows.start, rows.stop)
    products = queries.parts[0][active_queries] @ listed.parts[0][rows].T
    active_mask = products >= compute_pruning_bound(
        0, active_queries[:, None], candidate_rows
    )
    next_block = 1
    while (
        next_block < len(listed.spans)
        and 2 * np.count_nonzero(active_mask) > active_mask.size
    ):
        products += (
            queries.parts[next_block][active_queries] @ listed.parts[next_block][rows].T
        )
        active_mask &= products >= compute_pruning_bound(
            next_block, active_queries[:, None], candidate_rows
        )
        next_block += 1

    active_pairs = np.flatnonzero(active_mask)
    query_idx, row_idx = np.divmod(active_pairs, len(candidate_rows))
    query_idx, row_idx, products = (
        active_queries[query_idx],
        candidate_rows[row_idx],
        products.take(active_pairs),
    )
    for block in range(next_block, len(listed.spans)):
        for batch in row_blocks(len(products), _PAIR_BATCH_SIZE):
            left = queries.parts[block].take(query_idx[batch], axis=0)
            right = listed.parts[block].take(row_idx[batch], axis=0)
            products[batch] += np.einsum("ij,ij->i", left, right)
        active_pairs = np.flatnonzero(
            products >= compute_pruning_bound(block, query_idx, row_idx)
        )
        query_idx, row_idx, products = (
            query_idx[active_pairs],
            row_idx[active_pairs],
            products[active_pairs],
        )
    return query_idx, row_idx, products


def _distance_share_upper_bound(seen: int, dimensions: int) -> float:
    """Return an upper confidence bound on the share of squared distance in ``seen`` dimensions."""
    share = seen / dimensions
    return min(1.0, share * (1 + SIGNIFICANCE * np.sqrt((1 - share) / (2 * seen))) ** 2)
