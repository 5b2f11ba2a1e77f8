"""Vectorized segmentation lattices for batches of words over a subword vocabulary."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cabledger.llm.text import segment_sums

# Sentinel that follows the last byte of a word. It never occurs in a piece.
_END_OF_WORD = 256

# The algorithms take one step per byte of the longest word, so longer words are split into chunks.
MAX_WORD_BYTES = 256


class PieceTrie:
    """Array-backed byte trie of vocabulary pieces. Every single byte is added as a piece."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        nodes = {b"": 0}
        transitions = [-1]  # transitions[n] is the transition into node n
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(transitions)
                    transitions.append(
                        _transition_index(nodes[piece[: end - 1]], piece[end - 1])
                    )
        self.steps = pd.Index(transitions)
        self.piece_at = np.full(len(transitions), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )


class _Arcs(NamedTuple):
    """Piece occurrences with the same length and the same end offset within their words."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    length: int


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space.

    A word of n bytes has n + 2 states, from before the leading space to after the last byte, and
    one arc per piece occurrence. States are numbered in depth-major order, so that each step of
    the algorithms accesses contiguous memory. Probabilities are stored in log space.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        chunks, self._word_bounds = _split_long_words(words)
        state_counts = np.fromiter(map(len, chunks), np.intp, len(chunks)) + 2
        symbols = np.frombuffer(b" " + b"  ".join(chunks) + b" ", np.uint8).astype(
            np.int16
        )
        symbols[state_counts.cumsum() - 1] = _END_OF_WORD

        longest_first = np.argsort(-state_counts)
        words_per_depth = len(state_counts) - np.bincount(state_counts).cumsum()
        self._depth_starts = np.append(0, words_per_depth.cumsum())
        self._firsts = longest_first.argsort()
        self._lasts = self._depth_starts[state_counts - 1] + self._firsts
        states = np.arange(self._depth_starts[-1])
        depths = np.repeat(np.arange(len(words_per_depth)), words_per_depth)
        word_starts = (state_counts.cumsum() - state_counts)[longest_first]
        next_symbol = symbols[word_starts[states - self._depth_starts[depths]] + depths]
        self._arcs = self._find_arcs(
            next_symbol, states + words_per_depth[depths], trie
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalized over all segmentations.

        ``log_probs`` has one row per piece and one column per model.
        """
        return segment_sums(self._forward(log_probs)[self._lasts], self._word_bounds)

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return expected piece counts under one model, using ``weights`` as word frequencies."""
        forward = self._forward(log_probs)
        backward = np.full_like(forward, -np.inf)
        backward[self._lasts] = np.log(weights.repeat(np.diff(self._word_bounds)))
        backward[self._lasts] -= forward[self._lasts]
        counts = np.zeros(len(log_probs))
        for starts, ends, pieces, _ in reversed(self._arcs):
            suffix_scores = log_probs[pieces] + backward[ends]
            backward[starts] = _log_add_exp(backward[starts], suffix_scores)
            np.add.at(counts, pieces, np.exp(forward[starts] + suffix_scores))
        return counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        model_shape = log_probs.shape[1:]
        forward = np.zeros((self._depth_starts[-1], *model_shape), log_probs.dtype)
        # Viewing each state's row as one opaque value makes writes several times faster.
        row_dtype = np.dtype((np.void, log_probs[0].nbytes))
        for starts, ends, pieces, length in self._arcs:
            prefix_scores = forward.take(starts, axis=0) + log_probs.take(
                pieces, axis=0
            )
            if length > 1:  # the single-byte arc comes first and initializes the state
                prefix_scores = _log_add_exp(forward.take(ends, axis=0), prefix_scores)
            forward.view(row_dtype).put(ends, prefix_scores.view(row_dtype))
        return forward

    def _find_arcs(
        self, next_symbol: np.ndarray, next_state: np.ndarray, trie: PieceTrie
    ) -> list[_Arcs]:
        """Traverse the trie from all states at once and return the arcs sorted by end offset."""
        starts = ends = np.arange(len(next_state))
        nodes = np.zeros_like(starts)
        length = 0
        arc_groups = {}
        while len(starts):
            nodes = trie.steps.get_indexer(_transition_index(nodes, next_symbol[ends]))
            active = np.flatnonzero(nodes >= 0)
            starts = starts[active]
            ends = next_state[ends[active]]
            nodes = nodes[active]
            length += 1
            pieces = trie.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            arcs = starts[matches], ends[matches], pieces[matches]
            depth_bounds = arcs[0].searchsorted(self._depth_starts)
            for depth in np.flatnonzero(np.diff(depth_bounds)).tolist():
                depth_slice = slice(depth_bounds[depth], depth_bounds[depth + 1])
                arc_groups[depth + length, length] = _Arcs(
                    *(field[depth_slice] for field in arcs), length
                )
        return [arc_groups[key] for key in sorted(arc_groups)]


def _split_long_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words as byte chunks of bounded length, and each word's offset into the chunks."""
    words = words.cast(pa.large_binary())
    chunk_counts = (pc.binary_length(words).to_numpy() - 1) // MAX_WORD_BYTES + 1
    chunks = words.to_numpy(zero_copy_only=False).repeat(chunk_counts)
    bounds = np.append(0, chunk_counts.cumsum())
    for word_idx in np.flatnonzero(chunk_counts > 1):
        for i, chunk_idx in enumerate(range(bounds[word_idx], bounds[word_idx + 1])):
            chunks[chunk_idx] = chunks[chunk_idx][
                i * MAX_WORD_BYTES : (i + 1) * MAX_WORD_BYTES
            ]
    return chunks, bounds


def _transition_index(
    node: np.ndarray | int, symbol: np.ndarray | int
) -> np.ndarray | int:
    return node * (_END_OF_WORD + 1) + symbol


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using operations that NumPy vectorizes. ``b`` must be finite."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.abs(a - b)))
