"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "MinHash in LogLog space").

The leading bits of a hash select its bucket. Each bucket's minimum hash is stored in a one-byte
floating-point register: its leading-zero count and the mantissa bits after the first set bit.
"""

import numpy as np

BUCKET_BITS = 8
ZERO_COUNT_BITS = 4
MANTISSA_BITS = 4
BUCKETS = 1 << BUCKET_BITS

_MAX_LEADING_ZEROS = (1 << ZERO_COUNT_BITS) - 1
_MANTISSAS = 1 << MANTISSA_BITS
_SIZE_BUCKETS_PER_DOUBLING = 2

# Entry (i, j) is the rank of bucket j as a source for bucket i's register; the lowest is preferred.
_DENSIFICATION_ORDER = (
    (np.random.default_rng(0).random((BUCKETS, BUCKETS)) - np.eye(BUCKETS))
    .argsort()
    .argsort()
    .astype(np.uint8)
)


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Return the sketch registers for a sorted, non-empty set of hashes.

    Each empty bucket copies the first non-empty one in its own fixed random order (Shrivastava's
    densification), so the registers of short texts match as often as those of long texts.
    """
    buckets = hashes >> np.uint64(64 - BUCKET_BITS)
    is_bucket_min = np.concatenate([[True], buckets[1:] != buckets[:-1]])
    bits = (hashes[is_bucket_min] >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)
    leading_zeros = np.minimum(32 - np.frexp(bits)[1], _MAX_LEADING_ZEROS)
    skipped_bits = np.minimum(leading_zeros + 1, _MAX_LEADING_ZEROS)
    mantissas = (bits >> (32 - skipped_bits - MANTISSA_BITS)) % _MANTISSAS
    registers = (leading_zeros * _MANTISSAS + mantissas).astype(np.uint8)
    return registers[_DENSIFICATION_ORDER[:, buckets[is_bucket_min]].argmin(axis=1)]


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one sketch to others, correcting for random collisions."""
    match_rate = (other_registers == registers).sum(axis=1) / BUCKETS
    collision_rate = _COLLISION_PROBABILITIES[
        _size_bucket(size), _size_bucket(other_sizes)
    ]
    return (match_rate - collision_rate) / (1 - collision_rate)


def _size_bucket(size: np.ndarray | int) -> np.ndarray:
    return np.rint(np.log2(size) * _SIZE_BUCKETS_PER_DOUBLING).astype(np.intp)


def _compute_collision_probabilities() -> np.ndarray:
    """Return the probability that distinct hashes share a register value, per pair of set sizes."""
    leading_zeros, mantissas = np.divmod(
        np.arange((_MAX_LEADING_ZEROS + 1) * _MANTISSAS), _MANTISSAS
    )
    width = 0.5 ** np.minimum(leading_zeros + 1, _MAX_LEADING_ZEROS) / _MANTISSAS
    lower_bound = width * (
        mantissas + _MANTISSAS * (leading_zeros < _MAX_LEADING_ZEROS)
    )
    sizes = 2 ** (
        np.arange(32 * _SIZE_BUCKETS_PER_DOUBLING + 1) / _SIZE_BUCKETS_PER_DOUBLING
    )
    load_factor = sizes[:, None] / BUCKETS
    probabilities = (
        np.exp(-load_factor * lower_bound)
        * np.expm1(-load_factor * width)
        / np.expm1(-load_factor)
    )
    return probabilities @ probabilities.T


_COLLISION_PROBABILITIES = _compute_collision_probabilities()
