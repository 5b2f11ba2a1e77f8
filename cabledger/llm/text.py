"""Utilities for processing Arrow text arrays in tasks: size-based chunking and word splitting."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text processed at a time. Intermediate arrays are tens of times larger than the input.
CHUNK_BYTES = 2 << 20


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    splits = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(texts)])
    )


def text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_slices(batch["text"], chunk_bytes))
    pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its first column must be the text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], chunk_bytes)
        results = [func(*(column[rows] for column in columns)) for rows in chunks]
        pa.default_memory_pool().release_unused()  # Reused workers would otherwise retain memory
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts, dictionary-encoded so each distinct word is processed once.

    Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Texts must be non-null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets - empty_indices.searchsorted(offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values[offsets[i]:offsets[i + 1]]`` for each ``i``. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums
