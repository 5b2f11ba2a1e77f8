"""Feature extraction for the quality classifier: text statistics, hashed words and metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabledger.llm.factorization_machine import SparseRows
from cabledger.llm.stop_words import STOP_WORDS
from cabledger.llm.text import Words, hash_strings, segment_sums

# The first indices are reserved for the bias term and statistics; hashed features use the rest.
NUM_FEATURES = 1 << 17
_NUM_RESERVED_FEATURES = 32


def extract_document_features(texts: pa.Array, *metadata: pa.Array) -> SparseRows:
    """Return one sparse feature row per text. Metadata values must be categorical and non-null."""
    words = Words.of(texts)
    row_ids = np.arange(len(texts))
    lowercase = pc.utf8_lower(words.distinct)
    keys = words.owners * NUM_FEATURES + _hash_features(lowercase)[words.codes]
    keys, term_counts = np.unique(keys, return_counts=True)
    doc_indices, word_features = np.divmod(keys, NUM_FEATURES)

    statistics = _text_statistics(texts, words, lowercase, doc_indices, term_counts)
    dense = np.column_stack([np.ones(len(texts)), *statistics])
    num_dense = dense.shape[1]
    coo_blocks = [
        (
            np.repeat(row_ids, num_dense),
            np.tile(np.arange(num_dense), len(texts)),
            dense.ravel(),
        ),
        (
            doc_indices,
            word_features,
            np.sqrt(term_counts / words.counts[doc_indices]),
        ),  # Unit norm
        *(
            (row_ids, _hash_features(column), np.ones(len(texts)))
            for column in metadata
        ),
    ]
    doc_indices, features, values = map(np.concatenate, zip(*coo_blocks, strict=True))
    order = np.argsort(doc_indices, kind="stable")
    offsets = np.append(0, np.bincount(doc_indices).cumsum())
    return SparseRows(
        features[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _text_statistics(
    texts: pa.Array,
    words: Words,
    lowercase: pa.Array,
    doc_indices: np.ndarray,
    term_counts: np.ndarray,
) -> list[np.ndarray]:
    """Compute per-text statistics, each scaled to roughly [0, 1].

    ``term_counts`` holds each distinct word's count within the text given by ``doc_indices``.
    """
    doc_lengths = np.maximum(words.counts, 1)
    distinct = words.distinct

    def mean_over_words(values: pa.Array) -> np.ndarray:
        word_values = values.to_numpy(zero_copy_only=False).astype(np.int32)
        return segment_sums(word_values[words.codes], words.bounds) / doc_lengths

    max_term_counts = np.zeros(len(texts), term_counts.dtype)
    np.maximum.at(max_term_counts, doc_indices, term_counts)
    return [
        np.log1p(words.counts) / 10,
        1 / (1 + words.counts / 10),  # Inverse length, at two scales
        1 / (1 + (words.counts / 50) ** 2),
        np.log1p(mean_over_words(pc.utf8_length(distinct))) / 2,
        mean_over_words(pc.is_in(lowercase, pa.array(STOP_WORDS))),
        mean_over_words(pc.utf8_is_alpha(distinct)),
        mean_over_words(pc.utf8_is_upper(distinct)),
        mean_over_words(pc.utf8_is_title(distinct)),
        mean_over_words(pc.match_substring_regex(distinct, "[0-9]")),
        mean_over_words(pc.match_substring_regex(distinct, r"[#$%&*<=>@\\^_{|}~]")),
        mean_over_words(pc.match_substring_regex(distinct, r"[.!?]$")),
        np.tanh(pc.count_substring(texts, "\n").to_numpy() / doc_lengths),
        1
        - np.bincount(doc_indices, minlength=len(texts))
        / doc_lengths,  # Repeated word ratio
        np.bincount(doc_indices[term_counts == 1], minlength=len(texts)) / doc_lengths,
        max_term_counts / doc_lengths,
    ]


def _hash_features(strings: pa.Array) -> np.ndarray:
    return (
        hash_strings(strings) % np.uint64(NUM_FEATURES - _NUM_RESERVED_FEATURES)
    ).astype(np.int64) + _NUM_RESERVED_FEATURES
