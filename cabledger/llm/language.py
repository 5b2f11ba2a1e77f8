"""Identify languages with unigram models over a fixed, public subword vocabulary.

Each language has its own probability for every subword piece. The forward algorithm computes a
text's likelihood by summing over all segmentations, which avoids imposing a tokenization designed
for another language. Expectation-maximization (EM) learns the probabilities from the same sums.
Pieces never cross word boundaries, so each distinct word in a chunk is scored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from cabledger.llm.lattice import Lattice, PieceTrie
from cabledger.llm.tables import hash_uniform
from cabledger.llm.text import (
    CHUNK_BYTES,
    Words,
    chunk_slices,
    chunked_udf,
    segment_sums,
    text_chunks,
    text_or_empty,
)
from cabledger.llm.vocabulary import read_pieces
from cabledger.sources.scratch import materialize

UNDETERMINED = "und"

# Minimum probability mass that each language spreads uniformly to cover unseen pieces.
_SMOOTHING = 0.05

# Deduplicate words over large chunks so that few are scored twice, but keep each lattice small
# enough to fit in the CPU cache.
_POOLED_BYTES, _LATTICE_BYTES = 4 << 20, 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape (pieces, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie

    def identify(self, text: Column | str) -> Column:
        """Return a struct of each whole text's most likely ``lang`` and its probability ``score``.

        A uniform background model is scored alongside the languages, so text in an unknown language
        is still assigned the closest one, but with a score near 0.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically. The result depends only on the text, so duplicate
        rows get the same result. Does not require a shuffle.
        """
        identify_udf = chunked_udf(
            self._identify, "lang string, score double", _POOLED_BYTES
        )
        return identify_udf(text_or_empty(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = self._log_evidence(texts.filter(has_letters))
            best_idx[has_letters] = log_joint[:, :-1].argmax(axis=1)
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            scores[has_letters] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])

    def _log_evidence(self, texts: pa.Array) -> np.ndarray:
        """Return log prior plus log likelihood per language, with the background model last."""
        words = Words.of(texts)
        lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
        background = _uniform_log_probabilities(len(self.log_probabilities), 1)
        models = np.hstack([self.log_probabilities, background], dtype=np.float32)
        chunks = (
            lowercased.dictionary[s]
            for s in chunk_slices(lowercased.dictionary, _LATTICE_BYTES)
        )
        word_log_likelihoods = np.vstack(
            [Lattice(chunk, self.trie).log_likelihoods(models) for chunk in chunks]
        )
        codes = lowercased.indices.to_numpy().take(words.codes)
        log_likelihoods = segment_sums(
            word_log_likelihoods.take(codes, axis=0), words.bounds
        )
        return log_likelihoods + np.append(self.log_priors, self.log_priors.min())


def train_language_model(
    examples: DataFrame,
    vocabulary_path: str,
    texts_per_language: int = 4000,
    num_iterations: int = 3,
) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` columns, using the vocabulary in a rank file.

    Languages with more than ``texts_per_language`` examples are downsampled to about that many by
    hashing the text. Priors are computed from all examples. Rows with a null language are dropped,
    training texts are deduplicated per language, and other columns are ignored. Empty input
    returns a model with no languages.
    """
    trie = PieceTrie(read_pieces(vocabulary_path))
    labelled_df = examples.select(
        col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    counts_by_lang = dict(
        sorted(labelled_df.dropna(subset="lang").groupBy("lang").count().collect())
    )
    counts = np.array(list(counts_by_lang.values()), float)
    log_probabilities = _uniform_log_probabilities(
        len(trie.pieces), len(counts_by_lang)
    )
    if counts_by_lang:
        lang_idx = (array_position(lit(list(counts_by_lang)), col("lang")) - 1).cast(
            "int"
        )
        sampling_rates = lit((texts_per_language / counts).tolist())
        sample_df = labelled_df.filter(hash_uniform("text") < sampling_rates[lang_idx])
        word_counts_df = materialize(
            _count_words(sample_df.withColumn("lang", lang_idx).distinct())
        )
        for _ in range(num_iterations):
            log_probabilities = _normalize_counts(
                _expected_counts(word_counts_df, trie, log_probabilities)
            )
    return LanguageModel(
        list(counts_by_lang), np.log(counts / counts.sum()), log_probabilities, trie
    )


def _count_words(sample_df: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each lowercased word (``text``) per language."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang_idx, chunk in _iter_chunks_by_language(batches, CHUNK_BYTES):
            words = Words.of(pc.utf8_lower(chunk["text"]))
            word_counts = np.bincount(words.codes)
            lang_indices = np.full(len(word_counts), lang_idx, np.int32)
            yield pa.record_batch(
                [lang_indices, words.distinct, word_counts], ["lang", "text", "uses"]
            )

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "lang int, text string, uses long"
    )
    return partial_counts_df.groupBy("lang", "text").agg(F.sum("uses").alias("uses"))


def _expected_counts(
    word_counts_df: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step, collecting only one count per piece and language to the driver."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probabilities.shape)
        for lang_idx, chunk in _iter_chunks_by_language(batches, _LATTICE_BYTES):
            lattice = Lattice(chunk["text"], trie)
            word_counts = chunk["uses"].to_numpy()
            counts[:, lang_idx] += lattice.expected_counts(
                log_probabilities[:, lang_idx].copy(), word_counts
            )
        nonzero_idx = counts.nonzero()
        yield pa.record_batch(
            [*nonzero_idx, counts[nonzero_idx]], ["piece", "lang", "uses"]
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partition_counts, "piece long, lang long, uses double"
    )
    totals = partial_counts_df.groupBy("piece", "lang").sum("uses").toArrow()
    piece_indices, lang_indices, piece_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros(log_probabilities.shape)
    counts[piece_indices, lang_indices] = piece_counts
    return counts


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Run the M-step. Languages with less data reserve more probability mass for unseen pieces."""
    num_tokens = counts.sum(axis=0)
    num_types = np.minimum(counts, 1).sum(axis=0)
    unseen_mass = np.maximum(_SMOOTHING, (num_types + 1) / (num_types + num_tokens + 1))
    return np.log(
        (1 - unseen_mass) * counts / np.maximum(num_tokens, 1)
        + unseen_mass / len(counts)
    )


def _uniform_log_probabilities(num_pieces: int, num_models: int) -> np.ndarray:
    return np.full((num_pieces, num_models), -np.log(num_pieces))


def _iter_chunks_by_language(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for chunk in text_chunks(batches, chunk_bytes):
        for lang_idx in pc.unique(chunk["lang"]).to_pylist():
            yield lang_idx, chunk.filter(pc.equal(chunk["lang"], lang_idx))
