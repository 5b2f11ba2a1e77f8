"""Score texts by how well each word is predicted from its left and right context.

The sum of these conditional log-probabilities is the text's pseudo-log-likelihood (Salazar et al.,
"Masked Language Model Scoring"). Garbled or foreign text scores low per word.

The network predicts each common word individually. Rare words share a single output, whose
probability is split by word count. The common words are serialized with each task; rare word counts
stay in a table that grows with the corpus and is joined in. Training is distributed over all
documents: each task trains a replica of the network on its rows, and Spark averages the weights.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    log1p,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from cabledger.llm.text import (
    Words,
    chunked_udf,
    segment_sums,
    text_chunks,
    text_or_empty,
)
from cabledger.llm.vectors import row_blocks
from cabledger.llm.window_network import (
    RMSProp,
    Architecture,
    Codes,
    WindowNetwork,
    encode,
)
from cabledger.sources.scratch import materialize, materialize_with_metrics

_WORDS_PER_STEP = 2048


@dataclass(frozen=True)
class Vocabulary:
    """Common words in descending frequency order. Index ``len(words)`` represents an unseen word.

    ``log_shares`` holds each entry's log-probability conditional on its code.
    """

    words: pa.Array
    codes: Codes
    log_shares: np.ndarray
    class_shares: np.ndarray


@dataclass(frozen=True)
class Predictor:
    """Model state serialized with each task: the common words and the network weights."""

    vocabulary: Vocabulary
    architecture: Architecture
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, log-likelihood and rare words, scoring those as unseen."""
        words = Words.of(texts)
        network = WindowNetwork(self.architecture, self.weights)
        word_ids, get_contexts = self._windows(words)
        log_probs = self.vocabulary.log_shares[word_ids]
        codes = self.vocabulary.codes
        for batch in row_blocks(len(word_ids), _WORDS_PER_STEP):
            log_probs[batch] += network.log_probabilities(
                get_contexts(batch), codes.take(word_ids[batch])
            )
        rare_positions = np.flatnonzero(word_ids == len(self.vocabulary.words))
        offsets = pa.array(rare_positions.searchsorted(words.bounds), pa.int32())
        rare = pa.ListArray.from_arrays(
            offsets, words.distinct.take(words.codes[rare_positions])
        )
        columns = [words.counts, segment_sums(log_probs, words.bounds), rare]
        return pa.StructArray.from_arrays(columns, ["n_words", "if_unseen", "rare"])

    def trained_on(self, texts: DataFrame, learning_rate: float) -> "Predictor":
        """Train one replica per partition and return their average, weighted by word count."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = WindowNetwork(self.architecture, self.weights)
            num_words = 0
            optimizer = RMSProp(network.weights, learning_rate)
            for chunk in text_chunks(batches):
                word_ids, get_contexts = self._windows(Words.of(chunk["text"]))
                num_steps = math.ceil(len(word_ids) / _WORDS_PER_STEP)
                for step in range(num_steps):
                    minibatch = slice(
                        step, None, num_steps
                    )  # Strided to span many documents
                    targets = self.vocabulary.codes.take(word_ids[minibatch])
                    optimizer.take(network.gradient(get_contexts(minibatch), targets))
                num_words += len(word_ids)
            if num_words:
                indices = np.arange(len(self.weights), dtype=np.int32)
                columns = [indices, network.weights, np.full(len(indices), num_words)]
                yield pa.record_batch(columns, ["number", "weight", "words"])

        replica_weights = texts.mapInArrow(
            train_partition, "number int, weight float, words long"
        )
        weighted_mean = F.sum(col("weight").cast("double") * col("words")) / F.sum(
            "words"
        )
        averaged = (
            replica_weights.groupBy("number")
            .agg(weighted_mean.alias("weight"))
            .toArrow()
        )
        weights = self.weights.copy()
        weights[averaged["number"].to_numpy()] = averaged["weight"].to_numpy()
        return replace(self, weights=weights)

    def _windows(
        self, words: Words
    ) -> tuple[np.ndarray, Callable[[slice], np.ndarray]]:
        """Return each word's vocabulary id and a function that builds context windows for a slice.

        Input id 0 is padding at text boundaries, and the last input id covers all rarer words.
        """
        vocab = self.vocabulary.words
        radius = self.architecture.reach
        word_ids = (
            pc.index_in(words.distinct, vocab)
            .fill_null(len(vocab))
            .to_numpy()[words.codes]
        )
        positions = np.arange(len(word_ids)) + (words.owners + 1) * radius
        padded = np.zeros(len(word_ids) + len(words.bounds) * radius, np.int32)
        padded[positions] = np.minimum(word_ids + 1, self.architecture.inputs - 1)
        offsets = np.array(self.architecture.offsets)[:, None]
        return (
            word_ids,
            lambda batch: padded.take(offsets + positions[batch]).astype(np.intp).T,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A predictor and a table of every ``word`` in the corpus with its count (``uses``)."""

    predictor: Predictor
    word_counts: DataFrame

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``perplexity`` for each row.

        Words are split on ASCII whitespace, and logarithms are natural. A null or empty text has
        0 words, a log-likelihood of 0 and a null perplexity; long texts are not truncated. Rows
        are scored independently, even with null or duplicate ids, so identical texts get the same
        score. Other columns are ignored, and empty input returns no rows.
        """
        schema = "n_words long, if_unseen double, rare array<string>"
        scores = chunked_udf(self.predictor.score, schema)(text_or_empty("text")).alias(
            "scores"
        )
        row_id = monotonically_increasing_id().alias("row")
        scored = materialize(
            documents.select("doc_id", scores).select(row_id, "doc_id", "scores.*")
        )
        # Decimal sums are order-independent, so identical texts get identical scores.
        correction = log1p("uses").cast("decimal(8, 6)").alias("bonus")
        rare_word_corrections = (
            scored.select("row", explode("rare").alias("word"))
            .select("row", xxhash64("word").alias("word"))
            .join(
                self.word_counts.select(xxhash64("word").alias("word"), correction),
                "word",
            )
            .groupBy("row")
            .agg(F.sum("bonus").alias("bonus"))
        )
        total = col("if_unseen") + zeroifnull("bonus")
        perplexity = exp(-try_divide(total, "n_words"))
        return scored.join(rare_word_corrections, "row", "left").select(
            "doc_id",
            "n_words",
            total.alias("log_likelihood"),
            perplexity.alias("perplexity"),
        )


def train_masked_model(
    documents: DataFrame,
    common_words: int = 65_536,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    rounds_per_epoch: int = 3,
    learning_rate: float = 0.01,
) -> MaskedModel:
    """Train on the ``text`` of all rows, using one hash-based shard per round.

    Only the ``common_words`` and the network weights are collected to the driver. Null texts are
    treated as empty, rows are not deduplicated, and other columns are ignored. Empty input
    produces a model with an empty vocabulary.
    """
    texts = documents.select(text_or_empty("text").alias("text"))
    counts, totals = materialize_with_metrics(
        _count_words(texts), uses=zeroifnull(F.sum("uses"))
    )
    top_words = counts.orderBy(desc("uses"), "word").limit(common_words).toArrow()
    vocabulary = _build_vocabulary(
        top_words, totals["rows"], totals["uses"], architecture
    )
    weights = WindowNetwork.untrained(architecture, vocabulary.class_shares).weights
    predictor = Predictor(vocabulary, architecture, weights)
    num_rounds = epochs * rounds_per_epoch
    shard_id = pmod(xxhash64("text"), rounds_per_epoch)
    for round_index in range(num_rounds):
        shard = texts.filter(shard_id == round_index % rounds_per_epoch)
        predictor = predictor.trained_on(
            shard, learning_rate * (1 - round_index / num_rounds)
        )
    return MaskedModel(predictor, counts)


def assign_frequency_classes(counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Split descending counts into contiguous classes of roughly equal total frequency.

    A word whose count exceeds the per-class target gets its own class.
    """
    class_ids = np.empty(len(counts), np.intp)
    cumsum = np.append(0, counts.cumsum())
    start = 0
    for class_id in range(num_classes):
        target = cumsum[start] + (cumsum[-1] - cumsum[start]) / (num_classes - class_id)
        stop = min(max(start + 1, cumsum.searchsorted(target)), len(counts))
        class_ids[start:stop], start = class_id, stop
    return class_ids


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"])
            yield pa.record_batch(
                [words.distinct, np.bincount(words.codes)], ["word", "uses"]
            )

    partial_counts = texts.mapInArrow(count_partition, "word string, uses long")
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _build_vocabulary(
    top_words: pa.Table,
    num_distinct_words: int,
    total_count: int,
    architecture: Architecture,
) -> Vocabulary:
    """Build the vocabulary, reserving the last class for rare words. Add-one smoothing over the
    rare words and one unseen word avoids zero probabilities."""
    counts = top_words["uses"].to_numpy()
    rare_count = total_count - counts.sum() + num_distinct_words - len(counts) + 1
    rare_class = architecture.classes - 1
    output_counts = np.append(counts, rare_count)
    class_ids = np.append(assign_frequency_classes(counts, rare_class), rare_class)
    codes, code_counts = encode(class_ids, output_counts, architecture.turns)
    log_shares = np.log(np.append(counts, 1) / code_counts)
    class_priors = np.maximum(
        np.bincount(class_ids, output_counts) / output_counts.sum(), 1e-12
    )
    return Vocabulary(
        top_words["word"].combine_chunks(), codes, log_shares, class_priors
    )
