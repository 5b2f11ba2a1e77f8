"""Train a quality classifier on labelled documents to select training data.

The classifier is a factorization machine, so it captures feature interactions: a word's effect can
vary with text length or metadata.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat_ws, lit, struct, xxhash64

from cabledger.llm.factorization_machine import FactorizationMachine, SparseRows
from cabledger.llm.quality_features import NUM_FEATURES, extract_document_features
from cabledger.llm.tables import materialize_lookup_table
from cabledger.llm.text import chunked_udf, text_chunks, text_or_empty


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the metadata columns used to train it."""

    machine: FactorizationMachine
    metadata: Sequence[Column]

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text. Requires no shuffle.

        Null text is scored as empty, and null metadata is its own category. Scores depend only on
        the text and metadata, so rows that match on both get the same score.
        """
        model = self.machine

        def predict_proba(*columns: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(extract_document_features(*columns)))

        return chunked_udf(predict_proba, "double")(
            *_input_columns(text, self.metadata)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit to the ``text`` and ``metadata`` of documents whose ``doc_id`` has a ``quality`` label.

    At most ``max_examples`` documents, sampled by id hash, are collected to the driver. Null ids
    and null labels are dropped, and multiple labels for a document are averaged. Documents are
    deduplicated by id, keeping the row whose text sorts first. With no training examples, such as
    for empty input, every score is 0.5.
    """
    sampled_labels = materialize_lookup_table(
        labels.select("doc_id", "quality")
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    inputs = struct(*_input_columns("text", metadata)).alias("inputs")
    examples = (
        documents.select("doc_id", inputs)
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select(xxhash64("doc_id").alias("order"), "label", "inputs.*")
    )
    schema = "order long, label double, features array<int>, values array<float>"
    table = examples.mapInArrow(_with_features, schema).toArrow().sort_by("order")
    features = table["features"].combine_chunks()
    values = table["values"].combine_chunks()
    offsets = np.append(0, features.value_lengths().to_numpy().cumsum())
    rows = SparseRows(
        features.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    model = FactorizationMachine.fit(rows, table["label"].to_numpy(), NUM_FEATURES)
    return QualityModel(model, metadata)


def _input_columns(text: Column | str, metadata: Sequence[Column]) -> list[Column]:
    """Return the text and metadata columns, prefixing metadata by field to avoid collisions."""
    fields = (
        concat_ws("=", lit(f" field {i}"), column.cast("string")).alias(f"field_{i}")
        for i, column in enumerate(metadata)
    )
    return [text_or_empty(text).alias("text"), *fields]


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        order, label, *inputs = chunk.columns
        rows = extract_document_features(*inputs)
        offsets = pa.array(rows.bounds, pa.int32())
        arrays = [
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (rows.features, rows.values)
        ]
        yield pa.record_batch(
            [order, label, *arrays], ["order", "label", "features", "values"]
        )
