from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabledger.llm.factorization_machine import FactorizationMachine, SparseRows
from cabledger.llm.quality import train_quality_model
from tests.llm.support import make_documents, generate_words, table

LABEL_SCHEMA = "doc_id long, quality int"


def generate_text(doc_id):
    """Generate prose for even IDs and deliberately corrupted text for odd IDs."""
    words = generate_words(30 + doc_id % 50, doc_id)
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return corrupted[doc_id % 3] if doc_id % 2 else " the ".join(words) + "."


def scores(df, model):
    return np.array([score for (score,) in df.select(model.score("text")).collect()])


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(rng.normal(size=(20, 5)))
    bounds = np.array([0, 1, 1, 9])
    rows = SparseRows(rng.permutation(20)[:9], rng.normal(size=9), bounds)
    expected = []
    for start, stop in zip(rows.bounds, rows.bounds[1:]):
        terms = (
            model.parameters[rows.features[start:stop]] * rows.values[start:stop, None]
        )
        expected.append(
            terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert model.log_odds(rows) == pytest.approx(expected)


def test_scores_held_out_documents_and_edge_cases(spark):
    texts = [generate_text(doc_id) for doc_id in range(500)]
    corpus_df = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id"), (501, None)]
    )
    labels = [(i, 1 - i % 2) for i in range(300)]
    labels += [(2, 1), (4, None), (None, 1), (501, 0), (999, 1)]
    model = train_quality_model(
        corpus_df, table(spark, labels, LABEL_SCHEMA), max_examples=250
    )
    held_out_scores = scores(make_documents(spark, texts[300:]), model)
    assert ((held_out_scores >= 0.5) == (np.arange(200) % 2 == 0)).mean() >= 0.98

    edge_cases = [None, "", " ", texts[0], texts[0], texts[0] + " SPAM!!" * 400_000]
    null, empty, blank, original, duplicate, spam = scores(
        make_documents(spark, edge_cases), model
    )
    assert 0 <= null == empty == blank <= 1
    assert spam < 0.5 < original == duplicate


def test_learns_word_and_metadata_interactions(spark):
    # Each word is positive in one section and negative in the other (XOR), which no linear model can learn.
    rows = [
        (i, ["plum", "pear"][i % 2], [None, "news"][i // 2 % 2]) for i in range(2000)
    ]
    corpus_df = table(spark, rows, "doc_id long, text string, section string")
    labels_df = table(
        spark, [(i, int(i % 4 in (0, 3))) for i in range(2000)], LABEL_SCHEMA
    )
    model = train_quality_model(corpus_df, labels_df, metadata=[col("section")])
    assert scores(corpus_df.filter("doc_id < 4"), model) == pytest.approx(
        [1, 0, 0, 1], abs=0.1
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = train_quality_model(
        make_documents(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert scores(make_documents(spark, ["any text", None]), model).tolist() == [
        0.5,
        0.5,
    ]
    assert scores(make_documents(spark, []), model).tolist() == []
