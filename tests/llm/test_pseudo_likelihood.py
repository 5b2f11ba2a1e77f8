import math
import random

import numpy as np
import pytest

from cabledger.llm.pseudo_likelihood import assign_frequency_classes, train_masked_model
from cabledger.llm.window_network import Architecture, WindowNetwork, encode
from tests.llm.support import make_documents

SMALL_ARCHITECTURE = Architecture(inputs=32, classes=12)


def generate_sentences(count, seed):
    """Generate synthetic sentences in which the subject determines the verb."""
    rng = random.Random(seed)
    verbs = {"cat": "purrs", "dog": "barks", "owl": "hoots"}
    return " ".join(
        f"the {noun} {verbs[noun]} ." for noun in rng.choices(list(verbs), k=count)
    )


def scores(spark, model, texts):
    return (
        model.score(make_documents(spark, texts))
        .orderBy("doc_id")
        .drop("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = make_documents(
        spark, [None, "", *(generate_sentences(200, seed) for seed in range(600))]
    )
    return train_masked_model(
        corpus_df, architecture=SMALL_ARCHITECTURE, learning_rate=0.03
    )


def test_held_out_text_has_lower_perplexity_than_reordered_text(spark, model):
    words = generate_sentences(50, seed=-1).split()
    texts = [
        " ".join(order)
        for order in (words, random.Random(0).sample(words, 200), words[::-1])
    ]
    original, shuffled, backward = scores(spark, model, texts)
    assert (
        original.perplexity < 1.2 < 10 < min(shuffled.perplexity, backward.perplexity)
    )
    assert original.perplexity == pytest.approx(
        math.exp(-original.log_likelihood / 200)
    )


def test_context_distinguishes_words_in_same_class(spark):
    corpus_df = make_documents(
        spark, [generate_sentences(200, seed) for seed in range(600)]
    )
    architecture = Architecture(inputs=32, classes=2)
    model = train_masked_model(corpus_df, architecture=architecture, learning_rate=0.03)
    correct, mismatched = scores(
        spark, model, ["the cat purrs . " * 9, "the cat barks . " * 9]
    )
    assert correct.perplexity < 1.2 < 5 < mismatched.perplexity


def test_scores_edge_case_texts_independently_of_adjacent_rows(spark, model):
    short = "the cat purrs ."
    long = generate_sentences(200_000, seed=1)
    texts = [None, "", " \n", short, "zebra 😀", short, long, f"{long} zebra"]
    *empty, first, unknown, second, clean, corrupted = scores(spark, model, texts)
    assert empty == [(0, 0.0, None)] * 3
    assert tuple(first) == pytest.approx(tuple(second), abs=1e-4)
    assert 100 < unknown.perplexity < math.inf
    assert (
        clean.n_words == 800_000 and corrupted.log_likelihood < clean.log_likelihood - 5
    )


def test_rare_words_are_scored_by_unigram_counts(spark):
    corpus_df = make_documents(spark, ["a " * 50 + "b " * 37, "c " * 9 + "d"])
    untrained = train_masked_model(
        corpus_df, common_words=2, architecture=SMALL_ARCHITECTURE, epochs=0
    )
    rows = [
        (None, "c c"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (3, "c"),
        (4, "d"),
        (5, "unseen"),
    ]
    probabilities = [
        math.exp(row.log_likelihood) for row in scores(spark, untrained, rows)
    ]
    assert probabilities == pytest.approx(
        [0.01, 0.5, 0.37, 0.1, 0.1, 0.02, 0.01], rel=1e-5
    )


def test_empty_corpus_produces_usable_model(spark):
    model = train_masked_model(
        make_documents(spark, []), architecture=SMALL_ARCHITECTURE
    )
    assert scores(spark, model, []) == []
    assert math.isfinite(scores(spark, model, ["any text"])[0].log_likelihood)


def random_weights_and_codes(rng, words):
    weights = rng.normal(
        0, 0.3, len(WindowNetwork.untrained(SMALL_ARCHITECTURE, np.ones(12)).weights)
    )
    classes = np.sort(np.arange(words) % 12)
    word_counts = rng.integers(1, 100, words)
    return weights, encode(classes, word_counts, SMALL_ARCHITECTURE.turns)[0]


def test_word_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(2)
    weights, codes = random_weights_and_codes(rng, words=1000)
    for context in rng.integers(32, size=(5, 4)):
        log_probs = WindowNetwork(SMALL_ARCHITECTURE, weights).log_probabilities(
            np.tile(context, (1000, 1)), codes
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights, targets = random_weights_and_codes(rng, words=50)
    contexts = rng.integers(32, size=(50, 4))
    gradient = WindowNetwork(SMALL_ARCHITECTURE, weights).gradient(contexts, targets)
    for direction in rng.normal(0, 1e-4, (5, len(weights))):
        loss_plus, loss_minus = (
            -WindowNetwork(SMALL_ARCHITECTURE, weights + step)
            .log_probabilities(contexts, targets)
            .mean()
            for step in (direction, -direction)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ direction, abs=2e-6
        )


def test_frequent_words_get_dedicated_classes():
    counts = np.array([500, 100, *[1] * 20])
    assert assign_frequency_classes(counts, 4).tolist() == [0, 1] + [2] * 10 + [3] * 10
