import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabledger.llm.language import train_language_model
from cabledger.llm.lattice import Lattice, PieceTrie
from cabledger.llm.recipe import LANGUAGE_VOCABULARY_FILE
from cabledger.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    make_documents,
    generate_words,
    table,
    with_clashing_columns,
)

# Three synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {"aa": "ka lo mi ne", "bb": "ak ol im en", "cc": "schü tz ö"}


def generate_text(language, num_words, seed):
    return " ".join(generate_words(num_words, seed, SYLLABLES[language].split()))


def learned(spark, rows):
    training_df = with_clashing_columns(table(spark, rows, "lang string, text string"))
    return train_language_model(
        training_df,
        resolve_tokenizer_path(LANGUAGE_VOCABULARY_FILE),
        texts_per_language=30,
    )


def identify_languages(spark, model, texts):
    return [
        prediction
        for (prediction,) in make_documents(spark, texts)
        .select(model.identify("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, 50, seed))
        for language in SYLLABLES
        for seed in range(60)
    ]
    return learned(
        spark, [*rows, *rows[:5], (None, "unlabelled"), ("aa", None), ("bb", "")]
    )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie([b" a", b"ab", b"aba", b"ba", b" abab", "é".encode(), b"a "])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)))
    words = ["abab", "b", "aéba", "ababababa", "a"]
    weights = np.array([3, 1, 2, 5, 1])

    def iter_segmentations(suffix):
        if not suffix:
            yield []
        for piece_id, piece in enumerate(trie.pieces):
            if suffix.startswith(piece):
                yield from (
                    [piece_id, *tail]
                    for tail in iter_segmentations(suffix[len(piece) :])
                )

    likelihoods = []
    counts = np.zeros(len(piece_probs))
    for word, weight in zip(words, weights):
        scored_paths = [
            (math.prod(piece_probs[path]), path)
            for path in iter_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(prob for prob, _ in scored_paths))
        for prob, path in scored_paths:
            np.add.at(counts, path, weight * prob / likelihoods[-1])
    lattice = Lattice(pa.array(words), trie)
    stacked_log_probs = np.log(np.column_stack([piece_probs, piece_probs]))
    assert lattice.log_likelihoods(stacked_log_probs)[:, 1] == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(piece_probs), weights) == pytest.approx(
        counts
    )


def test_classifies_short_unseen_texts(spark, model):
    expected = list(SYLLABLES) * 50
    texts = [
        generate_text(language, 4, 1000 + i).title()
        for i, language in enumerate(expected)
    ]
    predictions = identify_languages(spark, model, texts)
    assert [row.lang for row in predictions] == expected
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_handles_edge_case_texts(spark, model):
    long_text = generate_text("aa", 5000, 1) + " " + generate_text("bb", 200_000, 2)
    texts = [
        None,
        "",
        "12 -- 😀",
        long_text,
        "kalo" * 250_000,
        "это совсем другой язык",
    ]
    *no_letters, mixed_language, single_word, unknown_language = identify_languages(
        spark, model, texts
    )
    assert Counter(no_letters) == {("und", 0.0): 3}
    assert (mixed_language.lang, single_word.lang) == ("bb", "aa")
    assert unknown_language.lang in SYLLABLES and unknown_language.score < 0.01
    assert identify_languages(spark, model, [None]) == [("und", 0.0)]
    assert identify_languages(spark, model, []) == []


def test_languages_with_identical_training_data_tie(spark):
    model = learned(spark, [("bb", "kalo mine " * 30), ("aa", "kalo mine " * 30)])
    assert identify_languages(spark, model, ["kalo mine"]) == [
        ("aa", pytest.approx(0.5))
    ]


def test_language_is_undetermined_without_training_data(spark):
    assert identify_languages(spark, learned(spark, []), ["kalo"]) == [("und", 0.0)]
