import random
import re

import numpy as np
import pytest

from cabledger.llm import group_links, hyperminhash, near_duplicates
from cabledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cabledger.llm.text import WORD_PATTERN
from tests.llm.support import make_documents, generate_words, find_component_roots


def brute_force(texts, shingle_words):
    shingle_sets = []
    for text in texts:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[i : i + shingle_words]) for i in starts})
    adjacency = np.array(
        [
            [0 < 100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in enumerate(find_component_roots(adjacency))
    ]


def mutate_words(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("sweeps", [0, 1000], ids=["broken up", "swept"])
def test_duplicate_groups_match_brute_force_across_blocks(spark, monkeypatch, sweeps):
    monkeypatch.setattr(group_links, "MAX_SWEEPS", sweeps)
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 4096)
    base_words, chain_words, long_doc_words = (
        generate_words(count, seed=count) for count in (120, 400, 60_000)
    )
    unique_words = [f"w{i}" for i in range(14)]
    texts = [
        *(
            mutate_words(base_words, seed % 6, seed) for seed in range(120)
        ),  # on both sides of the threshold
        *(
            " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
        ),  # transitive chain
        *(
            " ".join(base_words[:60] + generate_words(40, seed)) for seed in range(20)
        ),  # shared prefix
        *(
            " ".join(unique_words[:count]) for count in (7, 8, 10, 14)
        ),  # Jaccard 4/5 just meets the threshold
        " ".join(long_doc_words),
        " ".join(long_doc_words[:-500]),
        " ".join(long_doc_words[:30_000] + long_doc_words[:30_000:-1]),
        *(
            None,
            None,
            "",
            " \n",
            "Été",
            "été",
            "a B",
            "A\tb ",
            "b a",
            "x x x x",
            "x x x x x x",
        ),
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(make_documents(spark, texts), shingle_words=4)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(result_df.collect()) == brute_force(texts, 4)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (" ".join(generate_words(80, seed)) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, f"{text_a} more"),
        (9, text_b),
        (2, text_c),
        (3, text_c),
    ]
    docs_df = make_documents(spark, [*rows, (None, text_a), (7, None), (8, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (5, text_a),
        (9, text_b),
        (2, text_c),
        (None, text_a),
        (7, None),
        (8, None),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [10, 300, 50_000])
@pytest.mark.parametrize("similarity", [0.0, 0.4, 0.8])
def test_corrected_jaccard_estimate_is_unbiased(size, similarity):
    rng = np.random.default_rng(size)
    num_exclusive = round(size * (1 - similarity) / 2)
    estimates = []
    for _ in range(600):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        sketch_a, sketch_b = (
            hyperminhash.build_sketch(np.sort(subset))
            for subset in (hashes[num_exclusive:], hashes[:-num_exclusive])
        )
        estimates += [
            *hyperminhash.estimate_jaccard(
                sketch_a,
                size - num_exclusive,
                sketch_b[None],
                np.array([size - num_exclusive]),
            )
        ]
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=0.01 if similarity else 0.004
    )
    assert (
        min(estimates) > similarity - 0.15
    )  # candidate pairs within this margin are still verified


def test_band_width_decreases_with_lower_threshold():
    assert [
        near_duplicates.choose_band_width(similarity) for similarity in (0.5, 0.8, 0.9)
    ] == [2, 6, 9]
