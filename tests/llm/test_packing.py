from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cabledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from cabledger.llm.recipe import TOKENIZER_FILE
from cabledger.llm.vocabulary import BytePairVocabulary, resolve_tokenizer_path
from tests.llm.support import (
    make_documents,
    generate_words,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoding():
    return BytePairVocabulary.read(resolve_tokenizer_path(TOKENIZER_FILE)).encoding()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cn", "Cs"]), max_size=6)
        | st.sampled_from(
            [" ", "  ", "\n", "\r\n", "'ll", "the", "ing", "!!", "<|endoftext|>"]
        )
    ).map("".join)
)
def test_token_ids_match_tokenizers_library(tokenizer, encoding, text):
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoding.encode(text, allowed_special="all") == expected


@pytest.mark.parametrize("blanks", [255, 256, 257, 512, 513])
def test_long_whitespace_runs_match_tokenizers_library(tokenizer, encoding, blanks):
    text = "a" + "\n" * blanks + "b" + " " * blanks + "c" + "\n" * blanks
    assert encoding.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_round_trips_over_a_million_spaces(encoding):
    text = " " * 1_200_000 + "end"
    assert encoding.decode(encoding.encode(text)) == text


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary.read(resolve_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_plan_matches_sequential_packing(histogram):
    expected = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if expected and min(expected) + length <= 32:
            expected[expected.index(min(expected))] += length
        else:
            expected.append(length)

    seq_lengths = defaultdict(int)
    for run in shortest_pack_first(histogram, 32):
        for piece_index in range(run.pieces):
            seq, slot = divmod(piece_index, run.per_sequence)
            assert (
                seq_lengths[run.first_sequence + seq]
                == run.first_offset + slot * run.length
            )
            seq_lengths[run.first_sequence + seq] += run.length
    assert sorted(seq_lengths) == list(range(len(expected)))
    assert sorted(seq_lengths.values()) == sorted(expected)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**9 // (length + 50) for length in range(1, 1025)}
    assert len(shortest_pack_first(histogram, 1024)) < 20_000


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [" ".join(generate_words(i % 40, i)) for i in range(150)]
    rows = [
        *enumerate([*texts, None, "", "né 😀\n", "long " * 20_000]),
        (3, texts[3]),
        (None, "x"),
    ]
    pieces_df = tokenize_and_split(
        make_documents(spark, rows), resolve_tokenizer_path(TOKENIZER_FILE), capacity=64
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df).withColumn("offset", lit(-1)), capacity=64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    actual = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert len(ids) <= 64 and piece.offset in sequences[piece.sequence_id].offsets
        assert piece.position == "extra"
        piece_tokens = tuple(ids[piece.offset :][: piece.length])
        actual[piece.doc_id, piece.start, piece.doc_tokens, piece_tokens] += 1
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, i, len(ids), ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    assert actual == expected
    assert sum(len(row.ids) // 4 for row in sequences.values()) > 0.98 * 64 * len(
        sequences
    )


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_and_split(
        make_documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    rows = [(1, 0, 65), (2, 0, None), (3, 0, 5)]
    pieces_df = table(spark, rows, "doc_id long, start long, length long")
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, capacity=64)
