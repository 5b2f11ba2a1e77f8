"""Tests for the built-in corpus queries, run against the sample tables."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from cabledger.llm import queries, recipe
from cabledger.llm.vocabulary import resolve_tokenizer_path
from cabledger.plain_sql import load_sql


@pytest.fixture
def result_of(spark, sample_folder):
    """Return a function that runs a query and optionally right-joins it to a sample table."""

    def run_query(query, join_table=None):
        result = query(spark, sample_folder).toPandas()
        if join_table is None:
            return result
        sample = pd.read_parquet(f"{sample_folder}/{join_table}.parquet")
        return result.merge(
            sample, on=sample.columns[0], how="right", suffixes=("", "_given")
        )

    return run_query


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.near_duplicate_documents, "documents"),
        (queries.near_duplicate_embeddings, "embeddings"),
    ],
)
def test_near_duplicate_groups_match_reference_sql(spark, sample_folder, query, table):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
        )
        expected = connection.sql(load_sql(query.__name__))
        actual = query(spark, sample_folder)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())


def test_packed_sequences_contain_all_tokens_with_little_padding(result_of):
    pieces = result_of(queries.packed_sequences, "documents")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER_FILE))
    for (_, text), group in pieces.sort_values("start").groupby(["doc_id", "text"]):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert [*group.start, len(ids)] == [0, *group.length.cumsum()]
        assert group.ids_crc32.tolist() == [
            zlib.crc32(p) for p in np.split(ids, group.start[1:])
        ]
    seq_lengths = pieces.groupby("sequence_id").length.sum()
    assert seq_lengths.max() <= 1024 and seq_lengths.mean() > 0.98 * 1024


def test_page_texts_contain_only_article_content(result_of):
    pages = result_of(queries.page_texts, "pages")
    block_counts = pages.html.str.extract("(?s)<article>(.*)</article>")[0].str.count(
        "<p>|<h1>"
    )
    assert (pages.text.str.count("\n") + 1).equals(block_counts)
    assert pages.n_chars.equals(pages.text.str.len())
    assert not pages.text.str.contains("<|©|track").any()


def test_highest_perplexity_documents_are_mostly_low_quality(result_of):
    scored = result_of(queries.document_likelihoods, "labels")
    assert (
        scored.nlargest(15, "perplexity").quality.mean() < 0.5 < scored.quality.mean()
    )


def test_neighbour_search_meets_recall_target(result_of, sample_folder):
    embeddings = pd.read_parquet(f"{sample_folder}/embeddings.parquet")
    vectors = np.stack(embeddings.embedding).astype(float)
    ids = embeddings.vec_id.to_numpy()
    products = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[q], ids[row])
        for q in query_indices
        for row in np.argsort(-products[q])[:20]
    }
    actual = result_of(queries.embedding_neighbours)
    assert len(actual) == len(expected)
    assert len(expected & set(zip(actual.query_id, actual.vec_id))) >= 0.9 * len(
        expected
    )


def test_source_mix_is_within_tolerance_of_targets(result_of):
    result = result_of(queries.source_mix, "documents")
    assert (result.taken <= 2 * result["size"]).all()
    sources = result.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_language_detection_accuracy_on_held_out_documents(result_of):
    held_out = result_of(queries.document_languages, "documents").query("held_out")
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in held_out.doc_id)
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_quality_per_class_recall_on_held_out_documents(result_of):
    held_out = result_of(queries.document_quality, "labels").query("held_out")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.85
