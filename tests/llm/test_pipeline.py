"""Tests for the corpus pipeline. All documents, including the email address, are synthetic."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.support import generate_words, table, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def stage_results(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on given rows and collects each stage's output."""

    def run_pipeline(rows):
        input_df = with_clashing_columns(table(spark, rows, SCHEMA))
        stage_inputs = []

        def spy_stage(stage, spark, docs_df, folder):
            assert docs_df.dtypes == input_df.dtypes
            stage_inputs.append(docs_df.collect())
            return stage(spark, docs_df, folder)

        input_df.write.parquet(str(tmp_path / "documents.parquet"))
        stages = [
            (name, partial(spy_stage, stage)) for name, stage in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
        return [*stage_inputs[1:], packed]

    return run_pipeline


def test_pipeline_applies_every_stage(stage_results):
    texts = {doc_id: " ".join(generate_words(60, doc_id)) for doc_id in range(40)}
    texts[3] += " jo@example.org"
    texts[4] = " ".join(generate_words(20_000, seed=4))
    texts |= {50: None, 51: "", 52: "12 34", 60: texts[1], 61: f"{texts[2]} kalo"}
    rows = [
        (i, text, "aa", ["a", "b", None][i % 3], len(text or ""))
        for i, text in texts.items()
    ]
    rows += [rows[0], (53, "это другой язык", None, "a", None)]
    rows += [(41, "kalo mine suta", None, "a", None)]
    filtered, deduplicated, redacted, mixed, packed = stage_results(rows)

    assert sorted(row.doc_id for row in filtered) == [0, *range(40), 41, 60, 61]
    assert sorted(row.doc_id for row in deduplicated) == [*range(40), 41]
    changed = {row[:2] for row in redacted} - {row[:2] for row in deduplicated}
    assert changed == {(3, texts[3].replace("jo@example.org", "[EMAIL]"))}
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    packed_doc_counts = Counter(piece.doc_id for piece in packed if piece.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path, monkeypatch):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert (sequences_df.columns, sequences_df.count()) == (
        ["sequence_id", "ids", "offsets"],
        0,
    )


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark):
    df = table(
        spark,
        [(1, "kalo", None, None, 4), (2, "12", None, None, 2), (None,) * 5],
        SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, df, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_null_and_empty_documents(
    spark, name, stage
):
    rows = [
        (*row, None, None, None)
        for row in [(None, None), (1, None), (2, ""), (3, "kalo")]
    ]
    actual = stage(spark, table(spark, rows, SCHEMA), "").collect()
    assert {row.doc_id for row in actual} == {None, 1, 2, 3}
