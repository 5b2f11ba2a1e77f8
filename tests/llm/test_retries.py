"""Tests that task retries, such as those after executor loss, do not change results."""

import pytest
from pyspark import TaskContext

from cabledger.llm import packing, recipe
from cabledger.llm.near_duplicates import find_near_duplicates
from tests.llm.support import make_documents, generate_words


@pytest.fixture
def steady(spark):
    return make_documents(
        spark, [" ".join(generate_words(300, doc_id % 50)) for doc_id in range(150)]
    )


@pytest.fixture
def flaky(steady, tmp_path):
    """Yield the same documents, failing each task's first attempt after it emits all batches."""
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("failure made up for the test")

    df = steady.select("doc_id", "text")
    yield df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_near_duplicate_groups_are_unaffected_by_retries(flaky):
    actual = find_near_duplicates(flaky).select("doc_id", "component_id").collect()
    assert sorted(actual) == [(doc_id, doc_id % 50) for doc_id in range(150)]


def test_packing_is_deterministic_across_retries(steady, flaky):
    expected, actual = (
        packing.pack_pieces(recipe.tokenize_documents(df)).collect()
        for df in (steady, flaky)
    )
    assert sorted(expected) == sorted(actual)
