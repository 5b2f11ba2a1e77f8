import re
from pathlib import Path

from cabledger.llm import queries
from tests.support.discovery import discover_queries

GUIDE = (Path(__file__).resolve().parents[2] / "docs" / "corpus.md").read_text("utf-8")


def test_all_builtin_queries_are_documented():
    assert {query.__name__ for query in discover_queries(queries)} <= set(
        re.findall(r"`(\w+)`", GUIDE)
    )


def test_guide_example_runs(spark, sample_folder, monkeypatch):
    (example,), namespace = re.findall(r"```python\n(.*?)```", GUIDE, re.S), {}
    monkeypatch.setattr("cabledger.session.build_session", lambda: spark)
    exec(example.replace("/corpus/", f"{sample_folder}/"), namespace)
    assert namespace["sequences"].count() > 100
