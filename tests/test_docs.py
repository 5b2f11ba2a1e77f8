import re
from pathlib import Path

from tests.support.discovery import ALL_QUERIES
from tests.support.trips import (
    TYPED_ARROW_SCHEMA,
    make_trips_failing_each_rule,
    write_rows,
)

ROOT = Path(__file__).resolve().parents[1]


def test_every_builtin_query_is_documented():
    documented_names = set(
        re.findall(r"`(\w+)`", (ROOT / "docs" / "queries.md").read_text("utf-8"))
    )
    assert {query.__name__ for query in ALL_QUERIES} <= documented_names


def test_readme_python_example_runs(spark, tmp_path, monkeypatch, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text("utf-8"), re.S
    )
    for month in ("2023-01", "2023-02"):
        write_rows(
            tmp_path / "incoming" / f"trips_{month}.parquet",
            make_trips_failing_each_rule(),
            TYPED_ARROW_SCHEMA,
        )
    monkeypatch.setattr("cabledger.session.build_session", lambda: spark)
    exec(example.replace("/data/", f"{tmp_path}/"), {})
    assert "'outlier_long_trips': 0" in capsys.readouterr().out
