"""Reference SQL implementations of the built-in queries.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect, over views named after
the tables of a :class:`~cabledger.sources.dataset.Dataset`. They favor obvious correctness
over performance, and the tests compare the Spark results against them. A ``${name}``
placeholder in a statement expands to the contents of ``name.sql``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load the statement in ``<name>.sql`` and expand its includes."""
    path = next(_PACKAGE.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"no SQL statement is called {name}")
    return expand_includes(path.read_text(encoding="utf-8").strip())


def expand_includes(statement: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the contents of ``name.sql``."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql(match[1]), statement)
