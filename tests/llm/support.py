"""Helpers for building small test corpora. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = (
    """row key slice order weight position node root group tile payload found spans
size place first blocks cell quota source_key text_hash set_hash kept count label score list
query piece document copies rank a.b""".split()
)


def table(spark, data, schema):
    """Create a DataFrame with at most three partitions from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in data]
    data = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(data, struct_type).coalesce(3)


def make_documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from texts with their index as id."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def embeddings(spark, vectors, ids=None):
    vector_lists = [v.tolist() if isinstance(v, np.ndarray) else v for v in vectors]
    rows = zip(
        range(len(vector_lists)) if ids is None else ids, vector_lists, strict=True
    )
    return with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def generate_words(count, seed, syllables="ka lo mi ne su ta ri po ve du".split()):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def find_component_roots(adjacency):
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ):
        roots = next_roots
    return roots.tolist()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
