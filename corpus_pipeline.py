"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Results are materialized between stages, so no stage is recomputed and losing an
executor only reruns that executor's tasks.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cabledger.llm import mixing, packing, recipe
from cabledger.llm.language import train_language_model
from cabledger.llm.near_duplicates import drop_near_duplicates
from cabledger.llm.personal_data import redact_documents
from cabledger.llm.vocabulary import resolve_tokenizer_path
from cabledger.session import build_session
from cabledger.sources.scratch import LoopState

MIN_LANGUAGE_SCORE = 0.9

# Keep Arrow batches small: executors hold several copies of each, off-heap and in Python workers.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Drops texts that are null, have no letters or are in another language. A null or incorrect
    ``lang`` does not exclude a document. If no row is labelled, all texts with a letter are kept.
    Duplicate rows are treated alike, other columns pass through, and empty input returns no rows.
    """
    _limit_arrow_batch_size(spark)
    model = train_language_model(
        docs, resolve_tokenizer_path(recipe.LANGUAGE_VOCABULARY_FILE)
    )
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id per group.

    Texts without words and rows with a null id are never treated as duplicates. Other columns
    pass through, and empty input returns no rows.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` if present.

    All rows are kept, including duplicates. Null text stays null and gets a null length. Other
    columns pass through, and empty input returns no rows.
    """
    redacted_df = redact_documents(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears 0-2 times and keeps its id.

    A null source is a separate source, and null text counts as zero words. Rows with the same id
    and source are sampled together. Other columns pass through, and empty input returns no rows.
    """
    sizes, targets = recipe.compute_sizes_and_targets(docs)
    nested_df = docs.select("doc_id", "source", struct("*").alias("row"))
    return mixing.mix_documents(nested_df, sizes, targets).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into pieces, each with a position in a training sequence.

    A document that appears twice is packed twice, and null text yields only the end token. Other
    columns are dropped, and empty input returns no rows.
    """
    _limit_arrow_batch_size(spark)
    return packing.pack_pieces(recipe.tokenize_documents(docs), recipe.SEQUENCE_TOKENS)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``, retaining only the latest output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    state = LoopState()
    for _, stage in STAGES:
        docs, _ = state.advance(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write whole training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(arguments)
    packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
