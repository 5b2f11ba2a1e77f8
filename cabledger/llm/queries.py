"""Queries that run the operators with production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as a
file or directory named ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
    struct,
    transform,
)

from cabledger.llm import mixing, packing, personal_data, recipe
from cabledger.llm.embedding_duplicates import find_embedding_duplicates
from cabledger.llm.language import train_language_model
from cabledger.llm.main_text import main_text
from cabledger.llm.near_duplicates import find_near_duplicates
from cabledger.llm.neighbours import find_nearest_neighbours
from cabledger.llm.personal_data_kinds import VALIDATED_KINDS
from cabledger.llm.pseudo_likelihood import train_masked_model
from cabledger.llm.quality import train_quality_model
from cabledger.llm.vocabulary import resolve_tokenizer_path
from cabledger.sources.scratch import materialize


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicates(
        _read_table(spark, sf_dir, "documents"), shingle_words=4
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks = recipe.tokenize_documents(_read_table(spark, sf_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    chunk_metadata = materialize(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
    return packing.pack_pieces(chunk_metadata, recipe.SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = _read_table(spark, sf_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return find_embedding_duplicates(
        _read_table(spark, sf_dir, "embeddings"), min_cosine=0.95
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the validated kinds."""
    candidates = personal_data.find_candidate_spans("text").alias("found")
    candidates_df = materialize(
        _read_table(spark, sf_dir, "documents").select("doc_id", candidates)
    )
    spans = personal_data.fit_span_classifier(candidates_df, "found").spans("found")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(column: Column | str) -> Column:
        entries = transform(
            column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return candidates_df.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in VALIDATED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*VALIDATED_KINDS)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a full-corpus model."""
    documents = _read_table(spark, sf_dir, "documents")
    return train_masked_model(documents).score(documents)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th vector id."""
    vectors = _read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    ).neighbours


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    sizes, targets = recipe.compute_sizes_and_targets(
        _read_table(spark, sf_dir, "documents")
    )
    mixed = mixing.mix_documents(sizes.drop("size"), sizes, targets)
    join_key = struct("doc_id", "source").alias("identity")
    epochs = mixed.groupBy(join_key).agg((F.max("epoch") + 1).alias("epochs"))
    sampled_words = col("size") * coalesce("epochs", lit(0))
    targets = targets.withColumnRenamed("source", "target_source")
    return (
        sizes.select("*", join_key)
        .join(epochs, "identity", "left")
        .join(targets, col("source").eqNullSafe(col("target_source")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = _read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    model = train_language_model(
        documents.filter(~held_out),
        resolve_tokenizer_path(recipe.LANGUAGE_VOCABULARY_FILE),
    )
    scored = documents.select("doc_id", held_out, model.identify("text").alias("found"))
    return scored.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality, holding out one of three label folds from training."""
    documents = _read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    labels = _read_table(spark, sf_dir, "labels").filter(~held_out)
    length_bucket = floor(log2("n_chars"))
    score = train_quality_model(documents, labels, metadata=[length_bucket]).score(
        "text"
    )
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold, based on the checksum of its id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")
