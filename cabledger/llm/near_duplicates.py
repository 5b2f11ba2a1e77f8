"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text in one scan. Documents with identical shingle sets become one *variant*.
2. Assign variants with a matching band of registers to the same LSH bucket.
3. Within each bucket, cluster candidate variants by the collision-corrected similarity estimate.
4. Fetch texts for clustered variants only, and verify the edges on their full shingle sets.

Documents that share a long passage can form an oversized bucket or cluster without being
duplicates. To avoid all-pairs comparison, an oversized bucket is passed to step 4 whole, and an
oversized cluster is first split by its rare shingles.

With 42 bands of 6 registers, the false negative rate is three in a million at a similarity of
exactly 0.8, and two in a billion at 0.85. Bucket and cluster sizes are not capped.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    lpad,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from cabledger.llm import hyperminhash
from cabledger.llm.components import connected_components, label_components
from cabledger.llm.group_links import MatchFunction, link_within_groups
from cabledger.llm.prefix_filter import split_groups
from cabledger.llm.tables import materialize_lookup_table
from cabledger.llm.text import Words, hash_strings, text_chunks, text_or_empty
from cabledger.sources.scratch import materialize

# Maximum probability of missing a pair whose similarity is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A task compares two blocks at a time, each with this many sketches or shingles.
SKETCHES_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1 << 17

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Compute ``n_shingles``, ``component_id`` and ``kept`` per row of ``doc_id`` and ``text``.

    Texts are split on ASCII whitespace, with only A to Z lowercased. Two documents match if the
    Jaccard similarity of their shingle sets is at least ``min_percent`` percent. Each connected
    component is identified by its smallest id, and that document is the one kept.

    A text with fewer than ``shingle_words`` words has one shingle. A text that is null or has no
    words has no shingles and matches nothing. Long texts are not truncated. Every row is returned,
    and rows with duplicate ids are each grouped by their own text. A row with a null id matches
    nothing, has a null component and is kept. Other columns are ignored, and empty input produces
    an empty result.
    """
    return _assign_duplicate_groups(documents, shingle_words, min_percent).drop(
        "text_hash"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns.

    Retained rows are also deduplicated on id and text.
    """
    join_keys = ["doc_id", "text_hash"]
    duplicate_keys = materialize_lookup_table(
        _assign_duplicate_groups(documents, shingle_words, min_percent)
        .groupBy(*join_keys, "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    keyed = documents.select(struct("*").alias("row"), _doc_id(), _text_hash())
    deduplicated = keyed.join(duplicate_keys, join_keys, "anti")
    repeated_keys = duplicate_keys.filter("kept")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed.join(repeated_keys, join_keys, "semi").dropDuplicates(join_keys)
        )
    return deduplicated.select("row.*")


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's single window does not overlap the next text.
    padding = shingle_words - 1
    starts = words.bounds + np.arange(len(texts) + 1) * padding
    padded = np.zeros(starts[-1] + padding, np.uint64)
    positions = np.arange(len(words.codes)) + words.owners * padding
    padded[positions] = hash_strings(words.distinct)[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        hashes = (hashes ^ (hashes >> np.uint64(32))) + padded[
            offset : offset + len(hashes)
        ]
        hashes *= _HASH_MULTIPLIER
    for start, count in zip(starts[:-1].tolist(), words.counts.tolist(), strict=True):
        shingles = np.sort(hashes[start : start + max(count - padding, min(count, 1))])
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def choose_band_width(similarity: float) -> int:
    """Return the most registers per band that meet ``MAX_FALSE_NEGATIVE_RATE`` at this similarity."""
    widths = range(1, hyperminhash.BUCKETS + 1)
    valid_widths = (
        r
        for r in widths
        if (1 - similarity**r) ** (hyperminhash.BUCKETS // r) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    texts = documents.select(
        _doc_id(), _text_hash(), text_or_empty("text").alias("text")
    )
    schema = "doc_id long, text_hash long, n_shingles long, set_hash binary, registers binary"
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_texts, shingle_words), schema)
    )

    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = F.min(
        struct("doc_id", "text_hash", "n_shingles", "registers")
    ).alias("first")
    variants = materialize(
        sketches.filter(is_eligible)
        .groupBy("set_hash")
        .agg(representative)
        .select(monotonically_increasing_id().alias("node"), "set_hash", "first.*")
    )
    clusters = label_components(_find_candidate_edges(variants, min_percent / 100))
    candidates = materialize(_with_texts(clusters.join(variants, "node"), texts))
    roots = connected_components(
        _verify_candidate_edges(candidates, shingle_words, min_percent)
    )

    components = materialize(
        variants.join(roots, "node", "left").select(
            "set_hash", "doc_id", coalesce("root", "node").alias("root")
        )
    )
    component_ids = materialize(
        components.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    columns = ["doc_id", "text_hash", "n_shingles"]
    with_roots = sketches.filter(is_eligible).join(
        components.drop("doc_id"), "set_hash"
    )
    labelled = with_roots.join(component_ids, "root").select(*columns, "component_id")
    ineligible = sketches.filter(~is_eligible).select(
        *columns, col("doc_id").alias("component_id")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return labelled.union(ineligible).withColumn("kept", is_canonical)


def _find_candidate_edges(variants: DataFrame, similarity: float) -> DataFrame:
    """Return edges between variants that share an LSH band and whose sketches could be a match."""
    band_width = choose_band_width(similarity)
    band_starts = sequence(
        lit(1), lit(hyperminhash.BUCKETS - band_width + 1), lit(band_width)
    )
    bucket = xxhash64("start", substring("registers", col("start"), band_width))
    bands = variants.select(
        "node", "registers", explode(band_starts).alias("start")
    ).select("node", bucket.alias("group"))
    shared_buckets = materialize(
        bands.groupBy("group")
        .agg(F.count("*").alias("total_weight"))
        .filter("total_weight > 1")
    )
    encoded_size = unhex(lpad(F.hex("n_shingles"), 8, "0"))
    sketches = variants.select(
        "node", concat("registers", encoded_size).alias("payload")
    )
    members = materialize(bands.join(shared_buckets, "group")).join(sketches, "node")
    # Allow the estimate to fall six standard errors below the threshold before pruning a pair.
    min_estimate = similarity - 6 * math.sqrt(
        similarity * (1 - similarity) / hyperminhash.BUCKETS
    )
    return link_within_groups(
        members.withColumns({"weight": lit(1), "hub": lit(None).cast("long")}),
        partial(_sketch_matcher, min_estimate),
        SKETCHES_PER_BLOCK,
        link_crowds=_link_to_group_root,
    )


def _link_to_group_root(members: DataFrame) -> DataFrame:
    roots = materialize(members.groupBy("group").agg(F.min("node").alias("root")))
    return members.join(roots, "group").select("node", "root")


def _with_texts(clustered: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each variant's ``group``, ``node``, ``weight`` and one of its texts as ``payload``."""
    # The base weight limits the number of short texts per block. Weight is capped at one block.
    base_weight = SHINGLES_PER_BLOCK // SKETCHES_PER_BLOCK
    weight = F.least(col("n_shingles") + base_weight, lit(SHINGLES_PER_BLOCK)).alias(
        "weight"
    )
    lookup = materialize_lookup_table(
        clustered.select("group", "node", "doc_id", "text_hash", weight)
    )
    return (
        texts.join(lookup, ["doc_id", "text_hash"])
        .select("group", "node", "weight", col("text").alias("payload"))
        .dropDuplicates(["node"])
    )


def _verify_candidate_edges(
    candidates: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return edges within each cluster whose exact Jaccard similarity meets the threshold."""
    matcher = partial(_exact_matcher, shingle_words, min_percent)

    def link_oversized_groups(oversized: DataFrame) -> DataFrame:
        texts = oversized.select("group", "node", col("payload").alias("text"))
        schema = "group long, node long, size long, element long"
        shingles = texts.mapInArrow(partial(_list_shingles, shingle_words), schema)
        subgroups = split_groups(shingles, min_percent)
        members = materialize(
            oversized.select("node", "weight", "payload").join(subgroups, "node")
        )
        return link_within_groups(
            _with_group_weight_and_hub(members, col("ties")),
            matcher,
            SHINGLES_PER_BLOCK,
        )

    members = _with_group_weight_and_hub(candidates, -col("weight"))
    return link_within_groups(
        members, matcher, SHINGLES_PER_BLOCK, link_crowds=link_oversized_groups
    )


def _with_group_weight_and_hub(members: DataFrame, centrality: Column) -> DataFrame:
    """Add each group's ``total_weight``, and its most central node as ``hub``."""
    hub = F.max(struct(centrality, "node"))["node"].alias("hub")
    group_stats = members.groupBy("group").agg(
        F.sum("weight").alias("total_weight"), hub
    )
    return members.join(materialize(group_stats), "group")


def _sketch_texts(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        shingle_sets = list(iter_shingle_sets(chunk["text"], shingle_words))
        registers = [
            hyperminhash.build_sketch(s).tobytes() if len(s) else b""
            for s in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": [len(s) for s in shingle_sets],
                "set_hash": [xxhash.xxh3_128_digest(s) for s in shingle_sets],
                "registers": registers,
            }
        )


def _list_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        shingle_sets = list(iter_shingle_sets(chunk["text"], shingle_words))
        sizes = [len(hashes) for hashes in shingle_sets]
        metadata = chunk.drop_columns("text").append_column("size", pa.array(sizes))
        exploded = metadata.take(np.repeat(np.arange(len(shingle_sets)), sizes))
        yield exploded.append_column(
            "element", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def _sketch_matcher(least: float, payloads: list[bytes]) -> MatchFunction:
    """Build a matcher that accepts pairs with an estimated Jaccard similarity of ``least`` or more.

    Each payload holds a sketch's registers followed by its set size in four bytes.
    """
    matrix = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
    registers = matrix[:, :-4]
    sizes = matrix[:, -4:].view(">u4")[:, 0]

    def matches(i: int, others: np.ndarray) -> np.ndarray:
        estimates = hyperminhash.estimate_jaccard(
            registers[i], sizes[i], registers[others], sizes[others]
        )
        return estimates >= least

    return matches


def _exact_matcher(
    shingle_words: int, min_percent: int, texts: list[str]
) -> MatchFunction:
    shingle_sets = list(
        iter_shingle_sets(pa.array(texts, pa.large_string()), shingle_words)
    )
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    encoded_sets = np.split(encoded.indices.to_numpy(), sizes.cumsum()[:-1])

    def matches(i: int, others: np.ndarray) -> np.ndarray:
        in_query = np.zeros(len(encoded.dictionary), bool)
        in_query[encoded_sets[i]] = True
        is_shared = in_query.take(np.concatenate([encoded_sets[j] for j in others]))
        overlap = np.add.reduceat(
            is_shared, sizes[others].cumsum() - sizes[others], dtype=np.int64
        )
        return 100 * overlap >= min_percent * (sizes[i] + sizes[others] - overlap)

    return matches


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _text_hash() -> Column:
    """Hash the text to form a composite join key with ``doc_id``, which may not be unique."""
    return xxhash64("text").alias("text_hash")
