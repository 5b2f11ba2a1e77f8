"""Pack tokenized documents into training sequences with shortest-pack-first histogram packing.

Planning needs only the histogram of piece lengths, which has at most ``capacity`` entries
regardless of corpus size. A plan entry says "pieces of length 300 with ranks 0 to 4,999 go into
sequences 70,000 onwards, at offset 700"; each piece is joined to the plan on its length and its
rank within that length. See Krell et al., "Efficient Sequence Packing without Cross-contamination".
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
)

from cabledger.llm.tables import (
    materialize_lookup_table,
    compute_cumulative_offsets,
    hash_uniform,
)
from cabledger.llm.text import text_chunks, text_or_empty
from cabledger.llm.vocabulary import BytePairVocabulary
from cabledger.sources.inline import inline_table

ID_TYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """Assigns a rank range of equal-length pieces to consecutive sequences of the same pattern."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null or empty text yields only the EOS token. Long text yields full pieces and a remainder. Each
    row is a document, including duplicates and rows with a null id. Other columns are ignored, and
    empty input yields no pieces.
    """
    vocabulary = BytePairVocabulary.read(tokenizer_path)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoding().encode_to_numpy
        for chunk in text_chunks(batches):
            pieces = []
            for row, text in enumerate(chunk["text"].to_pylist()):
                ids = (
                    encode(text, allowed_special="all").astype(ID_TYPE).tobytes()
                    + eos_bytes
                )
                num_tokens = len(ids) // bytes_per_id
                for start in range(0, num_tokens, capacity):
                    piece = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    pieces.append(
                        (row, start, len(piece) // bytes_per_id, num_tokens, piece)
                    )
            rows, *columns = map(pa.array, zip(*pieces, strict=True))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch([chunk["doc_id"].take(rows), *columns], names)

    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked by a
    hash, so the result is deterministic and adjacent documents are not packed together; duplicates
    get separate slots. Existing ``sequence_id`` or ``offset`` columns are replaced, and all other
    columns are preserved. A length outside 1 to ``capacity`` raises ``ValueError``.

    ``pieces`` is read twice and shuffled once. Materialize it first to avoid tokenizing twice, at
    the cost of disk space.
    """
    key_columns = ["doc_id", "start"]
    payload = struct("*").alias("piece")
    keyed = pieces.drop("sequence_id", "offset").select(*key_columns, "length", payload)
    ranked, totals = compute_cumulative_offsets(
        keyed, "length", hash_uniform(*key_columns), lit(1), ties=key_columns
    )
    valid_length = when(col("key").between(1, capacity), col("key"))
    histogram = dict(totals.groupBy(valid_length).sum("weight").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = shortest_pack_first(histogram, capacity)
    types = dict.fromkeys(Placement._fields, "long")
    plan = materialize_lookup_table(
        inline_table(pieces.sparkSession, placements, **types)
    )
    slot = col("position") - col("first_rank")
    placed = ranked.join(plan, "length").filter((slot >= 0) & (slot < col("pieces")))
    sequence_index = call_function("div", slot, col("per_sequence"))
    return placed.select(
        "piece.*",
        (col("first_sequence") + sequence_index).alias("sequence_id"),
        (col("first_offset") + slot % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences with ``sequence_id``, ``ids`` and piece ``offsets``.

    The offsets are needed to build attention masks. Padding is left to the data loader.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), expr("pieces.offset AS offsets")
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign pieces, longest first, to the emptiest packs, creating new packs when none has room.

    Packs with the same pattern of lengths are stored as one entry with a count, so the runtime
    depends on the number of patterns and not on the number of pieces.
    """
    patterns: list[tuple[int, int, int]] = (
        []
    )  # min-heap of (tokens used, first sequence, count)
    placements, next_id = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                used, first_id, available = heapq.heappop(patterns)
                per_pack, num_packs = 1, min(available, remaining)
                if num_packs < available:
                    heapq.heappush(
                        patterns, (used, first_id + num_packs, available - num_packs)
                    )
            else:
                # No existing pack has room, so fill each new pack with as many pieces as fit.
                per_pack = min(capacity // length, remaining)
                used = 0
                first_id = next_id
                num_packs = remaining // per_pack
                next_id += num_packs
            placements.append(
                Placement(length, rank, num_packs * per_pack, first_id, per_pack, used)
            )
            heapq.heappush(patterns, (used + per_pack * length, first_id, num_packs))
            rank += num_packs * per_pack
    return placements
