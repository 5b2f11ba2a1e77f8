"""Maximum inner product search with an inverted file (IVF) index and an adaptive dimension scan.

Vectors are assigned to the nearest k-means centroid. The inverted lists are concatenated and split
into shards of bounded size, so a large list spans several shards. Each query is routed to the
shards holding its nearest lists, where :mod:`cabledger.llm.dimension_scan` prunes the candidates.
The number of lists to probe is calibrated by brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cabledger.llm.dimension_scan import (
    ColumnBlocks,
    random_rotation,
    scan_with_pruning,
)
from cabledger.llm.tables import repartition_and_group
from cabledger.llm.vectors import (
    as_matrix,
    row_blocks,
    normalize_rows,
    filter_valid_vectors,
)
from cabledger.sources.inline import inline_table
from cabledger.sources.scratch import materialize, materialize_with_metrics

_PRODUCT_BATCH_SIZE = 1 << 18
_KMEANS_ITERATIONS = 10
_SCORED_SCHEMA = "query long, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. All vectors are indexed; only k-means and the recall audit use samples."""

    min_recall: float = 0.96
    audit_queries: int = 256
    training_rows: int = 32_768
    max_lists: int = 2048
    shard_rows: int = 16_384
    task_queries: int = 1024


@dataclass(frozen=True)
class SearchResult:
    """``neighbours`` has ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``."""

    neighbours: DataFrame
    audited: DataFrame
    lists: int
    probed_lists: int

    def recall(self) -> float:
        """Return the fraction of the audit queries' true neighbours found by the search."""
        missed = self.audited.join(self.neighbours, ["query_id", "vec_id"], "anti")
        return 1 - missed.count() / max(1, self.audited.count())


@dataclass(frozen=True)
class _InvertedLists:
    """The centroids, sizes and shard layout of the inverted lists."""

    centres: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    def by_promise(self, queries: np.ndarray) -> np.ndarray:
        """Return all list ids for each query, by descending cosine similarity to the centroid."""
        return np.argsort(
            -(normalize_rows(queries) @ self.centres.T), axis=1, kind="stable"
        )

    def probed(self, queries: np.ndarray, probes: int, k: int) -> np.ndarray:
        """Return a mask of each query's ``probes`` nearest lists, extended to exceed ``k`` rows."""
        probe_mask = _top_k_mask(normalize_rows(queries) @ self.centres.T, probes)
        underfilled = np.flatnonzero(probe_mask @ self.sizes <= k)
        order = self.by_promise(queries[underfilled])
        rows_before = self.sizes[order].cumsum(axis=1) - self.sizes[order]
        probe_mask[underfilled[:, None], order] = rows_before <= k
        return probe_mask

    def shards_holding(self, probe_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, shard) pairs where the shard overlaps a list the query probes."""
        list_ends = self.sizes.cumsum()
        shard_starts = np.arange(0, list_ends[-1], self.shard_rows)
        first = list_ends.searchsorted(shard_starts, "right")
        last = list_ends.searchsorted(
            np.minimum(shard_starts + self.shard_rows, list_ends[-1])
        )
        prefix_sums = np.pad(probe_mask.cumsum(axis=1), ((0, 0), (1, 0)))
        return np.nonzero(prefix_sums[:, last + 1] > prefix_sums[:, first])


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find the approximate top ``k`` vectors for each query, ranked by descending inner product.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches a row with its own id.
    Scores are computed in double precision from the original vectors; ties go to the smaller id.
    With ``k`` candidates or fewer, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or contain a null
    or non-finite component. Shorter vectors are zero-padded. Duplicate rows count as separate
    candidates or queries. Other columns are ignored, and if either input is empty the result is
    empty.
    """
    vectors = filter_valid_vectors(vectors)
    max_dimensions = F.max(size("embedding"))
    numbered_queries = filter_valid_vectors(queries).select(
        monotonically_increasing_id().alias("query"),
        col("vec_id").alias("query_id"),
        "embedding",
    )
    queries, metrics = materialize_with_metrics(
        numbered_queries, dimensions=max_dimensions
    )
    count, dimensions = vectors.agg(F.count("*"), max_dimensions).first()
    if not count or not metrics["rows"]:
        types = {"query_id": "long", "rank": "int", "vec_id": "long", "score": "double"}
        empty_df = inline_table(vectors.sparkSession, [], **types)
        return SearchResult(empty_df, empty_df, 0, 0)

    index, lists = _build_index(
        vectors, count, max(dimensions, metrics["dimensions"]), settings
    )
    sample = _sample_by_hash(queries, metrics["rows"], settings.audit_queries)
    ground_truth = materialize(_find_exact_neighbours(index, sample, lists, k))
    depths = ground_truth.select("list_depth").toArrow()["list_depth"].to_numpy()
    probes = (
        int(np.quantile(depths, settings.min_recall, method="higher"))
        if len(depths)
        else 1
    )
    candidates = _scan_shards(index, queries, lists, probes, k, settings.task_queries)
    neighbours = _best(candidates, k).select("query_id", "rank", "vec_id", "score")
    return SearchResult(neighbours, ground_truth, len(lists.sizes), probes)


def _build_index(
    vectors: DataFrame, count: int, dimensions: int, settings: SearchSettings
) -> tuple[DataFrame, _InvertedLists]:
    """Train the centroids and assign each vector a ``list`` and a ``shard``."""
    sample = as_matrix(
        _sample_by_hash(vectors, count, settings.training_rows)["embedding"], dimensions
    )
    centres = _spherical_kmeans(
        normalize_rows(sample), min(math.isqrt(count), settings.max_lists)
    )

    def assign_lists(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centres(normalize_rows(as_matrix(embeddings, dimensions)), centres)
        )

    index = materialize(
        vectors.withColumn("list", arrow_udf(assign_lists, "long")("embedding"))
    )
    sizes = np.zeros(len(centres), int)
    for list_id, row_count in index.groupBy("list").count().collect():
        sizes[list_id] = row_count
    list_id = col("list").cast("int")
    offset = pmod(xxhash64("vec_id"), lit(sizes)[list_id])
    shard = floor((lit(sizes.cumsum() - sizes)[list_id] + offset) / settings.shard_rows)
    return index.withColumn("shard", shard), _InvertedLists(
        centres, sizes, settings.shard_rows
    )


def _find_exact_neighbours(
    index: DataFrame, sample: pa.Table, lists: _InvertedLists, k: int
) -> DataFrame:
    """Brute-force the sampled queries, recording the probe count needed to reach each neighbour."""
    dimensions = lists.centres.shape[1]
    queries = as_matrix(sample["embedding"], dimensions)
    query_keys = sample["query"].to_numpy()
    query_ids = sample["query_id"].to_numpy()
    depths = lists.by_promise(queries).argsort(axis=1) + 1

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("vec_id") for batch in batches):
            ids = batch["vec_id"].to_numpy()
            vectors = as_matrix(batch["embedding"], dimensions)
            not_self = query_ids[:, None] != ids
            products = np.where(not_self, queries @ vectors.T, -np.inf)
            query, row = np.nonzero(_top_k_mask(products, k) & not_self)
            scores = _exact(queries, query, vectors, row)
            list_depths = depths[query, batch["list"].to_numpy()[row]]
            columns = [
                query_keys[query],
                query_ids[query],
                ids[row],
                scores,
                list_depths,
            ]
            yield pa.record_batch(
                columns, ["query", "query_id", "vec_id", "score", "list_depth"]
            )

    return _best(
        index.mapInArrow(score_batches, f"{_SCORED_SCHEMA}, list_depth long"), k
    )


def _scan_shards(
    index: DataFrame,
    queries: DataFrame,
    lists: _InvertedLists,
    probes: int,
    k: int,
    task_queries: int,
) -> DataFrame:
    """Return the top ``k`` per query and shard. Hot shards are salted across more tasks."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in row_blocks(len(batch), 256)):
                vectors = as_matrix(chunk["embedding"], lists.centres.shape[1])
                query, shard = lists.shards_holding(lists.probed(vectors, probes, k))
                yield chunk.take(query).append_column("shard", pa.array(shard))

    def scan_group(shard_queries: pa.Table, listed: pa.Table) -> pa.Table:
        return _scan_shard(shard_queries, listed, lists, probes, k)

    schema = queries.withColumn("shard", lit(0).cast("long")).schema
    routed = materialize(queries.mapInArrow(route_queries, schema))
    task_counts = routed.groupBy("shard").agg(
        ceil(F.count("*") / task_queries).alias("tasks")
    )
    task_counts, metrics = materialize_with_metrics(task_counts, tasks=F.sum("tasks"))
    query_side = routed.join(task_counts, "shard").withColumn(
        "task", pmod(xxhash64("query_id"), "tasks")
    )
    task_ids = explode(sequence(lit(0), col("tasks") - 1))
    index_side = index.join(task_counts.toDF("shard", "tasks"), "shard").withColumn(
        "task", task_ids
    )
    query_side, index_side = (
        repartition_and_group(side, metrics["tasks"], "shard", "task")
        for side in (query_side, index_side)
    )
    return query_side.cogroup(index_side).applyInArrow(scan_group, _SCORED_SCHEMA)


def _scan_shard(
    shard_queries: pa.Table,
    listed: pa.Table,
    lists: _InvertedLists,
    probes: int,
    k: int,
) -> pa.Table:
    """Scan a shard's lists, using each query's current ``k``-th best score as pruning threshold."""
    dimensions = lists.centres.shape[1]
    listed = listed.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    queries, vectors = (
        as_matrix(side["embedding"], dimensions) for side in (shard_queries, listed)
    )
    query_ids = shard_queries["query_id"].to_numpy()
    ids = listed["vec_id"].to_numpy()
    rotation = random_rotation(dimensions)
    rotated_queries = ColumnBlocks(queries @ rotation)
    rotated_vectors = ColumnBlocks(vectors @ rotation)
    probe_mask = lists.probed(queries, probes, k)
    # Allow for rounding error from the rotation so that tied candidates are not pruned.
    tolerance = 1e-9 * np.sqrt(rotated_queries.squares[-1])

    top_k = _TopKBuffer(len(queries), k)
    bounds = listed["list"].to_numpy().searchsorted(np.arange(len(lists.sizes) + 1))
    for list_id in np.flatnonzero((np.diff(bounds) > 0) & probe_mask.any(axis=0)):
        active_queries = np.flatnonzero(probe_mask[:, list_id])
        step = _PRODUCT_BATCH_SIZE // len(active_queries) + 1
        for start in range(bounds[list_id], bounds[list_id + 1], step):
            rows = slice(start, min(start + step, bounds[list_id + 1]))
            error = tolerance * np.sqrt(rotated_vectors.squares[-1, rows].max())
            thresholds = top_k.scores[:, -1] - error
            query, row, products = scan_with_pruning(
                rotated_queries, active_queries, thresholds, rotated_vectors, rows
            )
            not_self = query_ids[query] != ids[row]
            query = query[not_self]
            row = row[not_self]
            products = products[not_self]
            is_candidate = _top_k_candidates(
                query, row - rows.start, products, error, k
            )
            query = query[is_candidate]
            row = row[is_candidate]
            top_k.admit(query, ids[row], _exact(queries, query, vectors, row))

    query, rank = np.nonzero(top_k.scores > -np.inf)
    results = shard_queries.select(["query", "query_id"]).take(query)
    return results.append_column("vec_id", [top_k.ids[query, rank]]).append_column(
        "score", [top_k.scores[query, rank]]
    )


def _top_k_candidates(
    query: np.ndarray,
    row_offset: np.ndarray,
    products: np.ndarray,
    error: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of pairs that may be in their query's top ``k``, allowing for ``error``."""
    exceeds_k = np.bincount(query, minlength=len(error)) > k
    thresholds = np.full(len(error), -np.inf)
    if exceeds_k.any():
        pair_mask = exceeds_k[query]
        matrix_rows = exceeds_k.cumsum() - 1
        score_matrix = np.full((exceeds_k.sum(), row_offset.max() + 1), -np.inf)
        score_matrix[matrix_rows[query[pair_mask]], row_offset[pair_mask]] = products[
            pair_mask
        ]
        thresholds[exceeds_k] = np.partition(score_matrix, -k, axis=1)[:, -k]
    return products >= (thresholds - 2 * error)[query]


def _top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` largest values without sorting; ties go to the first."""
    k = min(k, values.shape[1])
    kth_largest = np.partition(values, -k, axis=1)[:, [-k]]
    above = values > kth_largest
    tied = values == kth_largest
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))


class _TopKBuffer:
    """The running top ``k`` candidates for each query, in rank order."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.zeros((queries, k), np.int64)

    def admit(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected, k = np.unique(query), self.ids.shape[1]
        query = np.concatenate([np.repeat(affected, k), query])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        order = np.lexsort((ids, -scores, query))
        top_indices = order[query[order].searchsorted(affected)[:, None] + np.arange(k)]
        self.ids[affected], self.scores[affected] = (
            ids[top_indices],
            scores[top_indices],
        )


def _exact(
    queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right so that identical vectors always tie."""
    scores = np.empty(len(row))
    for block in row_blocks(len(row), _PRODUCT_BATCH_SIZE // vectors.shape[1] + 1):
        scores[block] = (queries[query[block]] * vectors[row[block]]).cumsum(axis=1)[
            :, -1
        ]
    return scores


def _best(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= k)


def _sample_by_hash(df: DataFrame, row_count: int, limit: int) -> pa.Table:
    """Sample the ``limit`` rows with the smallest hashes out of ``row_count``, ordered by hash.

    Each task sends its top ``limit`` rows to a single task, which can add up to the whole table.
    Hashes are uniformly distributed, so those well above the expected cutoff are filtered out
    first. If too few rows remain, as can happen with duplicates, fall back to the full table.
    """
    hash_columns = [name for name in df.columns if name != "query"]
    hashed = df.withColumn("hash", xxhash64(*hash_columns))

    def collect_sample(candidates: DataFrame) -> pa.Table:
        return candidates.orderBy("hash").limit(limit).drop("hash").toArrow()

    fraction = (
        limit + 6 * math.sqrt(limit)
    ) / row_count  # margin of six standard deviations
    if fraction < 1:
        sample = collect_sample(
            hashed.filter(col("hash") < int((fraction - 0.5) * 2**64))
        )
        if len(sample) == limit:
            return sample
    return collect_sample(hashed)


def _spherical_kmeans(unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = unit_vectors[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centres * 1e-6  # an empty cluster keeps its previous centroid
        np.add.at(sums, _nearest_centres(unit_vectors, centres), unit_vectors)
        centres = normalize_rows(sums)
    return centres


def _nearest_centres(unit_vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(unit_vectors), np.int64)
    for rows in row_blocks(len(unit_vectors), _PRODUCT_BATCH_SIZE // len(centres) + 1):
        nearest[rows] = (unit_vectors[rows] @ centres.T).argmax(axis=1)
    return nearest
