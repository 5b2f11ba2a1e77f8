"""Cluster near-duplicate embeddings by cosine similarity, using one HNSW graph per shard.

1. Deduplicate identical vectors and hash-partition the rest into shards, so clusters cause no skew.
2. Build an HNSW graph for each shard.
3. Query every shard with every vector. Each task searches a pair of shards in both directions,
   doubling the beam width until it passes a recall check against brute force.
4. Verify each candidate cluster with exact, double-precision comparisons. A vector therefore only
   needs to find one member of a large cluster for all its edges to be counted. Edges are counted
   within the task, which emits only a spanning forest.
5. Merge the forests into connected components.

Task memory is bounded by the shard size. The number of tasks is quadratic in the number of shards,
so shards should be as large as the executors allow.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from cabledger.llm import hnsw
from cabledger.llm.components import connected_components, union
from cabledger.llm.tables import repartition_and_group
from cabledger.llm.vectors import (
    as_matrix,
    is_valid_vector,
    row_blocks,
    normalize_rows,
    filter_valid_vectors,
)
from cabledger.sources.scratch import materialize, materialize_with_metrics

INITIAL_BEAM_WIDTH = 16
RECALL_SAMPLE_SIZE = 512

# Graphs use single precision, so pairs up to this far below the threshold remain candidates.
_COSINE_TOLERANCE = 1e-4
_COSINE_BATCH_SIZE = 1 << 21


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    min_recall: float = 0.99,
    shard_rows: int = 65_536,
    min_shards: int = 3,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found with a cosine of at least ``min_cosine``; pairs below
    the threshold are never linked. ``min_recall`` is the recall each search must reach on a sample.
    Pairs are searched in both directions, so the overall miss rate is roughly the square of a
    single search's. A component's id is its smallest ``vec_id``, and that row is the one kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Rows with a null id have no links and a null component. Shorter vectors are zero-padded. Every
    row is returned, and duplicate rows link to each other. Other columns are ignored, and empty
    input returns no rows.
    """
    valid_df = filter_valid_vectors(vectors)
    distinct_df, metrics = materialize_with_metrics(
        valid_df.groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        dimensions=F.max(size("embedding")),
    )
    num_shards = max(min_shards, math.ceil(metrics["rows"] / shard_rows))
    graphs_df = materialize(
        _build_graphs(distinct_df, num_shards, metrics["dimensions"], min_cosine)
    )
    link_fn = partial(_link_shards, metrics["dimensions"], min_cosine, min_recall)
    edges_df = materialize(_apply_to_shard_pairs(graphs_df, num_shards, link_fn))

    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = materialize(
        distinct_df.join(link_counts_df, "node", "left")
        .join(connected_components(edges_df.select("node", "root")), "node", "left")
        .select(
            "embedding",
            "first_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    component_ids_df = materialize(
        nodes_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    clustered_df = valid_df.join(nodes_df, "embedding").join(component_ids_df, "root")
    vec_id = col("vec_id").cast("long")
    invalid_df = vectors.filter(vec_id.isNull() | ~is_valid_vector("embedding")).select(
        vec_id, lit(0).alias("n_links"), vec_id.alias("component_id")
    )
    result_df = clustered_df.select("vec_id", "n_links", "component_id").union(
        invalid_df
    )
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def tune_beam_width(
    graph: hnsw.Graph, queries: np.ndarray, min_cosine: float, min_recall: float
) -> int:
    """Return the smallest beam width, found by doubling, that reaches ``min_recall`` on a sample.

    Brute force provides the ground truth. Real matches can be too rare to measure recall, so
    synthetic queries are also generated at ``min_cosine`` from indexed vectors. Both the real and
    the synthetic queries must reach the target.
    """
    samples = [
        queries[:RECALL_SAMPLE_SIZE],
        _synthesize_neighbours(graph.vectors[-RECALL_SAMPLE_SIZE:], min_cosine),
    ]
    threshold, beam_width = min_cosine - _COSINE_TOLERANCE, INITIAL_BEAM_WIDTH
    for sample in samples:
        ground_truth = np.zeros((len(sample), len(graph.vectors)), bool)
        for block in row_blocks(
            len(graph.vectors), _COSINE_BATCH_SIZE // RECALL_SAMPLE_SIZE
        ):
            query_idx, match_idx = np.nonzero(
                sample @ graph.vectors[block].T >= threshold
            )
            ground_truth[query_idx, graph.leaders[block][match_idx]] = True
        while beam_width <= hnsw.MAX_BEAM_WIDTH:
            true_positives = sum(
                ground_truth[*pairs].sum()
                for pairs in graph.search(sample, beam_width, threshold)
            )
            if true_positives >= min_recall * ground_truth.sum():
                break
            beam_width *= 2
    return beam_width


def _build_graphs(
    distinct_df: DataFrame, num_shards: int, dimensions: int, min_cosine: float
) -> DataFrame:
    """Index each shard, adding each vector's ``shard``, ``leader`` and per-layer ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = _sort_in_graph_order(shard)
        graph = hnsw.Graph.build(
            normalize_rows(as_matrix(shard["embedding"], dimensions)), min_cosine
        )
        adjacency_lists = (
            [layer[i : i + 1].tobytes() for layer in graph.layers]
            for i in range(len(shard))
        )
        with_neighbours = shard.append_column(
            "neighbours", pa.array(map(b"".join, adjacency_lists))
        )
        return with_neighbours.append_column("leader", pa.array(graph.leaders))

    sharded_df = distinct_df.drop("first_id").withColumns(
        {
            "shard": pmod(xxhash64("embedding"), lit(num_shards)),
            "order": F.hash("embedding"),
        }
    )
    schema = (
        sharded_df.schema.toNullable().add("neighbours", "binary").add("leader", "long")
    )
    return repartition_and_group(sharded_df, num_shards, "shard").applyInArrow(
        build_shard_graph, schema
    )


def _apply_to_shard_pairs(
    graphs_df: DataFrame, num_shards: int, link_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def link_pair(rows: pa.Table) -> pa.Table:
        return link_fn(rows)

    paired_df = graphs_df.withColumn(
        "partner", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    low = least("shard", "partner")
    high = greatest("shard", "partner")
    keyed_df = paired_df.withColumn("pair", shiftright(high * (high + 1), 1) + low)
    shard_pairs = repartition_and_group(
        keyed_df, num_shards * (num_shards + 1) // 2, "pair"
    )
    return shard_pairs.applyInArrow(link_pair, "node long, root long, links long")


def _load_graph(shard: pa.Table, vectors: np.ndarray) -> hnsw.Graph:
    serialized = shard["neighbours"].to_pylist()
    adjacency_lists = np.frombuffer(b"".join(serialized), np.int32).reshape(
        -1, hnsw.MAX_DEGREE
    )
    layer_counts = (
        np.array([len(blob) for blob in serialized]) // adjacency_lists[0].nbytes
    )
    offsets = layer_counts.cumsum() - layer_counts
    layers = [
        adjacency_lists[offsets[layer_counts > level] + level]
        for level in range(layer_counts[0])
    ]
    return hnsw.Graph(vectors, layers, shard["leader"].to_numpy())


def _link_shards(
    dimensions: int, min_cosine: float, min_recall: float, rows: pa.Table
) -> pa.Table:
    """Count the edges between two shards, or within one, and assign each linked node a root."""
    rows = _sort_in_graph_order(rows)
    vectors = normalize_rows(as_matrix(rows["embedding"], dimensions))
    split = pc.sum(pc.less(rows["shard"], rows["partner"])).as_py()
    is_same_shard = rows["shard"][0].as_py() == rows["partner"][0].as_py()
    all_rows = slice(0, len(rows))
    lower = slice(0, split)
    upper = slice(split, len(rows))
    directions = (
        [(all_rows, all_rows)] if is_same_shard else [(lower, upper), (upper, lower)]
    )

    candidate_roots = np.arange(len(rows))
    for query_slice, index_slice in (
        directions if is_same_shard or 0 < split < len(rows) else []
    ):
        graph = _load_graph(rows[index_slice], vectors[index_slice])
        queries = vectors[query_slice]
        beam_width = tune_beam_width(graph, queries, min_cosine, min_recall)
        union(
            candidate_roots,
            np.arange(index_slice.start, index_slice.stop),
            graph.leaders + index_slice.start,
        )
        for query_idx, match_idx in graph.search(
            queries, beam_width, min_cosine - _COSINE_TOLERANCE
        ):
            union(
                candidate_roots,
                query_idx + query_slice.start,
                match_idx + index_slice.start,
            )

    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), int)
    roots = np.arange(len(rows))
    for src, dst in _iter_exact_edges(
        vectors, candidate_roots, None if is_same_shard else split, min_cosine
    ):
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        union(roots, src, dst)
    linked_idx = np.flatnonzero(link_counts)
    nodes = rows["node"].to_numpy()
    return pa.table(
        {
            "node": nodes[linked_idx],
            "root": nodes[roots[linked_idx]],
            "links": link_counts[linked_idx],
        }
    )


def _iter_exact_edges(
    vectors: np.ndarray,
    candidate_roots: np.ndarray,
    split: int | None,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each candidate cluster's edges once, in batches of bounded size.

    If ``split`` is given, yield only the edges that cross it.
    """
    candidates = np.flatnonzero(np.bincount(candidate_roots)[candidate_roots] > 1)
    candidates = candidates[np.argsort(candidate_roots[candidates], kind="stable")]
    for cluster in np.split(
        candidates, np.flatnonzero(np.diff(candidate_roots[candidates])) + 1
    ):
        left = cluster if split is None else cluster[cluster < split]
        right = cluster if split is None else cluster[cluster >= split]
        right_vectors = vectors[right].T
        for block in row_blocks(len(left), _COSINE_BATCH_SIZE // (len(right) + 1) + 1):
            is_match = (vectors[left[block]] @ right_vectors >= min_cosine) & (
                left[block, None] < right
            )
            left_idx, right_idx = np.nonzero(is_match)
            yield left[block][left_idx], right[right_idx]


def _sort_in_graph_order(rows: pa.Table) -> pa.Table:
    return rows.sort_by(
        [("shard", "ascending"), ("order", "ascending"), ("node", "ascending")]
    )


def _synthesize_neighbours(vectors: np.ndarray, cosine: float) -> np.ndarray:
    noise = np.random.default_rng(0).normal(size=vectors.shape)
    orthogonal = noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
