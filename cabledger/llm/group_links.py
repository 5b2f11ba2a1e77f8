"""Find the connected components within each group without enumerating all matching pairs.

Groups are split into blocks of bounded weight, and a task holds one tile (a pair of blocks) at a
time. The first pass compares every block with the group's first block. A large group is usually a
single cluster of duplicates, so this pass connects nearly all of it to that cluster's members in
the first block. The second pass compares only the unresolved members ("strays") with every other
block, so no match between two components is missed. Each block of unresolved members costs one
more scan of the group. Callers can supply a fallback for oversized groups ("crowds"), which would
need more than ``MAX_SWEEPS`` scans.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from cabledger.sources.scratch import materialize, materialize_with_metrics

# Takes a member index and candidate indices, and returns a mask of the matching candidates.
MatchFunction = Callable[[int, np.ndarray], np.ndarray]

# Splitting a group costs about as much as scanning it this many times.
MAX_SWEEPS = 8

_EDGE_SCHEMA = pa.struct(
    {"group": "int64", "node": "int64", "root": "int64", "stray_weight": "int64"}
)


def link_within_groups(
    members: DataFrame,
    matcher: Callable[[list], MatchFunction],
    block_weight: int,
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all matching pairs.

    ``members`` has ``group``, ``node``, ``payload``, ``weight``, and the group's ``total_weight``
    and ``hub``: the node most likely to match the others, or null. The hub goes in the first block.
    ``matcher`` builds a match function from a tile's payloads; matching must be symmetric.
    ``link_crowds`` takes all members of the oversized groups and returns their edges. If omitted,
    those groups are scanned like any other.
    """

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("group", "node"), num_blocks)

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        sorted_df = tiles_df.repartition("group", "tile").sortWithinPartitions(
            "group", "tile", "node"
        )
        schema = "group long, node long, root long, stray_weight long"
        return sorted_df.mapInArrow(partial(_link_tiles, matcher), schema)

    def explode_tiles(
        df: DataFrame, tile_ids: Column, is_anchor: Column | None = None
    ) -> DataFrame:
        tile = explode(tile_ids).alias("tile")
        anchor = lit(is_anchor).cast("boolean")
        return df.select(
            "group", tile, "node", "payload", "weight", anchor.alias("anchor")
        )

    num_blocks = ceil(col("total_weight") / block_weight)
    block_id = when(col("node") == col("hub"), 0).otherwise(hash_to_block(num_blocks))
    later_blocks = sequence(least(lit(1), num_blocks - 1), num_blocks - 1)
    first_pass_tiles = when(block_id == 0, later_blocks).otherwise(array(block_id))
    first_pass_df, metrics = materialize_with_metrics(
        find_edges(
            explode_tiles(
                members, first_pass_tiles, when(num_blocks > 2, block_id == 0)
            )
        ),
        strays=count("stray_weight"),
    )
    edges_df = first_pass_df.select("node", "root")
    if not metrics["strays"]:
        return edges_df

    unresolved_df = first_pass_df.dropna(subset="stray_weight")
    num_unresolved_blocks = ceil(F.sum("stray_weight") / block_weight).alias(
        "stray_blocks"
    )
    is_oversized = col("stray_blocks") > MAX_SWEEPS
    pending_groups_df, metrics = materialize_with_metrics(
        unresolved_df.groupBy("group").agg(num_unresolved_blocks),
        crowds=count_if(is_oversized),
    )
    pending_df = materialize(members.join(pending_groups_df, "group"))
    if link_crowds and metrics["crowds"]:
        edges_df = edges_df.union(link_crowds(pending_df.filter(is_oversized)))
        pending_df = pending_df.filter(~is_oversized)

    row_tiles = transform(
        later_blocks, lambda j: hash_to_block(col("stray_blocks")) * num_blocks + j
    )
    grid_rows = sequence(lit(0), col("stray_blocks") - 1)
    column_tiles = transform(grid_rows, lambda i: i * num_blocks + block_id)
    unresolved_members_df = pending_df.join(unresolved_df, ["group", "node"], "semi")
    non_anchor_df = pending_df.filter(block_id > 0)
    second_pass_df = find_edges(
        explode_tiles(unresolved_members_df, row_tiles).union(
            explode_tiles(non_anchor_df, column_tiles)
        )
    )
    return edges_df.union(second_pass_df.select("node", "root"))


def find_component_roots(members: np.ndarray, match_fn: MatchFunction) -> np.ndarray:
    """Return the smallest index in each member's component. ``members`` must be sorted ascending.

    Members are only compared with unvisited ones, so a cluster of duplicates takes a single scan.
    """
    roots = members.copy()
    unvisited = np.arange(len(members))
    while len(unvisited) > 1:
        root = members[unvisited[0]]
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            is_match = match_fn(members[frontier.pop()], members[unvisited])
            roots[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots


def _link_tiles(
    matcher: Callable[[list], MatchFunction], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    tiles = (list(tile) for _, tile in groupby(rows, itemgetter(0, 1)))
    edges = (edge for tile in tiles for edge in _link_tile(matcher, tile))
    while chunk := list(islice(edges, 10_000)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _EDGE_SCHEMA))


def _link_tile(
    matcher: Callable[[list], MatchFunction], tile: list[tuple]
) -> Iterator[tuple]:
    """Link each member to its component root, and flag members outside the main cluster.

    Anchors are the members of the group's first block. A null anchor flag means that no further
    pass is needed.
    """
    groups, _, nodes, payloads, weights, anchors = zip(*tile, strict=True)
    match_fn = matcher(list(payloads))
    roots = find_component_roots(np.arange(len(nodes)), match_fn).tolist()
    main_root = None
    if any(anchors):
        # All tiles of a group share the same anchors, so they select the same main cluster.
        main_root = roots[
            np.bincount(
                find_component_roots(np.flatnonzero(anchors), match_fn)
            ).argmax()
        ]
    for i, root in enumerate(roots):
        is_unresolved = anchors[i] is False and root != main_root
        if root != i or is_unresolved:
            yield groups[i], nodes[i], nodes[root], (
                weights[i] if is_unresolved else None
            )
