"""Sample sources to target weights and distribute them to shuffled shards, using only SQL functions.

1. Each document gets a deterministic random sort key between 0 and 1. A source is read as a stream
   in that order, epoch after epoch, up to the document that brings it closest to its target.
2. The stream is split into blocks. The block count is the source's exact quota.
3. A binary tree recursively bisects the shard range. Each node splits its quotas with one
   multivariate hypergeometric draw, which matches the distribution of a global block shuffle.
4. The leaves hold disjoint ranges of each source's permuted blocks. Documents are joined to their
   block's shard, repartitioned by shard and ordered randomly within it. As long as the leaves are
   small enough for Spark to broadcast, this is the only shuffle of the texts.

Only the sources table is ever processed by a single task. There may be thousands of sources, but
their number must not grow with the number of documents.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cabledger.llm.expressions import let
from cabledger.llm.tables import compute_cumulative_offsets, hash_uniform
from cabledger.sources.scratch import materialize

# A prime larger than any quota, so that multiplying by it modulo the quota permutes the blocks.
_PERMUTATION_PRIME = Decimal(2**61 - 1)

# Number of tree levels to expand before repartitioning the subtrees across tasks.
_LEVELS_PER_STAGE = 8


def compute_document_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` so that planning does not rescan the texts.

    A null or negative size counts as 0.
    """
    size = greatest(size.cast("long"), lit(0))
    return materialize(documents.select("doc_id", "source", size.alias("size")))


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``, including the null source."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return sources.withColumn(
        "weight", lit([float(weight) for weight in weights])[index]
    )


def with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to rows with ``source``, ``source_size`` and ``weight``.

    Allocates ``budget`` times the total source size in proportion to weight. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources
    by weight. A source without a positive weight gets no allocation.
    """
    weight = greatest(col("weight"), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    window = Window.orderBy(try_divide(cap, weight), "source")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def subtract_preceding(total: Column, amount: Column) -> Column:
        return total - coalesce(F.sum(amount).over(preceding_window), lit(0.0))

    # Water-filling: sources reach their caps in window order. The share per unit of weight rises
    # with each capped source and falls afterwards, so its maximum applies to the uncapped sources.
    remaining_budget = subtract_preceding(
        F.sum("source_size").over(full_window) * float(budget), cap
    )
    share = try_divide(
        remaining_budget, subtract_preceding(F.sum(weight).over(full_window), weight)
    )
    shares = sources.select("source", "source_size", "weight", share.alias("share"))
    target = least(cap, weight * F.max("share").over(full_window))
    return shares.select("source", "source_size", "weight", target.alias("target"))


def mix_documents(
    documents: DataFrame,
    sizes: DataFrame,
    targets: DataFrame,
    shard_size: int = 1 << 25,
    min_shards: int = 256,
    block_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled documents, one row per ``epoch``, grouped by ``shard`` and shuffled.

    ``documents`` must have ``doc_id`` and ``source``; ``sizes`` comes from
    :func:`compute_document_sizes` and ``targets`` from :func:`with_targets`. Documents are never
    split, so a source misses its target by at most half a document. Each document's repeat count
    is its source's number of epochs, rounded up or down. The shard count keeps each shard near or
    below ``shard_size``, and block counts differ by at most one between shards. The result depends
    only on the input rows and ``seed``.

    Null is treated as a separate source, and sources without a positive target are excluded. Empty
    documents are sampled like any other. Rows with the same source and id, including nulls, are
    selected or dropped together. All columns are preserved, except that existing ``shard`` and
    ``epoch`` columns are replaced. Empty input produces an empty result.
    """
    (total_target,) = targets.agg(zeroifnull(F.sum("target"))).first()
    num_shards = max(min_shards, math.ceil(total_target / shard_size))
    sort_key = hash_uniform(lit(seed), "doc_id")
    streams = materialize(_plan_source_streams(sizes, targets, sort_key, block_size))
    leaves = materialize(
        _explode_range_bins(
            split_quotas(streams, num_shards, seed), streams, num_shards
        )
    )

    document_struct = struct("*").alias("document")
    keyed = documents.drop("shard", "epoch").select(
        document_struct, _source_key(), sort_key.alias("place")
    )
    num_epochs = col("last_epoch") + (col("place") <= col("last_place")).cast("int")
    sampled = (
        keyed.join(streams, "source_key")
        .filter(num_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
    )
    block_index = _block_index(col("epoch") + col("place"))
    permuted_index = block_index * lit(_PERMUTATION_PRIME) + xxhash64(
        lit(seed), "source_key"
    )
    with_slots = sampled.withColumn("slot", pmod(permuted_index, "quota").cast("long"))
    with_shards = (
        with_slots.withColumn("cell", _range_bin(col("slot"), num_shards))
        .join(leaves, ["source_key", "cell"])
        .filter(col("slot").between(col("first"), col("first") + col("blocks") - 1))
    )
    return (
        with_shards.select("document", "shard", "epoch", "place")
        .repartition("shard")
        .sortWithinPartitions("shard", xxhash64("place", "epoch"))
        .select("document.*", "shard", "epoch")
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Distribute each ``source_key``'s block ``quota`` across shards with a hypergeometric tree.

    Returns ``shard``, ``source_key``, and a range of that source's blocks as ``first`` and
    ``blocks``. A source's ranges cover its quota without overlap; empty ranges are omitted.
    """
    share = struct(
        "source_key", lit(0).cast("long").alias("first"), expr("quota AS blocks")
    )
    nodes = quotas.agg(
        lit(0).alias("low"),
        lit(num_shards).alias("high"),
        F.sum("quota").alias("total"),
        array_sort(collect_list(share)).alias("shares"),
    )
    children = _split_tree_node(num_shards, seed)
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(1 << _LEVELS_PER_STAGE, "low")
        nodes = nodes.select("total", inline(children)).filter("low < high")
    return nodes.select(col("low").alias("shard"), inline("shares")).filter(
        "blocks > 0"
    )


def hypergeometric(
    successes: Column, total: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample how many of ``draws`` items, taken from ``total``, are among the ``successes``.

    Samples exactly with the Gumbel-max trick: iterates over the outcomes using the ratio of
    successive probabilities and selects the largest log-probability plus Gumbel noise. ``rng_key``
    seeds the noise. Tail outcomes whose combined probability is below 1e-21 by Hoeffding's bound
    are skipped.
    """
    mean = successes * (draws / greatest(total, lit(1)))
    max_deviation = 5 * sqrt(least(successes, draws))
    min_k = greatest(lit(0), draws - (total - successes), floor(mean - max_deviation))
    max_k = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_prob: Column, best: Column) -> Column:
        return struct(log_prob.alias("level"), best.alias("best"))

    def make_outcome(noisy_log_prob: Column, k: Column) -> Column:
        return struct(noisy_log_prob.alias("noisy_level"), k.alias("k"))

    def update_state(acc: Column, k: Column) -> Column:
        noise = -log(-log(hash_uniform(rng_key, k)))
        ratio = (
            (successes - k)
            / (k + 1)
            * ((draws - k) / (total - successes - draws + k + 1))
        )
        best = greatest(acc["best"], make_outcome(acc["level"] + noise, k))
        return make_state(acc["level"] + log(ratio), best)

    initial_state = make_state(lit(0.0), make_outcome(lit(float("-inf")), min_k))
    return aggregate(sequence(min_k, max_k), initial_state, update_state)["best"]["k"]


def _plan_source_streams(
    sizes: DataFrame, targets: DataFrame, sort_key: Column, block_size: int
) -> DataFrame:
    """Compute each source's stream cutoff (``last_epoch``, ``last_place``) and block quota."""
    last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
    active_sources = targets.filter("target > 0 AND source_size > 0").select(
        _source_key(),
        last_epoch.alias("last_epoch"),
        (col("target") - last_epoch * col("source_size")).alias("rest"),
        ceil(col("source_size") / block_size).alias("blocks_per_epoch"),
    )
    sizes_by_key = sizes.groupBy(_source_key(), sort_key.alias("place")).agg(
        F.sum("size").alias("size")
    )
    offsets = compute_cumulative_offsets(
        sizes_by_key, "source_key", col("place"), col("size")
    ).rows
    midpoint_within_target = col("position") + col("size") / 2 <= col("rest")
    return (
        offsets.join(active_sources, "source_key")
        .groupBy("source_key", "last_epoch", "blocks_per_epoch")
        .agg(
            F.max(when(midpoint_within_target, col("place")).otherwise(0.0)).alias(
                "last_place"
            )
        )
        .withColumn("quota", _block_index(col("last_epoch") + col("last_place")) + 1)
    )


def _split_tree_node(num_shards: int, seed: int) -> Column:
    """Split a tree node with ``low``, ``high``, ``total`` and ``shares`` into two children."""
    low = col("low")
    high = col("high")
    shares = col("shares")
    middle = shiftright(low + high, 1)

    def count_blocks_before(shard: Column) -> Column:
        return call_function("div", col("total") * shard, lit(num_shards))

    def make_state(total: Column, draws: Column, drawn: Column) -> Column:
        return struct(total.alias("total"), draws.alias("draws"), drawn.alias("drawn"))

    def sample_source(acc: Column, share: Column) -> Column:
        rng_key = xxhash64(lit(seed), low, high, share["source_key"])
        return let(
            hypergeometric(share["blocks"], acc["total"], acc["draws"], rng_key),
            lambda k: make_state(
                acc["total"] - share["blocks"],
                acc["draws"] - k,
                array_append(acc["drawn"], k),
            ),
        )

    def make_child(start: Column, stop: Column, child_shares: Column) -> Column:
        nonempty_shares = F.filter(child_shares, lambda share: share["blocks"] > 0)
        return struct(
            start.alias("low"), stop.alias("high"), nonempty_shares.alias("shares")
        )

    def make_left_share(share: Column, k: Column) -> Column:
        return share.withField("blocks", k)

    def make_right_share(share: Column, k: Column) -> Column:
        return share.withField("first", share["first"] + k).withField(
            "blocks", share["blocks"] - k
        )

    initial_state = make_state(
        count_blocks_before(high) - count_blocks_before(low),
        count_blocks_before(middle) - count_blocks_before(low),
        array().cast("array<long>"),
    )
    return let(
        aggregate(shares, initial_state, sample_source)["drawn"],
        lambda drawn: array(
            make_child(low, middle, zip_with(shares, drawn, make_left_share)),
            make_child(middle, high, zip_with(shares, drawn, make_right_share)),
        ),
    )


def _explode_range_bins(
    leaves: DataFrame, streams: DataFrame, num_shards: int
) -> DataFrame:
    """Explode each range into the equal-width bins it overlaps, so lookups can use an equi-join."""
    last_block = col("first") + col("blocks") - 1
    bins = sequence(
        _range_bin(col("first"), num_shards), _range_bin(last_block, num_shards)
    )
    with_quota = leaves.join(streams, "source_key")
    return with_quota.select(*leaves.columns, explode(bins).alias("cell"))


def _range_bin(slot: Column, num_shards: int) -> Column:
    return call_function("div", slot * num_shards, col("quota"))


def _block_index(epochs: Column) -> Column:
    return floor(epochs * col("blocks_per_epoch"))


def _source_key() -> Column:
    """Encode the source as a non-null string join key, so that joins also match the null source."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("source_key")
