"""Split groups of loosely similar sets by prefix filtering, without separating near-duplicates.

Pages that share a template are all somewhat similar, but only their rare elements can make two of
them near-duplicates. With each set's elements sorted by ascending frequency, the overlap of two
sets is bounded by the suffix starting at their first common element. Near-duplicates must therefore
share a prefix element, and a set whose prefix elements are all unique has none. See Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection". Pairs are never enumerated, so the cost
is linear.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    xxhash64,
)

from cabledger.llm.components import label_components
from cabledger.sources.scratch import materialize


def split_groups(elements: DataFrame, min_percent: int) -> DataFrame:
    """Assign a new ``group`` to each ``node`` that may have a near-duplicate in its current group.

    ``elements`` has a row with ``group``, ``node`` and the set's ``size`` for each 64-bit
    ``element`` of a set, and is read twice. Near-duplicates have a Jaccard similarity of at least
    ``min_percent`` percent. ``ties`` counts the sets for which a node is the likeliest match.
    """
    prefixes = materialize(_select_prefixes(elements, min_percent))
    size_bounds = materialize(
        prefixes.groupBy("element").agg(
            F.min("size").alias("smallest"),
            F.max(struct("reach", "node")).alias("widest"),
        )
    )
    edges = materialize(
        prefixes.join(size_bounds, "element")
        .filter("smallest <= reach AND size <= widest.reach")
        .select("node", col("widest.node").alias("hub"))
        .distinct()
    )
    hub_degrees = edges.groupBy(col("hub").alias("node")).agg(count("*").alias("ties"))
    return label_components(edges).join(hub_degrees, "node", "left").fillna(0, "ties")


def _select_prefixes(elements: DataFrame, min_percent: int) -> DataFrame:
    """Select each set's shared prefix elements; ``reach`` is the largest matchable set size."""
    element_key = col("element").bitwiseXOR(xxhash64("group"))
    elements = elements.select("node", "size", element_key.alias("element"))
    shared_counts = materialize(elements.groupBy("element").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "element")
    overlap = col("overlap")
    max_combined_size = call_function(
        "div", (100 + min_percent) * overlap, lit(min_percent)
    )
    return (
        elements.join(shared_counts, "element")
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .filter(100 * overlap >= min_percent * col("size"))
        .select(
            "element", "node", "size", (max_combined_size - col("size")).alias("reach")
        )
    )
