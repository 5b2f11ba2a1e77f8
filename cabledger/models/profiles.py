"""Cluster pickup locations by their hourly demand profiles."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from cabledger.schema import ORIGIN
from cabledger.sources.scratch import materialize

_HOURS_PER_DAY = 24

Center = list[float]


def cluster_profiles(trips: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each location's cluster ID (its smallest location ID) and distance to the center.

    Uses k-means weighted by trip count. Spark ML's version initializes randomly, may stop early
    and may leave a cluster empty. This one seeds from the highest-error profiles, reseeds empty
    clusters the same way and runs to convergence. Only the centers are collected to the driver.
    """
    profiles = materialize(_build_hourly_profiles(trips))
    centers: list[Center] = []
    while True:
        while len(centers) < clusters and (
            seed := _find_max_error_profile(profiles, centers)
        ):
            centers.append(seed)
        cluster_ids, new_centers = _update_centers(profiles, centers)
        if new_centers == centers:
            break
        centers = new_centers
    return _assign_clusters(profiles, centers).select(
        "pickup_location_id",
        "total_trips",
        lit(cluster_ids).cast("array<bigint>")[col("cluster")].alias("cluster_id"),
        sqrt("squared_distance").alias("distance"),
    )


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    counts_by_hour = map_from_entries(collect_list(struct("pickup_hour", "trips")))
    hours = sequence(lit(0), lit(_HOURS_PER_DAY - 1))
    return (
        trips.filter(col(ORIGIN).isNotNull())
        .groupBy(col(ORIGIN).alias("pickup_location_id"), "pickup_hour")
        .agg(F.count("*").alias("trips"))
        .groupBy("pickup_location_id")
        .agg(F.sum("trips").alias("total_trips"), counts_by_hour.alias("by_hour"))
        .withColumn(
            "counts", transform(hours, lambda hour: zeroifnull(col("by_hour")[hour]))
        )
        .withColumn(
            "profile", transform("counts", lambda count: count / col("total_trips"))
        )
        .drop("by_hour")
    )


def _assign_clusters(profiles: DataFrame, centers: list[Center]) -> DataFrame:
    """Add the index of the nearest center as ``cluster``, and the ``squared_distance`` to it."""

    def squared_distance(center: Column) -> Column:
        squared_diffs = zip_with("profile", center, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    centers_array = from_json(lit(json.dumps(centers)), "array<array<double>>")
    return profiles.withColumn(
        "distances", transform(centers_array, squared_distance)
    ).withColumns(
        {
            "squared_distance": array_min("distances"),
            "cluster": expr("INT(array_position(distances, array_min(distances))) - 1"),
        }
    )


def _find_max_error_profile(
    profiles: DataFrame, centers: list[Center]
) -> Center | None:
    """Return the profile with the largest weighted error, or None if every profile is a center."""
    error = col("total_trips") * coalesce("squared_distance", lit(1.0))
    candidates = _assign_clusters(profiles, centers).filter(error > 0)
    row = (
        candidates.orderBy(error.desc(), "pickup_location_id").select("profile").first()
    )
    return row.profile if row else None


def _update_centers(
    profiles: DataFrame, centers: list[Center]
) -> tuple[list[int], list[Center]]:
    """Return the ID and weighted mean of each non-empty cluster.

    Means are computed from integer counts, so identical clusters yield exactly equal centers.
    """
    count_exprs = ", ".join(f"sum(counts[{hour}])" for hour in range(_HOURS_PER_DAY))
    cluster_rows = sorted(
        _assign_clusters(profiles, centers)
        .groupBy("cluster")
        .agg(
            F.min("pickup_location_id").alias("name"),
            expr(f"array({count_exprs}) AS counts"),
        )
        .collect()
    )
    means = [
        [count / sum(cluster.counts) for count in cluster.counts]
        for cluster in cluster_rows
    ]
    return [cluster.name for cluster in cluster_rows], means
