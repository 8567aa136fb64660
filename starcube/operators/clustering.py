"""Deterministic k-means that runs to convergence and is independent of input partitioning.

MLlib's version seeds from per-partition samples and may end with empty clusters, so the same data
can give different clusters from run to run. Here only the k centroids are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    get,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from starcube.functions.columns import nested_literal

Centroids = list[list[float]]


def cluster(points_df: DataFrame, vector_col: str, k: int) -> DataFrame:
    """Add `cluster_no` (1-based) and `distance`, the Euclidean distance to that cluster's centroid.

    Each point is assigned to its nearest centroid. There are `k` non-empty clusters, or one per
    distinct vector if there are fewer. `points_df` is scanned on every iteration, so it should be
    materialized.
    """
    seen_centroids: list[Centroids] = []
    centroids = _seed_centroids(points_df, vector_col, [], k)
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        centroids = _seed_centroids(
            points_df,
            vector_col,
            _update_centroids(points_df, vector_col, centroids),
            k,
        )

    nearest = _nearest_centroid(vector_col, centroids)
    return points_df.withColumns(
        {"cluster_no": nearest["centre"] + 1, "distance": sqrt(nearest["squared"])}
    )


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    def measure_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(vector_col, centroid, lambda a, b: (a - b) * (a - b))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("squared"), index.alias("centre"))

    return array_min(
        transform(nested_literal(centroids, "array<array<double>>"), measure_distance)
    )


def _seed_centroids(
    points_df: DataFrame, vector_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Extend `centroids` to at most `k` with k-means++, using vector hashes as random numbers."""
    uniform = (pmod(xxhash64(vector_col), 2**32) + 0.5) / 2**32
    while len(centroids) < k:
        squared_distance = (
            _nearest_centroid(vector_col, centroids)["squared"]
            if centroids
            else lit(1.0)
        )
        candidates_df = points_df.withColumn("squared", squared_distance).where(
            "squared > 0"
        )
        sampled_row = candidates_df.orderBy(
            -log(uniform) / col("squared"), vector_col
        ).first()
        if sampled_row is None:
            break
        centroids = [*centroids, sampled_row[vector_col]]
    return centroids


def _update_centroids(
    points_df: DataFrame, vector_col: str, centroids: Centroids
) -> Centroids:
    """Return the mean of each non-empty cluster. Decimal sums make it independent of row order."""
    if not centroids:
        return []
    sum_aggs = (
        F.sum(get(vector_col, axis).cast("decimal(28,20)"))
        for axis in range(len(centroids[0]))
    )
    assigned_df = points_df.withColumn(
        "centre", _nearest_centroid(vector_col, centroids)["centre"]
    )
    cluster_totals = (
        assigned_df.groupBy("centre").agg(F.count("*"), *sum_aggs).collect()
    )
    return [
        [float(total / count) for total in axis_sums]
        for _, count, *axis_sums in sorted(cluster_totals)
    ]
