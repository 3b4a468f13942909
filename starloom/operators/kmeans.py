"""Weighted 2D k-means with explicit initial centroids, which MLlib's Python API does not accept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, count, lit, transform

Centroid = tuple[float, float]


def summarise_clusters(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Assign points (``x``, ``y``, ``weight``) to their nearest centroid, choosing the first on ties.

    Return one row per non-empty ``cluster``, numbered from 1, with its point count, total ``weight`` and weighted mean.
    """
    x = col("x")
    y = col("y")
    weight = col("weight")
    centroid_array = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    squared_distances = transform(
        centroid_array, lambda centroid: (x - centroid[0]) ** 2 + (y - centroid[1]) ** 2
    )
    nearest_cluster = array_position("distances", array_min("distances")).cast("int")
    return (
        points.withColumn("distances", squared_distances)
        .groupBy(nearest_cluster.alias("cluster"))
        .agg(
            count("*").alias("points"),
            F.sum(weight).alias("weight"),
            (F.sum(x * weight) / F.sum(weight)).alias("mean_x"),
            (F.sum(y * weight) / F.sum(weight)).alias("mean_y"),
        )
    )


def fit_centroids(
    points: DataFrame, centroids: Sequence[Centroid], iterations: int
) -> list[Centroid]:
    """Run Lloyd's algorithm for at most ``iterations`` steps and return the centroids.

    Only per-cluster aggregates are collected to the driver. An empty cluster keeps its centroid.
    """
    centroids = list(centroids)
    for _ in range(iterations):
        means = {
            row.cluster: (row.mean_x, row.mean_y)
            for row in summarise_clusters(points, centroids).collect()
        }
        new_centroids = [
            means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, start=1)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids
