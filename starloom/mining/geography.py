"""Geospatial analysis: zip code positions, nearest-seller search and hub placement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from starloom import schemas
from starloom.functions.orders import is_delivered
from starloom.operators import kmeans
from starloom.operators.geometric_median import geometric_medians
from starloom.operators.proximity import find_nearest_within_radius
from starloom.scratch import materialize
from starloom.sources.tables import create_local_df
from starloom.warehouse.cleansing import GEO_ZIP
from starloom.warehouse.dimensions import compute_zip_centroids

ZIP = "zip_code_prefix"


def compute_median_zip_positions(geo: DataFrame) -> DataFrame:
    """Approximate the geometric median of each zip's points, with a total distance within 1% of the minimum."""
    points = (
        geo.select(GEO_ZIP, "geolocation_lat", "geolocation_lng")
        .dropna()
        .toDF("group", "x", "y")
    )
    return geometric_medians(points).toDF(
        ZIP, "point_count", "lat", "lng", "total_distance"
    )


def find_nearest_sellers(
    customers: DataFrame, sellers: DataFrame, geo: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Count the sellers within ``radius_km`` of each geocoded customer zip and find the nearest one."""
    # Materialize the centroids: a recomputed mean may differ in its last bit, and a zip must be 0 km from itself.
    centroids = materialize(compute_zip_centroids(geo), "positions")
    customer_zips = (
        customers.groupBy(col("customer_zip_code_prefix").alias(ZIP))
        .count()
        .join(centroids, ZIP)
    )
    seller_zips = sellers.groupBy(col("seller_zip_code_prefix").alias(ZIP)).agg(
        F.min("seller_id").alias("site"), count("*").alias("weight")
    )
    origins = customer_zips.select(col(ZIP).alias("origin"), "lat", "lng")
    nearest = find_nearest_within_radius(
        origins, seller_zips.join(centroids, ZIP), radius_km
    ).withColumnRenamed("origin", ZIP)
    return customer_zips.join(nearest, ZIP, "left").select(
        ZIP,
        col("count").alias("customer_count"),
        coalesce("weight", lit(0)).alias("sellers_in_reach"),
        col("site").alias("nearest_seller_id"),
        col("km").alias("nearest_km"),
    )


def place_hubs(
    orders: DataFrame,
    customers: DataFrame,
    geo: DataFrame,
    num_hubs: int = 8,
    iterations: int = 10,
) -> DataFrame:
    """Place hubs by running k-means on zips weighted by delivered orders, initialized from the top zips by weight."""
    deliveries = (
        orders.filter(is_delivered())
        .groupBy("customer_id")
        .count()
        .join(customers, "customer_id")
    )
    weights = deliveries.groupBy(col("customer_zip_code_prefix").alias(ZIP)).agg(
        F.sum("count").alias("weight")
    )
    points = materialize(
        weights.join(compute_zip_centroids(geo).toDF(ZIP, "x", "y"), ZIP), "demand"
    )

    top_zips = points.orderBy(desc("weight"), ZIP).take(num_hubs)
    centroids = kmeans.fit_centroids(
        points, [(point.x, point.y) for point in top_zips], iterations
    )
    hubs = create_local_df(
        orders.sparkSession,
        schemas.columns(hub_no=schemas.INT, lat=schemas.DOUBLE, lng=schemas.DOUBLE),
        [(hub_no, *centroid) for hub_no, centroid in enumerate(centroids, start=1)],
    )
    cluster_stats = kmeans.summarise_clusters(points, centroids).select(
        "cluster", "points", "weight"
    )
    return hubs.join(
        cluster_stats.toDF("hub_no", "zip_count", "order_count"), "hub_no", "left"
    ).fillna(0)
