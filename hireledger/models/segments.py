"""Segment customers by rental frequency, average amount and average duration.

Each user is a vector of three standardized log features. K-means runs on the non-empty cells of a fine grid,
weighted by user count, so the cost per iteration is independent of the number of users. Each user is then
assigned to the centroid nearest to their own feature vector.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import SECONDS_PER_HOUR
from hireledger.functions.values import has
from hireledger.operators.rows import create_literal_df
from hireledger.plans.rentals import duration_seconds, filter_paid_trips
from hireledger.session import run_concurrently
from hireledger.sources.feeds import DOUBLE, INT, TEXT, build_schema
from hireledger.storage.cache import cached
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse

USER_FEATURES = ("rentals", "avg_amount", "avg_hours")

_GRID_CELLS_PER_STDDEV = 10

Centroid = list[float]


def build_user_features(rentals: DataFrame) -> DataFrame:
    """Compute each user's paid trip count, mean amount and mean duration."""
    return (
        filter_paid_trips(rentals.filter(has("user_id")))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rentals"),
            F.avg("total_amount").alias("avg_amount"),
            (F.avg(duration_seconds()) / SECONDS_PER_HOUR).alias("avg_hours"),
        )
    )


def segment_users(
    rentals: DataFrame, warehouse: Warehouse, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's features and `segment`, with segments numbered by ascending rental frequency.

    The `segment_scaling` and `segment_centres` tables contain everything needed to assign new users.
    """
    users = stage(build_user_features(rentals))
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    stats = users.agg(
        *(
            F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in USER_FEATURES
        )
    )
    scaling = [
        (name, *mean_stddev)
        for name, mean_stddev in zip(USER_FEATURES, stats.first(), strict=True)
    ]
    scaled_features = F.array(
        *((F.log1p(name) - mean) / (stddev or 1.0) for name, mean, stddev in scaling)
    )
    points = users.withColumn("point", scaled_features)
    centroids = sorted(
        _reseed_empty_clusters(
            points, _fit_centroids(points, num_segments, seed), num_segments
        )
    )

    spark = warehouse.spark
    scaling_table = create_literal_df(
        spark, scaling, build_schema(habit=TEXT, log_mean=DOUBLE, log_deviation=DOUBLE)
    )
    centroid_table = create_literal_df(
        spark,
        [(segment, *centroid) for segment, centroid in enumerate(centroids)],
        build_schema(segment=INT, **dict.fromkeys(USER_FEATURES, DOUBLE)),
    )
    run_concurrently(
        spark,
        lambda: warehouse.save("segment_scaling", scaling_table),
        lambda: warehouse.save("segment_centres", centroid_table),
    )
    return points.select(
        *users.columns, _nearest_centroid(centroids).segment.alias("segment")
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the squared `distance` from `point` to its nearest centroid, and that centroid's index (`segment`)."""
    distances = (
        F.struct(
            sum(
                (F.col("point")[axis] - value) ** 2
                for axis, value in enumerate(centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> list[Centroid]:
    coords = [F.col("point")[axis] for axis in range(len(USER_FEATURES))]
    cells = (
        points.groupBy(*(F.floor(coord * _GRID_CELLS_PER_STDDEV) for coord in coords))
        .agg(
            array_to_vector(F.array(*map(F.avg, coords))).alias("features"),
            F.count("*").alias("users"),
        )
        .select("features", "users")
    )
    with cached(cells):
        if cells.count() <= num_segments:
            return [cell.features.toArray().tolist() for cell in cells.collect()]
        model = KMeans(k=num_segments, weightCol="users", seed=seed, tol=0.01).fit(
            cells
        )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Reseed empty clusters with the points farthest from their centroids, as long as distinct points remain."""
    while True:
        assigned = points.select("point", _nearest_centroid(centroids).alias("nearest"))
        farthest = dict(
            assigned.groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", "point")))
            .collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest)]
        distance, outlier = max(farthest.values())
        if len(centroids) == num_segments or distance == 0:
            return centroids
        centroids.append(outlier)
