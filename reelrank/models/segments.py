"""Cluster users by their latent factors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelrank.functions.arrays import to_matrix
from reelrank.functions.frames import aggregate

MEANS_SCHEMA = "segment INT, users BIGINT, features ARRAY<DOUBLE>"


def taste_segments(
    user_factors: DataFrame, k: int, iterations: int = 10, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster users into ``k`` non-empty segments, capped at the number of distinct vectors.

    Returns each user's ``segment`` and squared ``distance`` to its mean, and the segment means.
    """
    spark = user_factors.sparkSession
    if not user_factors.head(1):
        empty_assignments = user_factors.selectExpr(
            "user_id", "0 AS segment", "0D AS distance"
        )
        return empty_assignments, spark.createDataFrame([], MEANS_SCHEMA)

    points = user_factors.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, maxIter=iterations, seed=seed).fit(points)
    centers, means = _fill_empty_segments(
        user_factors, np.array(model.clusterCenters()), k
    )
    assignments = _assign_segments(
        user_factors, centers, to_matrix(means["features"])
    ).drop("features")
    reindexed_means = means.set_column(
        0, "segment", [np.arange(len(centers), dtype=np.int32)]
    )
    return assignments, spark.createDataFrame(reindexed_means).coalesce(1)


def _fill_empty_segments(
    users: DataFrame, centers: np.ndarray, k: int
) -> tuple[np.ndarray, pa.Table]:
    """Reseed missing or empty k-means clusters, and return the centers and segment means.

    The user farthest from their nearest center becomes a new center. That user always stays
    assigned to it, so the loop terminates after at most ``k`` additions.
    """
    mean_exprs = ", ".join(f"avg(features[{i}])" for i in range(centers.shape[1]))
    while True:
        assignments = _assign_segments(users, centers, centers)
        means = aggregate(
            assignments, ["segment"], users="count(*)", features=f"array({mean_exprs})"
        )
        means = means.toArrow().sort_by("segment")
        centers = centers[means["segment"].to_numpy()]
        if len(centers) == k:
            return centers, means
        farthest = assignments.orderBy("distance", ascending=False).first()
        if farthest["distance"] == 0:
            return centers, means
        centers = np.vstack([centers, farthest["features"]])


def _assign_segments(
    users: DataFrame, centers: np.ndarray, reference_points: np.ndarray
) -> DataFrame:
    """Add the nearest center's ``segment`` and the squared ``distance`` to its reference point."""

    @arrow_udf("segment INT, distance DOUBLE")
    def find_nearest(features: pa.Array) -> pa.Array:
        points = to_matrix(features)
        segments = np.argmin(
            [((points - center) ** 2).sum(axis=1) for center in centers], axis=0
        )
        distances = ((points - reference_points[segments]) ** 2).sum(axis=1)
        fields = {"segment": segments.astype(np.int32), "distance": distances}
        return pa.record_batch(fields).to_struct_array()

    return users.withColumn("nearest", find_nearest("features")).select(
        *users.columns, "nearest.*"
    )
