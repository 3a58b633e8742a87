"""Jobs that find similar movies and users and explain recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.models.segments import MEANS_SCHEMA, taste_segments
from reelrank.operators.co_rating import most_co_rated
from reelrank.operators.recommend import DEFAULT_TOP_K
from reelrank.operators.similarity import (
    find_similar_movies,
    find_similar_users_approx,
    with_explanations,
)
from reelrank.sources.inputs import read_input, read_inputs
from reelrank.workflows.store import Store


def similar_movies(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find each catalog movie's nearest neighbours in the saved model, for "more like this"."""
    return find_similar_movies(
        *read_inputs(spark, data_dir, "movie_factors", "movies"), k
    )


def co_rated_movies(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find each movie's top-k neighbours by Jaccard similarity of raters, without a model."""
    return most_co_rated(read_input(spark, data_dir, "rating_events"), k)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each stored recommendation with the most similar movie that the user liked."""
    table_names = (
        "stored_recommendations",
        "stored_ratings",
        "movie_factors",
        "movies",
    )
    return with_explanations(*read_inputs(spark, data_dir, *table_names))


def approx_similar_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each user's approximate nearest neighbours without an all-pairs comparison."""
    return find_similar_users_approx(read_input(spark, data_dir, "user_factors"), k)


def segment_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, k: int = 8
) -> DataFrame:
    """Cluster users by their latent factors and save each segment's centroid."""
    assignments, centroids = taste_segments(
        read_input(spark, data_dir, "user_factors"), k
    )
    Store(spark, store_dir).table("segment_means", MEANS_SCHEMA).replace(centroids)
    return assignments
