"""Jobs that score and rank with a saved model, without training.

The model is loaded from ``data_dir``, or from a training job's store if ``model_dir`` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.catalog import with_titles
from reelrank.operators.recommend import (
    DEFAULT_TOP_K,
    recommend_users_for_movies,
    recommend_with_popularity_fallback,
    recommend_top_k_per_genre,
    recommend_top_k,
    recommend_top_k_approx,
    rank_shortlists,
    get_scored_pairs,
    with_predicted_rating,
)
from reelrank.operators.reports import get_requested_users
from reelrank.plans.common import load_saved_model
from reelrank.sources.inputs import read_input, read_inputs


def score_pairs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a rating for each requested pair whose user and movie are both in the model."""
    requests = read_input(spark, data_dir, "score_requests")
    return with_predicted_rating(
        get_scored_pairs(requests, load_saved_model(spark, data_dir, model_dir))
    )


def top_k_per_user(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank the candidate movies submitted for each user and return the top k."""
    requests = read_input(spark, data_dir, "score_requests")
    return rank_shortlists(requests, load_saved_model(spark, data_dir, model_dir), k)


def recommend_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top-k unrated catalog movies, with titles, for each user in the model."""
    movies, events = read_inputs(spark, data_dir, "movies", "rating_events")
    top_k = recommend_top_k(
        load_saved_model(spark, data_dir, model_dir), movies, events, k
    )
    top_k_with_titles = with_titles(top_k, movies).select(
        "user_id", "rank", "movie_id", "title", "score"
    )
    return with_predicted_rating(top_k_with_titles)


def approx_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
    recall: float = 0.95,
) -> DataFrame:
    """Return approximate top-k unrated movies, scoring only part of the catalog per user."""
    movies, events = read_inputs(spark, data_dir, "movies", "rating_events")
    return recommend_top_k_approx(
        load_saved_model(spark, data_dir, model_dir), movies, events, k, recall
    )


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend movies to requested users, with a popularity fallback for cold-start users."""
    movies, events = read_inputs(spark, data_dir, "movies", "rating_events")
    users = get_requested_users(read_input(spark, data_dir, "lookup_requests"))
    return recommend_with_popularity_fallback(
        users, load_saved_model(spark, data_dir, model_dir), movies, events, k
    )


def recommend_by_genre(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Return the top-k unrated movies per user and genre."""
    movies, events = read_inputs(spark, data_dir, "movies", "rating_events")
    return recommend_top_k_per_genre(
        load_saved_model(spark, data_dir, model_dir), movies, events, k
    )


def movie_audiences(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each catalog movie's top-k users by score, excluding those who already rated it."""
    movies, events = read_inputs(spark, data_dir, "movies", "rating_events")
    return recommend_users_for_movies(
        load_saved_model(spark, data_dir, model_dir), movies, events, k
    )
