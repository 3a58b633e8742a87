"""Scoring and ranking with a factor model.

Recommendations are exact unless the function name says otherwise. They are ranked by descending
score with ties broken by the lower id, have no minimum score, and exclude already rated movies.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from reelrank.functions.arrays import normalize_rows
from reelrank.functions.expressions import LIKED, dot, predicted_rating
from reelrank.functions.frames import PAIR_KEYS, aggregate, top_per_group, union_all
from reelrank.functions.search import ShortlistSearch
from reelrank.operators.catalog import in_catalog, movie_genres
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.matching import Search, top_matches
from reelrank.operators.vectors import sample_vectors

DEFAULT_TOP_K = 20

# Number of users sampled as preference centroids and for calibrating shortlist length, respectively.
TASTES, PILOTS = 32, 1000


def with_scores(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add each pair's ``score``; if a vector is missing, ``unknown`` is 'user' or 'movie'."""
    return model.attach_to(pairs, "left").selectExpr(
        *pairs.columns,
        f"{dot('user_vector', 'movie_vector', model.rank)} AS score",
        """CASE WHEN user_vector IS NULL THEN 'user'
                WHEN movie_vector IS NULL THEN 'movie' END AS unknown""",
    )


def get_scored_pairs(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add each pair's ``score``, dropping pairs that the model cannot score."""
    score_expr = dot("user_vector", "movie_vector", model.rank)
    return model.attach_to(pairs, "inner").selectExpr(
        *pairs.columns, f"{score_expr} AS score"
    )


def with_predicted_rating(scored: DataFrame) -> DataFrame:
    return scored.selectExpr("*", f"{predicted_rating('score')} AS rating")


def rank_shortlists(
    pairs: DataFrame, model: FactorModel, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` distinct candidate movies, including already rated ones."""
    scored = get_scored_pairs(pairs.select(PAIR_KEYS).distinct(), model)
    ranked = top_per_group(scored, ["user_id"], "score DESC, movie_id", k)
    return ranked.select("user_id", "rank", "movie_id", "score")


def recommend_top_k(
    model: FactorModel,
    movies: DataFrame,
    rated_pairs: DataFrame,
    k: int = DEFAULT_TOP_K,
    decimals: int | None = None,
    search: Callable[[np.ndarray], Search] | None = None,
) -> DataFrame:
    """Recommend the top ``k`` catalog movies for each user in the model, excluding ``rated_pairs``.

    Returns ``user_id``, ``rank``, ``movie_id`` and ``score``. See ``top_matches`` for the options.
    """
    matches = top_matches(
        _select_user_vectors("query_id", model.users),
        _select_movie_vectors("target_id", in_catalog(model.movies, movies)),
        k,
        excluded=_to_exclusion_pairs(rated_pairs),
        decimals=decimals,
        search=search,
    )
    return matches.toDF("user_id", "rank", "movie_id", "score")


def recommend_top_k_approx(
    model: FactorModel,
    movies: DataFrame,
    rated_pairs: DataFrame,
    k: int = DEFAULT_TOP_K,
    recall: float = 0.95,
) -> DataFrame:
    """Approximate ``recommend_top_k`` by scoring each user only against their centroid's shortlist.

    Scores are exact and lists are full length. ``recall`` is the approximate minimum fraction of
    output rows that also appear in the exact results.
    """
    _, sample = sample_vectors(model.users, "user_id", "features", TASTES + PILOTS)
    # With a single user, the same vector serves as both the centroid and the calibration sample.
    split_index = min(TASTES, len(sample) // 2)
    centroids = normalize_rows(sample[: max(split_index, 1)])
    calibration_vectors = sample[split_index:]
    search = partial(
        ShortlistSearch,
        k=k,
        tastes=centroids,
        pilots=calibration_vectors,
        recall=recall,
    )
    return recommend_top_k(model, movies, rated_pairs, k, search=search)


def recommend_top_k_per_genre(
    model: FactorModel, movies: DataFrame, rated_pairs: DataFrame, k: int
) -> DataFrame:
    """Recommend the top ``k`` movies per user and ``genre``; a movie can appear in each of its genres."""
    target_genres = movie_genres(movies).selectExpr(
        "movie_id AS target_id", "explode(genres) AS shelf"
    )
    matches = top_matches(
        _select_user_vectors("query_id", model.users),
        _select_movie_vectors("target_id", model.movies).join(
            target_genres, "target_id"
        ),
        k,
        excluded=_to_exclusion_pairs(rated_pairs),
    )
    return matches.toDF("user_id", "genre", "rank", "movie_id", "score")


def recommend_with_popularity_fallback(
    users: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    events: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend movies for the distinct ``users``, falling back to popularity for cold-start users.

    The popularity score is the number of users who liked the movie. Expressing it as the dot
    product of (1, 0, ...) and (likes, 0, ...) lets the 'model' and 'popular' sources run as two
    candidate groups in a single search.
    """
    zero_padding = f"array_repeat(0D, {model.rank - 1})"
    queries = users.join(model.users, "user_id", "left").selectExpr(
        "user_id AS query_id",
        f"coalesce(features, concat(array(1D), {zero_padding})) AS vector",
        "IF(features IS NULL, 'popular', 'model') AS shelf",
    )
    like_counts = aggregate(
        events.filter(LIKED), ["movie_id"], likes="count(DISTINCT user_id)"
    )
    popularity_targets = movies.join(like_counts, "movie_id", "left").selectExpr(
        "movie_id AS target_id",
        f"concat(array(CAST(coalesce(likes, 0) AS DOUBLE)), {zero_padding}) AS vector",
        "'popular' AS shelf",
    )
    model_targets = _select_movie_vectors("target_id", in_catalog(model.movies, movies))
    targets = union_all(
        popularity_targets, model_targets.selectExpr("*", "'model' AS shelf")
    )
    matches = top_matches(queries, targets, k, excluded=_to_exclusion_pairs(events))
    return matches.selectExpr(
        "query_id AS user_id",
        "rank",
        "target_id AS movie_id",
        "shelf AS source",
        "score",
    )


def recommend_users_for_movies(
    model: FactorModel,
    movies: DataFrame,
    rated_pairs: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """For each catalog movie in the model, return the top ``k`` users who have not rated it."""
    matches = top_matches(
        _select_movie_vectors("query_id", in_catalog(model.movies, movies)),
        _select_user_vectors("target_id", model.users),
        k,
        excluded=rated_pairs.selectExpr("movie_id AS query_id", "user_id AS target_id"),
        many_targets=True,
    )
    return matches.toDF("movie_id", "rank", "user_id", "score")


def _select_user_vectors(id_alias: str, user_factors: DataFrame) -> DataFrame:
    return user_factors.selectExpr(f"user_id AS {id_alias}", "features AS vector")


def _select_movie_vectors(id_alias: str, movie_factors: DataFrame) -> DataFrame:
    return movie_factors.selectExpr(f"movie_id AS {id_alias}", "features AS vector")


def _to_exclusion_pairs(rated_pairs: DataFrame) -> DataFrame:
    return rated_pairs.selectExpr("user_id AS query_id", "movie_id AS target_id")
