"""Quality metrics for stored recommendations: exposure, uptake and genre calibration."""

from pyspark.sql import DataFrame

from reelrank.functions.expressions import LIKED
from reelrank.functions.frames import PAIR_KEYS, aggregate, union_all
from reelrank.functions.skew import join_skewed
from reelrank.operators.catalog import movie_genres
from reelrank.operators.ordering import Scan
from reelrank.operators.ratings import select_timestamped_ratings


def exposure(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Rank every catalog or recommended movie by the number of users it is recommended to.

    ``reach`` is that number as a share of all users with recommendations. ``cumulative_share``
    is the share of all recommendations that go to this movie and those ranked above it.
    """
    num_rows, num_users = recommendations.selectExpr(
        "count(*)", "count(DISTINCT user_id)"
    ).first()
    movie_flags = union_all(
        recommendations.selectExpr("movie_id", "true AS is_recommended"),
        ratings.selectExpr("movie_id", "true AS is_rated"),
        movies.selectExpr("movie_id", "true AS is_listed"),
    )
    counts = aggregate(
        movie_flags,
        ["movie_id"],
        recommended_to="count(is_recommended)",
        rated_by="count(is_rated)",
        is_listed="bool_or(is_listed)",
        rarity="-count(is_recommended)",
    ).filter("is_listed OR recommended_to > 0")
    ranking = Scan(
        ["rarity", "movie_id"], sums={"rank": "1", "running": "recommended_to"}
    )
    return ranking.overall(counts).selectExpr(
        "movie_id",
        "recommended_to",
        "rated_by",
        "rank",
        f"try_divide(recommended_to, {num_users}) AS reach",
        f"try_divide(running, {num_rows}) AS cumulative_share",
    )


def uptake(recommendations: DataFrame, events: DataFrame) -> DataFrame:
    """Count each run's recommendations that were later rated and summarize their first ratings."""
    recommended = recommendations.select(*PAIR_KEYS, "run_id", "written_at")
    later_ratings = join_skewed(
        select_timestamped_ratings(events), recommended, PAIR_KEYS
    ).filter("event_time > written_at")
    first_ratings = aggregate(
        later_ratings,
        ["run_id", *PAIR_KEYS],
        rating="max(struct(-unix_micros(event_time), rating)).rating",
    )
    return aggregate(
        union_all(recommended.selectExpr("run_id", "true AS is_offer"), first_ratings),
        ["run_id"],
        recommendations="count(is_offer)",
        taken="count(rating)",
        liked=f"count_if({LIKED})",
        uptake="count(rating) / count(is_offer)",
        mean_outcome="avg(rating)",
    )


def genre_distances(
    ratings: DataFrame, recommendations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute the total variation ``distance`` between each user's liked and recommended genres.

    Each movie has a weight of 1, split evenly across its genres. Movies without genres are ignored.
    """
    user_movies = union_all(
        ratings.filter(LIKED).selectExpr(*PAIR_KEYS, "true AS is_liked"),
        recommendations.selectExpr(*PAIR_KEYS, "false AS is_liked"),
    )
    exploded_genres = movie_genres(movies).selectExpr(
        "movie_id",
        "size(genres) AS genre_count",
        "posexplode(genres) AS (place, genre)",
    )
    weights = aggregate(
        join_skewed(user_movies, exploded_genres, ["movie_id"]),
        ["user_id", "genre"],
        liked_weight="sum(IF(is_liked, 1 / genre_count, 0))",
        recommended_weight="sum(IF(is_liked, 0, 1 / genre_count))",
        # Count each movie under its first genre only, to avoid double counting.
        liked="count_if(place = 0 AND is_liked)",
        recommended="count_if(place = 0 AND NOT is_liked)",
    )
    distributions = weights.selectExpr(
        "user_id",
        "liked_weight",
        "recommended_weight",
        "sum(liked) OVER (PARTITION BY user_id) AS liked",
        "sum(recommended) OVER (PARTITION BY user_id) AS recommended",
    ).filter("liked > 0 AND recommended > 0")
    return aggregate(
        distributions,
        ["user_id", "liked", "recommended"],
        distance="least(sum(abs(liked_weight / liked - recommended_weight / recommended)) / 2, 1D)",
    )
