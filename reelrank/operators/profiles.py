"""Exact counts and summary statistics for profiling the training data."""

from pyspark.sql import DataFrame

from reelrank.functions.frames import PAIR_KEYS, aggregate, by_side, union_all
from reelrank.functions.skew import join_skewed

# Expected rating range. Out-of-range ratings are reported but never rejected.
LOWEST_RATING, HIGHEST_RATING = 1, 5


def count_events_per_id(events: DataFrame) -> DataFrame:
    """Count the ``events`` of each user and movie, keyed by ``side`` and ``id``.

    If the input has an ``events`` column, it is treated as a pre-aggregated count.
    """
    if "events" not in events.columns:
        events = events.selectExpr("*", "1L AS events")
    return aggregate(
        by_side(events, "events"), ["side", "id"], events="sum(bigint(events))"
    )


def compute_input_counts(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row counting ratings, distinct users, distinct rated movies and catalog movies.

    ``ratings`` includes duplicates.
    """
    return aggregate(
        union_all(count_events_per_id(events), movies.selectExpr("'catalog' AS side")),
        [],
        ratings="coalesce(sum(IF(side = 'user', events, 0)), 0)",
        users="count_if(side = 'user')",
        rated_movies="count_if(side = 'movie')",
        catalog_movies="count_if(side = 'catalog')",
    )


def build_activity_profiles(events: DataFrame) -> DataFrame:
    """Compute event counts, rating statistics and the time span for each user and movie.

    ``partners`` is the number of distinct movies for a user, or of distinct users for a movie.
    """
    distinct_counts = count_events_per_id(
        events.select(PAIR_KEYS).distinct()
    ).withColumnRenamed("events", "partners")
    metrics = {
        "out_of_range": f"count_if(rating NOT BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING})",
        "mean_rating": "avg(rating)",
        "rating_stddev": "stddev_pop(rating)",
        "first_received": "min(received_at)",
        "last_received": "max(received_at)",
    }
    events_by_side = by_side(events, "rating", "received_at")
    profiles = aggregate(events_by_side, ["side", "id"], events="count(*)", **metrics)
    return profiles.join(distinct_counts, ["side", "id"]).select(
        "side", "id", "events", "partners", *metrics
    )


def compute_candidate_pool_sizes(
    events: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Count each user's unrated catalog movies and how many of them a model can score.

    Candidates are never enumerated: each count is a catalog total minus the user's rated movies.
    """
    rated_movies = events.selectExpr("movie_id", "true AS is_rated").distinct()
    catalog = movies.join(rated_movies, "movie_id", "left")
    catalog_count, scorable_count = catalog.selectExpr(
        "count(*)", "count(is_rated)"
    ).first()
    catalog_ids = movies.selectExpr("movie_id", "movie_id AS listed_id")
    joined = join_skewed(events.select(PAIR_KEYS), catalog_ids, ["movie_id"], "left")
    return aggregate(joined, ["user_id"], own="count(DISTINCT listed_id)").selectExpr(
        "user_id",
        f"{catalog_count} - own AS candidates",
        f"{scorable_count} - own AS scorable",
        f"CAST(least({k}, {scorable_count} - own) AS INT) AS list_length",
    )
