"""Derive per-user, per-movie rating state from the full rating event log."""

from pyspark.sql import DataFrame

from reelrank.functions.expressions import EVENT_TIME, IMPLICIT_VALUE
from reelrank.functions.frames import PAIR_KEYS, aggregate, union_all
from reelrank.functions.skew import Skew
from reelrank.operators.ordering import Scan


def select_timestamped_ratings(events: DataFrame) -> DataFrame:
    """Select the user-movie key, ``rating`` and ``event_time`` of each event."""
    return events.selectExpr(*PAIR_KEYS, "rating", f"{EVENT_TIME} AS event_time")


def latest_ratings(*ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user-movie pair by ``event_time``.

    Ties go to the higher rating, and null timestamps sort first. Row order and duplicates do not
    affect the result, so outputs can be merged by calling this function again.
    """
    latest = aggregate(
        union_all(*ratings), PAIR_KEYS, won="max(struct(event_time, rating))"
    )
    return latest.select(*PAIR_KEYS, "won.rating", "won.event_time")


def with_training_values(events: DataFrame) -> DataFrame:
    """Return each event's user-movie key with its explicit and implicit training values."""
    return events.selectExpr(
        *PAIR_KEYS,
        "CAST(rating AS DOUBLE) AS explicit_value",
        f"{IMPLICIT_VALUE} AS implicit_value",
    )


def collect_rated_movies(events: DataFrame) -> DataFrame:
    """Collect each user's distinct ``movie_ids`` in ascending order, along with their count."""
    rated_movies = aggregate(
        events, ["user_id"], movie_ids="sort_array(collect_set(movie_id))"
    )
    return rated_movies.selectExpr("*", "CAST(size(movie_ids) AS BIGINT) AS movies")


def find_rating_mismatches(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Find user-movie pairs whose stored rating differs from the latest logged rating.

    For pairs present on both sides, ``problem`` is 'outdated' if the stored rating matches another
    logged event for the pair, and 'conflict' otherwise.
    """
    combined = union_all(
        select_timestamped_ratings(events),
        stored.selectExpr(*PAIR_KEYS, "rating", "true AS is_stored"),
    )
    distinct_ratings = aggregate(
        Skew.of(events, PAIR_KEYS).gather(combined),
        [*PAIR_KEYS, "rating"],
        event_time="max(event_time)",
        is_stored="bool_or(is_stored)",
    )
    pairs = aggregate(
        distinct_ratings,
        PAIR_KEYS,
        logged_rating="max(IF(event_time IS NULL, NULL, struct(event_time, rating))).rating",
        stored_rating="max(IF(is_stored, rating, NULL))",
        was_logged="bool_or(is_stored AND event_time IS NOT NULL)",
    )
    return pairs.filter("logged_rating IS DISTINCT FROM stored_rating").selectExpr(
        *PAIR_KEYS,
        "logged_rating",
        "stored_rating",
        """CASE WHEN stored_rating IS NULL THEN 'not_stored'
                WHEN logged_rating IS NULL THEN 'not_logged'
                WHEN was_logged THEN 'outdated' ELSE 'conflict' END AS problem""",
    )


def build_rating_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history per user-movie pair; current rows have a null ``valid_to``.

    Timestamp ties go to the highest rating, and an unchanged rating does not create a new version.
    """
    skew = Skew.of(events, PAIR_KEYS)
    deduplicated = skew.reduce(
        select_timestamped_ratings(events), "event_time", rating="max(rating)"
    )
    changes = Scan(["event_time"], previous={"earlier": "rating"}).per_group(
        deduplicated, skew
    )
    changes = changes.filter("rating IS DISTINCT FROM earlier")
    version_scan = Scan(
        ["event_time"], sums={"version": "1"}, following={"valid_to": "event_time"}
    )
    versions = version_scan.per_group(changes, skew)
    return versions.selectExpr(
        *PAIR_KEYS,
        "CAST(version AS INT) AS version",
        "rating",
        "event_time AS valid_from",
        "valid_to",
    )
