"""Rating activity over time: sessionization, weekly charts, and conversion attribution."""

from pyspark.sql import DataFrame

from reelrank.functions.expressions import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    time_bucket,
)
from reelrank.functions.frames import PAIR_KEYS, aggregate, top_per_group, union_all
from reelrank.functions.skew import Skew, join_skewed
from reelrank.operators.catalog import in_catalog, with_titles
from reelrank.operators.ordering import Scan
from reelrank.operators.ratings import select_timestamped_ratings
from reelrank.sources.folders import materialize

# Maximum inactivity gap within a session.
SESSION_GAP = 30 * MICROS_PER_MINUTE

CHART_DAYS = 7

# Ratings within this interval after a lookup are attributed to it.
CONVERSION_WINDOW = MICROS_PER_HOUR


def sessionize(events: DataFrame) -> DataFrame:
    """Build user sessions with ``first_time``, ``last_time``, ``events`` and distinct ``movie_ids``.

    Events in the same ``SESSION_GAP``-wide time bucket always share a session, so they are
    pre-aggregated before any shuffle. The rows a task processes per user are then bounded by the
    number of time buckets, regardless of the user's event count.
    """
    return _merge_sessions_by_user(
        _aggregate_time_buckets(select_timestamped_ratings(events)),
        Skew.of(events, ["user_id"]),
    )


def join_sessions(*pieces: DataFrame) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    partial_sessions = union_all(*pieces)
    return _merge_sessions_by_user(
        partial_sessions, Skew.of(partial_sessions, ["user_id"])
    )


def _merge_sessions_by_user(pieces: DataFrame, user_skew: Skew) -> DataFrame:
    """Merge partial sessions per user, pre-merging hot users' sessions by week to reduce skew."""
    if not user_skew.crowded:
        return _merge_sessions_within(pieces)
    unskewed, skewed = user_skew.separate(pieces)
    weekly = skewed.selectExpr(
        "*", f"{time_bucket('first_time', 7 * MICROS_PER_DAY)} AS week"
    )
    return _merge_sessions_within(
        union_all(unskewed, _merge_sessions_within(weekly, "week"))
    )


def _aggregate_time_buckets(ratings: DataFrame) -> DataFrame:
    return aggregate(
        ratings.selectExpr("*", f"{time_bucket('event_time', SESSION_GAP)} AS slot"),
        ["user_id", "slot"],
        first_time="min(event_time)",
        last_time="max(event_time)",
        events="count(*)",
        movie_ids="collect_set(movie_id)",
    )


def _merge_sessions_within(pieces: DataFrame, *extra_keys: str) -> DataFrame:
    keys = ["user_id", *extra_keys]
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_time"
    prev_end = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gaps = pieces.selectExpr(
        "*", f"unix_micros(first_time) - unix_micros({prev_end}) AS pause"
    )
    session_start = (
        f"max(IF(pause <= {SESSION_GAP}L, NULL, first_time)) OVER ({window_spec})"
    )
    return aggregate(
        with_gaps.selectExpr(
            *keys, f"{session_start} AS first_time", "last_time", "events", "movie_ids"
        ),
        [*keys, "first_time"],
        last_time="max(last_time)",
        events="sum(events)",
        movie_ids="array_distinct(flatten(collect_list(movie_ids)))",
    ).drop(*extra_keys)


def weekly_charts(likes: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` catalog movies liked by the most users in each seven-day sliding window.

    ``likes`` contains ``day``, ``user_id`` and ``movie_id``. A like counts only in windows that do
    not contain the user's previous like of that movie. This turns the distinct user count into a
    sum, so likes can be pre-aggregated before being exploded into one row per ``window_start``.
    """
    prev_day = "lag(day) OVER (PARTITION BY user_id, movie_id ORDER BY day)"
    window_spans = likes.selectExpr(
        "movie_id", "day", f"least(datediff(day, {prev_day}), {CHART_DAYS}) AS windows"
    )
    counts = aggregate(
        window_spans.filter("windows > 0"), window_spans.columns, likes="count(*)"
    )
    exploded = in_catalog(counts, movies).selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS back"
    )
    windowed = exploded.selectExpr(
        "date_sub(day, back) AS window_start", "movie_id", "likes"
    )
    totals = aggregate(windowed, ["window_start", "movie_id"], likes="sum(likes)")
    charts = top_per_group(totals, ["window_start"], "likes DESC, movie_id", k)
    return with_titles(charts, movies).select(
        "window_start", "rank", "movie_id", "title", "likes"
    )


def with_hour(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the ``hour`` bucket that ``conversions`` uses as a join key for lookups and ratings."""
    return df.selectExpr(
        "*", f"{time_bucket(timestamp_col, CONVERSION_WINDOW)} AS hour"
    )


def attribution_hours(ratings: DataFrame) -> DataFrame:
    """Return each distinct ``user_id`` and ``hour`` whose lookups the ratings may be attributed to."""
    return ratings.selectExpr(
        "user_id", "explode(array(hour - 1, hour)) AS hour"
    ).distinct()


def conversions(
    lookups: DataFrame, ratings: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count the user's total and recommended-movie ratings in the hour after each distinct lookup.

    A direct join would pair every lookup of a hot user with each of their ratings. Instead, this
    uses a sweep line: each rating emits +1 and -1 deltas at the bounds of the interval in which a
    lookup would count it, and each lookup reads the running sum. Sums are partitioned by user and
    lookup hour.
    """
    keys = ["user_id", "hour"]
    lookup_hours = lookups.selectExpr("user_id", "hour AS timeline").distinct()
    candidate_hours = lookup_hours.selectExpr(
        "*", "explode(array(timeline, timeline + 1)) AS hour"
    )
    candidates = join_skewed(ratings, candidate_hours, keys).selectExpr(
        *PAIR_KEYS, "timeline AS hour", "received_at"
    )
    candidates = materialize(candidates, "ratings")

    recommended_pairs = recommendations.select(*PAIR_KEYS, "written_at")
    intervals = join_skewed(
        candidates, recommended_pairs, PAIR_KEYS, "left"
    ).selectExpr(
        *keys,
        f"unix_micros(received_at) + 1 - {CONVERSION_WINDOW}L AS opens",
        "unix_micros(received_at) + 1 AS closes",
        "unix_micros(written_at) AS written",
        "IF(written_at <= received_at, 1, 0) AS offered",
    )
    deltas = intervals.selectExpr(
        *keys,
        """stack(3, opens, 1, 0,
                    greatest(opens, written), 0, offered,
                    closes, -1, -offered) AS (instant, rated, recommended)""",
    ).filter("rated != 0 OR recommended != 0")
    lookup_points = lookups.distinct().selectExpr(
        "* EXCEPT (requested_at)",
        "unix_micros(requested_at) AS instant",
        "0 AS rated",
        "0 AS recommended",
    )
    # Deltas have a null request_id, so they sort before lookups with the same timestamp.
    sum_columns = {"ratings_after": "rated", "recommended_after": "recommended"}
    running_totals = Scan(["instant", "request_id"], sums=sum_columns).per_group(
        union_all(deltas, lookup_points), Skew.of(union_all(lookups, candidates), keys)
    )
    return running_totals.filter("request_id IS NOT NULL").select(
        "request_id", "user_id", *sum_columns
    )
