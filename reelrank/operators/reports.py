"""User lookup reports: rated and recommended titles, or a status explaining their absence.

Lists are sorted by movie id and never truncated. Movies missing from the catalog are included
with a null title.
"""

from pyspark.sql import DataFrame

from reelrank.functions.frames import (
    PAIR_KEYS,
    aggregate,
    repartition_by_key,
    union_all,
)
from reelrank.functions.skew import Skew, is_small, join_skewed, estimate_size
from reelrank.operators.catalog import with_titles
from reelrank.operators.ordering import Scan

# The messages that callers show when a user cannot be served.
NO_RATINGS_MESSAGE = "No ratings found for user %s."
NO_RECOMMENDATIONS_MESSAGE = "No recommendations found for user %s."

DOCUMENT_SCHEMA = "rated ARRAY<STRING>, recommended ARRAY<STRING>"

STATUS_EXPR = """CASE WHEN user_id IS NULL THEN 'bad_request'
                 WHEN coalesce(rated_count, 0) = 0 THEN 'no_ratings'
                 WHEN recommended_count = 0 THEN 'no_recommendations' ELSE 'ok' END"""


def get_requested_users(requests: DataFrame) -> DataFrame:
    return requests.filter("user_id IS NOT NULL").select("user_id").distinct()


def get_user_rows_with_titles(
    df: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Filter a user-movie table to ``users``, adding ``title`` and a per-user ``position`` by movie id."""
    skew = Skew.of(df, ["user_id"])
    user_rows = skew.join(df, users, "semi")
    numbered = Scan(["movie_id"], sums={"position": "1"}).per_group(user_rows, skew)
    value_columns = [name for name in df.columns if name not in PAIR_KEYS]
    return with_titles(
        numbered.selectExpr(
            *PAIR_KEYS, "CAST(position AS INT) AS position", *value_columns
        ),
        movies,
    )


def build_user_reports(
    ratings: DataFrame,
    recommendations: DataFrame,
    movies: DataFrame,
    users: DataFrame | None = None,
    with_run: bool = False,
) -> DataFrame:
    """Build a report for each of the distinct ``users``, defaulting to all users in either table.

    If ``status`` is not 'ok', ``message`` says what is missing and the lists are null.
    ``with_run`` adds the latest ``run_id`` among the user's recommendations.
    """
    run_agg = {"run_id": "max(run_id)"} if with_run else {}
    entries = _entries(ratings, recommendations, *run_agg)
    size = estimate_size(entries)
    # Map-side aggregation cannot shrink lists, so shuffle only ids and join the titles afterwards.
    # Spark skips the second shuffle unless the catalog is too large to broadcast.
    entries_with_titles = with_titles(
        _filter_and_partition_by_user(entries, users, size), movies, size=size
    )
    entry_expr = "struct(movie_id, title)"
    user_lists = aggregate(
        repartition_by_key(entries_with_titles, "user_id", size=size),
        ["user_id"],
        rated=f"sort_array(collect_list(IF(is_rated, {entry_expr}, NULL)))",
        recommended=f"sort_array(collect_list(IF(is_rated, NULL, {entry_expr})))",
        rated_count="count_if(is_rated)",
        recommended_count="count_if(NOT is_rated)",
        **run_agg,
    )
    if users is not None:
        user_lists = users.join(user_lists, "user_id", "left")
    return user_lists.selectExpr("*", f"{STATUS_EXPR} AS status").selectExpr(
        "user_id",
        "status",
        f"""CASE status
              WHEN 'no_ratings' THEN format_string('{NO_RATINGS_MESSAGE}', user_id)
              WHEN 'no_recommendations' THEN format_string('{NO_RECOMMENDATIONS_MESSAGE}', user_id)
            END AS message""",
        "IF(status = 'ok', rated.title, NULL) AS rated",
        "IF(status = 'ok', recommended.title, NULL) AS recommended",
        "IF(status = 'ok', recommended.movie_id, NULL) AS recommended_ids",
        *run_agg,
    )


def compute_list_lengths(ratings: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Compute ``rated_count`` and ``recommended_count`` per user."""
    return aggregate(
        _entries(ratings, recommendations),
        ["user_id"],
        rated_count="count_if(is_rated)",
        recommended_count="count_if(NOT is_rated)",
    )


def with_status(requests: DataFrame, list_lengths: DataFrame) -> DataFrame:
    """Add each request's ``status`` and the lengths of its ``rated`` and ``recommended`` lists."""
    requested_lengths = list_lengths.join(
        get_requested_users(requests), "user_id", "semi"
    )
    return join_skewed(requests, requested_lengths, ["user_id"], "left").selectExpr(
        *requests.columns,
        f"{STATUS_EXPR} AS status",
        "coalesce(rated_count, 0) AS rated",
        "coalesce(recommended_count, 0) AS recommended",
    )


def to_json_documents(reports: DataFrame) -> DataFrame:
    """Serialize each report with status 'ok' to a JSON ``document``."""
    return reports.filter("status = 'ok'").selectExpr(
        "user_id", "to_json(struct(rated, recommended)) AS document"
    )


def with_parsed_lists(documents: DataFrame) -> DataFrame:
    """Parse each JSON document and add its ``rated`` and ``recommended`` lists as columns."""
    return documents.selectExpr(
        "*", f"inline(array(from_json(document, '{DOCUMENT_SCHEMA}')))"
    )


def _filter_and_partition_by_user(
    entries: DataFrame, users: DataFrame | None, size: int
) -> DataFrame:
    """Filter entries to ``users``, if given, and repartition by ``user_id``."""
    if users is None:
        return repartition_by_key(entries, "user_id", size=size)
    if is_small(users):
        return repartition_by_key(
            entries.join(users, "user_id", "semi"), "user_id", size=size
        )
    # A semi join would be pushed below the repartition and sort all entries in a separate stage.
    return repartition_by_key(entries, "user_id", size=size).join(
        get_requested_users(users), "user_id"
    )


def _entries(
    ratings: DataFrame, recommendations: DataFrame, *extra_columns: str
) -> DataFrame:
    return union_all(
        ratings.selectExpr(*PAIR_KEYS, "true AS is_rated"),
        recommendations.selectExpr(*PAIR_KEYS, "false AS is_rated", *extra_columns),
    )
