"""Parse catalog feeds with lines of the form ``movie::title[::genres]`` and upsert their titles."""

from enum import StrEnum

from pyspark.sql import DataFrame

from reelrank.functions.expressions import (
    FIELD_SEPARATOR,
    pushdown_barrier,
    genre_names,
    strict_int,
    trim_controls,
)
from reelrank.functions.frames import aggregate, union_all
from reelrank.functions.skew import join_skewed


class BadLinePolicy(StrEnum):
    """How to handle the other lines of an upload that contains a malformed line."""

    STOP = "stop"
    SKIP = "skip"
    REFUSE = "refuse"


def parse_feeds(uploads: DataFrame) -> DataFrame:
    """Parse each line of ``body`` into a ``movie_id`` and ``title``, or a rejection ``reason``.

    Bodies and lines are trimmed, and consecutive line breaks count as one. Titles are kept as is
    and genres are ignored. An upload without a body produces no rows.
    """
    return feed_lines(uploads).filter("line_no IS NOT NULL")


def feed_lines(uploads: DataFrame) -> DataFrame:
    """Parse like ``parse_feeds``, but emit one row of nulls for each upload without a body."""
    raw_lines = uploads.selectExpr(
        "upload_id",
        rf"posexplode_outer(split({trim_controls('body')}, r'[\r\n]+')) AS (at, raw)",
    )
    lines = raw_lines.selectExpr(
        "upload_id", "at + 1 AS line_no", f"{trim_controls('raw')} AS line"
    )
    fields = lines.selectExpr(
        "*", f"split(line, '{FIELD_SEPARATOR}', 3) AS fields"
    ).selectExpr(
        *lines.columns,
        f"CAST({strict_int('get(fields, 0)')} AS BIGINT) AS movie_id",
        "nullif(get(fields, 1), '') AS title",
    )
    parsed_expr = pushdown_barrier(
        movie_id="IF(title IS NULL, NULL, movie_id)",
        title="IF(movie_id IS NULL, NULL, title)",
        reason="""CASE WHEN line IS NULL THEN NULL
                       WHEN movie_id IS NULL THEN 'bad_id'
                       WHEN title IS NULL THEN 'missing_title' END""",
    )
    return fields.selectExpr(*lines.columns, parsed_expr)


def upload_statuses(lines: DataFrame) -> DataFrame:
    """Summarize ``feed_lines`` per upload: ``status`` (ok, empty or malformed) and bad lines."""
    return aggregate(
        lines,
        ["upload_id"],
        status="""CASE WHEN count(line_no) = 0 THEN 'empty'
                       WHEN count(reason) > 0 THEN 'malformed' ELSE 'ok' END""",
        lines="count(line_no)",
        bad_lines="count(reason)",
        first_bad_line="min(IF(reason IS NULL, NULL, line_no))",
    )


def applicable_lines(
    lines: DataFrame, statuses: DataFrame, policy: BadLinePolicy
) -> DataFrame:
    """Return the valid lines to apply under ``policy``.

    ``SKIP`` keeps all of them, ``STOP`` keeps those before an upload's first bad line, and
    ``REFUSE`` keeps only those from uploads with no bad lines.
    """
    valid_lines = lines.filter("movie_id IS NOT NULL")
    if policy == BadLinePolicy.STOP:
        cutoffs = statuses.select("upload_id", "first_bad_line")
        valid_lines = valid_lines.join(cutoffs, "upload_id").filter(
            "(line_no > first_bad_line) IS NOT TRUE"
        )
    elif policy == BadLinePolicy.REFUSE:
        valid_lines = valid_lines.join(
            statuses.filter("status = 'ok'"), "upload_id", "semi"
        )
    return valid_lines.select("movie_id", "title", "upload_id", "line_no")


def latest_titles(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest row per movie by ``upload_id``, ``file_no`` and ``line_no``.

    Nulls sort first. Rows from a reapplied upload take precedence over its stored rows.
    """
    combined = union_all(existing, updates.selectExpr("*", "true AS is_new"))
    order_by = "upload_id, file_no, is_new, line_no"
    latest = aggregate(combined, ["movie_id"], won=f"max(struct({order_by}, title))")
    return latest.select("movie_id", "won.*").drop("is_new")


def title_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of ``after`` with its ``change``: inserted, updated or unchanged."""
    joined = after.join(
        before.selectExpr("movie_id", "title AS old_title"), "movie_id", "left"
    )
    return joined.selectExpr(
        *after.columns,
        """CASE WHEN old_title IS NULL THEN 'inserted'
                WHEN old_title != title THEN 'updated' ELSE 'unchanged' END AS change""",
    )


def with_titles(
    df: DataFrame,
    movies: DataFrame,
    id_column: str = "movie_id",
    title_column: str = "title",
    size: int = 0,
) -> DataFrame:
    """Add each movie's title, or null if the movie is not in the catalog."""
    titles = movies.selectExpr(f"movie_id AS {id_column}", f"title AS {title_column}")
    joined = join_skewed(df, titles, [id_column], "left", size=size)
    return joined.select(*df.columns, title_column)


def in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    return join_skewed(df, movies.select("movie_id"), ["movie_id"], "semi")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return each ``movie_id`` with its normalized ``genres`` array, which may be empty."""
    return movies.selectExpr("movie_id", f"{genre_names('genres')} AS genres")


def coverage_gaps(
    events: DataFrame, movies: DataFrame, movie_factors: DataFrame
) -> DataFrame:
    """Return movies that cannot be recommended, with the cause (``gap``) and rating counts."""
    rating_counts = aggregate(
        events, ["movie_id"], events="count(*)", users="count(DISTINCT user_id)"
    )
    catalog = movies.selectExpr("movie_id", "title", "true AS is_listed")
    factor_ids = movie_factors.selectExpr("movie_id", "true AS has_vector")
    coverage = rating_counts.join(catalog, "movie_id", "full").join(
        factor_ids, "movie_id", "left"
    )
    return coverage.selectExpr(
        "movie_id",
        """CASE WHEN is_listed IS NULL THEN 'not_in_catalog'
                WHEN events IS NULL THEN 'never_rated'
                WHEN has_vector IS NULL THEN 'no_vector' END AS gap""",
        "title",
        "coalesce(events, 0) AS events",
        "coalesce(users, 0) AS users",
    ).filter("gap IS NOT NULL")


def find_duplicate_titles(movies: DataFrame, events: DataFrame) -> DataFrame:
    """Return movies that share a title after whitespace normalization, with their event counts.

    ``copies`` is the number of movies with that title, and ``main_movie_id`` is the one with the
    most events. Ties are broken by lowest id.
    """
    event_counts = aggregate(events, ["movie_id"], events="count(*)")
    normalized = movies.join(event_counts, "movie_id", "left").selectExpr(
        "movie_id",
        "title",
        "coalesce(events, 0) AS events",
        r"trim(regexp_replace(title, r'[ \t\r\n]+', ' ')) AS shown_as",
    )
    title_groups = aggregate(
        normalized,
        ["shown_as"],
        copies="count(*)",
        main_movie_id="min(struct(-events, movie_id)).movie_id",
    )
    return join_skewed(
        normalized, title_groups.filter("copies > 1"), ["shown_as"]
    ).drop("shown_as")
