"""DuckDB SQL equivalents of the catalog jobs."""

from reelrank.plans.common_sql import try_cast_int


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


FEED_LINES = rf"""
raw_lines AS (
    SELECT upload_id, generate_subscripts(pieces, 1)::INT AS line_no, unnest(pieces) AS line
    FROM (SELECT upload_id, string_split_regex({_trim_sql("body")}, '[\r\n]+') AS pieces
          FROM catalog_uploads)
),
feed_lines AS (
    SELECT upload_id, line_no, ({try_cast_int("f[1]")})::BIGINT AS movie_id, f[2] AS title,
           CASE WHEN movie_id IS NULL THEN 'bad_id'
                WHEN coalesce(title, '') = '' THEN 'missing_title' END AS reason
    FROM (SELECT *, string_split({_trim_sql("line")}, '::') AS f FROM raw_lines)
),
placed_lines AS (
    SELECT *, min(line_no) FILTER (reason IS NOT NULL) OVER (PARTITION BY upload_id) AS first_bad
    FROM feed_lines
)"""


def latest_valid_lines_cte(predicate: str) -> str:
    """Build CTEs ending in ``winners``: each movie's latest valid line that satisfies ``predicate``."""
    return f"""{FEED_LINES},
winners AS (
    SELECT movie_id, title, upload_id FROM placed_lines WHERE reason IS NULL AND ({predicate})
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY upload_id DESC, line_no DESC) = 1
)"""


PARSED_CATALOG_LINES = f"""
WITH {FEED_LINES}
SELECT upload_id, line_no, CASE WHEN reason IS NULL THEN movie_id END AS movie_id,
       CASE WHEN reason IS NULL THEN title END AS title, reason
FROM feed_lines"""

UPLOAD_VALIDATION_RESULTS = f"""
WITH {FEED_LINES}
SELECT upload_id,
       CASE WHEN bool_and(body IS NULL) THEN 'empty'
            WHEN count(reason) > 0 THEN 'malformed' ELSE 'ok' END AS status,
       count(line_no) AS lines, count(reason) AS bad_lines, min(first_bad) AS first_bad_line
FROM catalog_uploads LEFT JOIN placed_lines USING (upload_id) GROUP BY upload_id"""

CATALOG_UNTIL_FIRST_INVALID_LINE = f"""
WITH {latest_valid_lines_cte("first_bad IS NULL OR line_no < first_bad")}
SELECT movie_id, coalesce(w.title, m.title) AS title
FROM movies m FULL JOIN winners w USING (movie_id)"""

CATALOG_FROM_VALID_LINES = f"""
WITH {latest_valid_lines_cte("true")}
SELECT movie_id, coalesce(w.title, m.title) AS title, upload_id,
       CASE WHEN m.title IS NULL THEN 'inserted'
            WHEN m.title <> w.title THEN 'updated' ELSE 'unchanged' END AS change
FROM movies m FULL JOIN winners w USING (movie_id)"""

CATALOG_FROM_VALID_UPLOADS = f"""
WITH {latest_valid_lines_cte("first_bad IS NULL")}
SELECT movie_id, coalesce(w.title, m.title) AS title, upload_id
FROM movies m FULL JOIN winners w USING (movie_id)"""

COVERAGE_GAPS = """
WITH rated AS (
    SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS raters
    FROM rating_events GROUP BY movie_id
)
SELECT movie_id,
       CASE WHEN title IS NULL THEN 'not_in_catalog'
            WHEN n IS NULL THEN 'never_rated' ELSE 'no_vector' END AS gap,
       title, coalesce(n, 0) AS events, coalesce(raters, 0) AS users
FROM movies FULL JOIN rated USING (movie_id)
WHERE title IS NULL OR n IS NULL OR movie_id NOT IN (SELECT movie_id FROM movie_factors)"""

DUPLICATE_TITLES = r"""
WITH entries AS (
    SELECT movie_id, title,
           (SELECT count(*) FROM rating_events e WHERE e.movie_id = m.movie_id) AS events
    FROM movies m
)
SELECT *, count(*) OVER same_words AS copies,
       first(movie_id ORDER BY events DESC, movie_id) OVER same_words AS main_movie_id
FROM entries
WINDOW same_words AS (PARTITION BY regexp_extract_all(title, '[^ \t\r\n]+'))
QUALIFY copies > 1"""
