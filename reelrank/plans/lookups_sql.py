"""DuckDB reference queries for the lookup jobs."""

TITLE_LISTS = """
rated_lists AS (
    SELECT user_id, list(title ORDER BY movie_id) AS rated
    FROM stored_ratings LEFT JOIN movies USING (movie_id) GROUP BY user_id
),
recommended_lists AS (
    SELECT user_id, list(title ORDER BY movie_id) AS recommended
    FROM stored_recommendations LEFT JOIN movies USING (movie_id) GROUP BY user_id
)"""

USER_REPORTS = f"""
WITH {TITLE_LISTS}
SELECT user_id,
       CASE WHEN a.rated IS NULL THEN 'no_ratings'
            WHEN b.recommended IS NULL THEN 'no_recommendations' ELSE 'ok' END AS status,
       CASE status WHEN 'no_ratings' THEN printf('No ratings found for user %d.', user_id)
                   WHEN 'no_recommendations'
                   THEN printf('No recommendations found for user %d.', user_id) END AS message,
       CASE status WHEN 'ok' THEN a.rated END AS rated,
       CASE status WHEN 'ok' THEN b.recommended END AS recommended
FROM (SELECT DISTINCT user_id FROM lookup_requests WHERE user_id IS NOT NULL)
LEFT JOIN rated_lists a USING (user_id) LEFT JOIN recommended_lists b USING (user_id)"""


def _rows_with_titles_sql(table: str, value_columns: str) -> str:
    return f"""
SELECT user_id, movie_id,
       row_number() OVER (PARTITION BY user_id ORDER BY movie_id)::INT AS position, {value_columns}, title
FROM {table} LEFT JOIN movies USING (movie_id)
WHERE user_id IN (SELECT user_id FROM lookup_requests)"""


RATINGS_WITH_TITLES = _rows_with_titles_sql("stored_ratings", "rating")

RECOMMENDATIONS_WITH_TITLES = _rows_with_titles_sql(
    "stored_recommendations", "rating, run_id"
)

REQUEST_STATUSES = """
WITH counted AS (
    SELECT DISTINCT request_id, user_id,
           (SELECT count(*) FROM stored_ratings s WHERE s.user_id = r.user_id) AS rated,
           (SELECT count(*) FROM stored_recommendations s
            WHERE s.user_id = r.user_id) AS recommended
    FROM lookup_requests r
)
SELECT request_id, user_id,
       CASE WHEN user_id IS NULL THEN 'bad_request' WHEN rated = 0 THEN 'no_ratings'
            WHEN recommended = 0 THEN 'no_recommendations' ELSE 'ok' END AS status,
       rated, recommended
FROM counted"""

RATINGS_AFTER_LOOKUPS = """
SELECT request_id, r.user_id, count(e.movie_id) AS ratings_after,
       count(*) FILTER (s.written_at <= r.requested_at) AS recommended_after
FROM (SELECT DISTINCT * FROM lookup_requests WHERE user_id IS NOT NULL) r
LEFT JOIN rating_events e
       ON e.user_id = r.user_id AND e.received_at >= r.requested_at
      AND epoch_us(e.received_at) < epoch_us(r.requested_at) + 3600000000
LEFT JOIN stored_recommendations s ON s.user_id = e.user_id AND s.movie_id = e.movie_id
GROUP BY request_id, r.user_id"""
