"""DuckDB reference queries for the ratings jobs."""

from reelrank.plans.common_sql import EVENT_TIME, to_utc

LATEST_RATINGS = f"""
SELECT user_id, movie_id, rating, {to_utc(EVENT_TIME)} AS event_time FROM rating_events
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY event_time DESC, rating DESC) = 1"""

MERGED_RATINGS = f"""
SELECT user_id, movie_id, coalesce(l.rating, s.rating) AS rating
FROM ({LATEST_RATINGS}) l FULL JOIN stored_ratings s USING (user_id, movie_id)"""

RATING_MISMATCHES = f"""
WITH compared AS (
    SELECT user_id, movie_id, l.rating AS logged_rating, s.rating AS stored_rating
    FROM ({LATEST_RATINGS}) l FULL JOIN stored_ratings s USING (user_id, movie_id)
)
SELECT *, CASE WHEN stored_rating IS NULL THEN 'not_stored'
               WHEN logged_rating IS NULL THEN 'not_logged'
               WHEN EXISTS (SELECT 1 FROM rating_events e
                            WHERE e.user_id = c.user_id AND e.movie_id = c.movie_id
                              AND e.rating = c.stored_rating) THEN 'outdated'
               ELSE 'conflict' END AS problem
FROM compared c WHERE logged_rating IS DISTINCT FROM stored_rating"""

RATING_HISTORY = f"""
WITH instants AS (
    SELECT user_id, movie_id, {to_utc(EVENT_TIME)} AS valid_from, max(rating) AS rating
    FROM rating_events GROUP BY ALL
),
changes AS (
    SELECT * FROM instants
    QUALIFY rating IS DISTINCT FROM
            lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY valid_from)
)
SELECT user_id, movie_id, (row_number() OVER in_time)::INT AS version, rating, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY user_id, movie_id ORDER BY valid_from)"""

MOVIES_RATED = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids, count(DISTINCT movie_id) AS movies
FROM rating_events GROUP BY user_id"""

TRAINING_VALUES = """
SELECT user_id, movie_id, rating::DOUBLE AS explicit_value, rating::DOUBLE - 2.5 AS implicit_value
FROM rating_events"""
