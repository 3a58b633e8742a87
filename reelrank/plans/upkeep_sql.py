"""DuckDB reference queries for the results of the maintenance jobs."""

from reelrank.plans.common_sql import (
    PARSED_LINES,
    saved_model_recommendations_cte,
    to_utc,
)

MERGED_RECOMMENDATIONS = f"""
WITH {saved_model_recommendations_cte()}
SELECT user_id, movie_id, rating,
       (SELECT coalesce(max(run_id), 0) + 1 FROM stored_recommendations) AS run_id
FROM lists
UNION ALL
SELECT user_id, movie_id, rating, run_id
FROM stored_recommendations ANTI JOIN lists USING (user_id, movie_id)"""

CHANGE_SET = f"""
WITH {saved_model_recommendations_cte()}
SELECT user_id, movie_id,
       CASE WHEN s.rating IS NULL THEN 'insert'
            WHEN l.rating IS NULL THEN 'delete' ELSE 'update' END AS action,
       s.rating AS old_rating, l.rating AS new_rating
FROM stored_recommendations s FULL JOIN lists l USING (user_id, movie_id)
WHERE s.rating IS DISTINCT FROM l.rating"""

PRUNING_VERDICTS = """
SELECT user_id, movie_id, run_id,
       CASE WHEN EXISTS (SELECT 1 FROM rating_events e
                         WHERE e.user_id = s.user_id AND e.movie_id = s.movie_id)
                 THEN 'already_rated'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'not_in_catalog'
            WHEN run_id < max(run_id) OVER (PARTITION BY user_id) THEN 'superseded'
            ELSE 'keep' END AS verdict
FROM stored_recommendations s"""

UNRATED_RECOMMENDATIONS = f"""
WITH {PARSED_LINES}
SELECT user_id, movie_id, rating, run_id
FROM stored_recommendations ANTI JOIN valid_lines USING (user_id, movie_id)"""

ROWS_REMOVED_AND_KEPT = f"""
WITH {PARSED_LINES},
active AS (
    SELECT user_id FROM valid_lines WHERE received_at >= '2024-01-01'
    UNION SELECT user_id FROM rating_events WHERE {to_utc("received_at")} >= '2024-01-01'
),
held AS (
    SELECT 'rating_events' AS table_name, user_id FROM rating_events
    UNION ALL SELECT 'stored_ratings', user_id FROM stored_ratings
    UNION ALL SELECT 'stored_recommendations', user_id FROM stored_recommendations
    UNION ALL SELECT 'user_factors', user_id FROM user_factors
    UNION ALL SELECT 'lookup_requests', user_id FROM lookup_requests WHERE user_id IS NOT NULL
)
SELECT table_name, held.user_id, count(*) - count(active.user_id) AS removed,
       count(active.user_id) AS kept
FROM held LEFT JOIN active ON held.user_id = active.user_id GROUP BY ALL"""
