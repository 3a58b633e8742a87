"""DuckDB reference queries for the quality jobs that do not train a model."""

from reelrank.plans.common_sql import (
    EVENT_TIME,
    MOVIE_GENRES,
    SCORE,
    saved_model_recommendations_cte,
)

_ERROR_METRICS = """
count(*) AS events, count(score) AS scored, avg(score) AS mean_score,
avg(abs(score - rating)) AS mae, sqrt(avg((score - rating) ** 2)) AS rmse,
sqrt(avg((trunc(score) - rating) ** 2)) AS truncated_rmse"""

ERRORS_BY_RATING = f"""
WITH scored_events AS (
    SELECT rating, {SCORE} AS score
    FROM rating_events
    LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)
SELECT rating::VARCHAR AS scope, {_ERROR_METRICS} FROM scored_events GROUP BY rating
UNION ALL
SELECT 'all', {_ERROR_METRICS} FROM scored_events"""

RANKING_METRICS = f"""
WITH past AS (SELECT * FROM rating_events WHERE received_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
{saved_model_recommendations_cte("past")},
outcomes AS (
    SELECT user_id, count(*) AS relevant, count(rank) AS hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (SELECT DISTINCT user_id, movie_id FROM rating_events WHERE rating > 2.5)
    JOIN candidates USING (user_id, movie_id) LEFT JOIN lists USING (user_id, movie_id)
    GROUP BY user_id
),
ideals AS (
    SELECT length, sum(1 / log2(length + 1)) OVER (ORDER BY length) AS ideal
    FROM range(1, 21) lengths(length)
)
SELECT user_id, relevant, hits, hits / 20 AS precision_at_20, hits / relevant AS recall_at_20,
       gain / ideal AS ndcg_at_20
FROM outcomes JOIN ideals ON length = least(20, relevant)"""

EXPOSURE = """
WITH counts AS (
    SELECT movie_id,
           (SELECT count(*) FROM stored_recommendations s
            WHERE s.movie_id = m.movie_id) AS recommended_to,
           (SELECT count(*) FROM stored_ratings s WHERE s.movie_id = m.movie_id) AS rated_by
    FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM stored_recommendations) m
),
totals AS (
    SELECT nullif(count(*), 0) AS all_rows, nullif(count(DISTINCT user_id), 0) AS all_users
    FROM stored_recommendations
)
SELECT counts.*, row_number() OVER by_exposure AS rank, recommended_to / all_users AS reach,
       (sum(recommended_to) OVER by_exposure)::DOUBLE / all_rows AS cumulative_share
FROM counts, totals WINDOW by_exposure AS (ORDER BY recommended_to DESC, movie_id)"""

UPTAKE_BY_RUN = f"""
WITH outcomes AS (
    SELECT run_id,
           (SELECT e.rating FROM rating_events e
            WHERE e.user_id = s.user_id AND e.movie_id = s.movie_id AND {EVENT_TIME} > written_at
            ORDER BY {EVENT_TIME}, e.rating DESC LIMIT 1) AS outcome
    FROM stored_recommendations s
)
SELECT run_id, count(*) AS recommendations, count(outcome) AS taken,
       count(*) FILTER (outcome > 2.5) AS liked, count(outcome) / count(*) AS uptake,
       avg(outcome) AS mean_outcome
FROM outcomes GROUP BY run_id"""


def _genre_distribution_sql(pairs_relation: str) -> str:
    return f"""
    SELECT user_id, genre, sum(weight) / any_value(size) AS share, any_value(size) AS size
    FROM (SELECT *, count(DISTINCT movie_id) OVER (PARTITION BY user_id) AS size
          FROM {pairs_relation} JOIN weights USING (movie_id))
    GROUP BY user_id, genre"""


GENRE_DISTANCES = f"""
WITH {MOVIE_GENRES},
weights AS (SELECT *, 1 / count(*) OVER (PARTITION BY movie_id) AS weight FROM movie_genres),
liked_mix AS ({_genre_distribution_sql("(SELECT * FROM stored_ratings WHERE rating > 2.5)")}),
recommended_mix AS ({_genre_distribution_sql("stored_recommendations")})
SELECT user_id, max(l.size) AS liked, max(r.size) AS recommended,
       sum(abs(coalesce(l.share, 0) - coalesce(r.share, 0))) / 2 AS distance
FROM liked_mix l FULL JOIN recommended_mix r USING (user_id, genre)
GROUP BY user_id HAVING liked > 0 AND recommended > 0"""
