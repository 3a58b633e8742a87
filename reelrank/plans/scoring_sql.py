"""Brute-force DuckDB reference queries for the exact scoring jobs."""

from reelrank.plans.common_sql import (
    MOVIE_GENRES,
    SCORE,
    saved_model_recommendations_cte,
    truncate_to_int,
)

PAIR_SCORES = f"""
SELECT user_id, movie_id, {SCORE} AS score, {truncate_to_int("score")} AS rating
FROM score_requests JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)"""

RANKED_SHORTLISTS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, score
FROM (SELECT DISTINCT * FROM ({PAIR_SCORES})) QUALIFY rank <= 20"""

TOP_K_WITH_TITLES = f"""
WITH {saved_model_recommendations_cte()}
SELECT user_id, rank, movie_id, title, score, rating FROM lists JOIN movies USING (movie_id)"""

TOP_K_WITH_FALLBACK = f"""
WITH {saved_model_recommendations_cte()},
requested AS (SELECT DISTINCT user_id FROM lookup_requests WHERE user_id IS NOT NULL),
popularity AS (
    SELECT movie_id, (count(DISTINCT user_id) FILTER (rating > 2.5))::DOUBLE AS score
    FROM movies LEFT JOIN rating_events USING (movie_id) GROUP BY movie_id
)
SELECT user_id, rank, movie_id, 'model' AS source, score FROM lists JOIN requested USING (user_id)
UNION ALL
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, 'popular', score
FROM requested r, popularity p
WHERE user_id NOT IN (SELECT user_id FROM user_factors)
  AND NOT EXISTS (SELECT 1 FROM rating_events e
                  WHERE e.user_id = r.user_id AND e.movie_id = p.movie_id)
QUALIFY rank <= 20"""

TOP_K_PER_GENRE = f"""
WITH {saved_model_recommendations_cte()}, {MOVIE_GENRES}
SELECT user_id, genre,
       row_number() OVER (PARTITION BY user_id, genre ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, score
FROM candidates JOIN movie_genres USING (movie_id) QUALIFY rank <= 3"""

TOP_USERS_PER_MOVIE = f"""
WITH {saved_model_recommendations_cte()}
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM candidates QUALIFY rank <= 20"""
