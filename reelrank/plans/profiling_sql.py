"""DuckDB reference queries for the exact profiling jobs."""

INPUT_COUNTS = """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS rated_movies, (SELECT count(*) FROM movies) AS catalog_movies
FROM rating_events"""

ACTIVITY_PROFILES = """
WITH sides AS (
    SELECT 'user' AS side, user_id AS id, movie_id AS partner, * FROM rating_events
    UNION ALL
    SELECT 'movie', movie_id, user_id, * FROM rating_events
)
SELECT side, id, count(*) AS events, count(DISTINCT partner) AS partners,
       count(*) FILTER (rating < 1 OR rating > 5) AS out_of_range,
       avg(rating) AS mean_rating, stddev_pop(rating) AS rating_stddev,
       make_timestamp(epoch_us(min(received_at))) AS first_received,
       make_timestamp(epoch_us(max(received_at))) AS last_received
FROM sides GROUP BY side, id"""

CANDIDATE_POOLS = """
WITH users AS (SELECT DISTINCT user_id FROM rating_events),
unrated AS (
    SELECT user_id, movie_id, movie_id IN (SELECT movie_id FROM rating_events) AS is_scorable
    FROM users u, movies m
    WHERE NOT EXISTS (SELECT 1 FROM rating_events e
                      WHERE e.user_id = u.user_id AND e.movie_id = m.movie_id)
)
SELECT user_id, count(movie_id) AS candidates, count(*) FILTER (is_scorable) AS scorable,
       least(20, scorable)::INT AS list_length
FROM users LEFT JOIN unrated USING (user_id) GROUP BY user_id"""
