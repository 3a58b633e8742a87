"""DuckDB reference queries for the final output of the monitoring streams."""

from reelrank.plans.common_sql import EVENT_TIME, SCORE, to_utc

DAILY_COUNTS = f"""
SELECT {to_utc(EVENT_TIME)}::DATE AS day, count(*) AS ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS rated_movies,
       count(*) FILTER (epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS late
FROM rating_events GROUP BY day"""

WEEKLY_CHARTS = f"""
WITH totals AS (
    SELECT {to_utc(EVENT_TIME)}::DATE - back::INT AS window_start, movie_id, title,
           count(DISTINCT user_id) AS likes
    FROM rating_events JOIN movies USING (movie_id), range(7) days(back)
    WHERE rating > 2.5 GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY likes DESC, movie_id)::INT AS rank,
       movie_id, title, likes
FROM totals QUALIFY rank <= 20"""

SESSIONS = f"""
WITH timed AS (SELECT user_id, movie_id, epoch_us({EVENT_TIME}) AS micros FROM rating_events),
paused AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros) AS pause FROM timed
),
numbered AS (
    SELECT *, sum(CASE WHEN pause > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY micros) AS sitting
    FROM paused
)
SELECT user_id, make_timestamp(min(micros)) AS first_time, make_timestamp(max(micros)) AS last_time,
       count(*) AS events, count(DISTINCT movie_id) AS movies
FROM numbered GROUP BY user_id, sitting"""

DAILY_DRIFT = f"""
SELECT {to_utc("received_at")}::DATE AS day, count(*) AS events,
       count(*) FILTER (u.features IS NULL) AS unknown_user,
       count(*) FILTER (u.features IS NOT NULL AND m.features IS NULL) AS unknown_movie,
       count({SCORE}) AS scored, sqrt(avg(({SCORE} - rating) ** 2)) AS rmse
FROM rating_events
LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
GROUP BY day"""
