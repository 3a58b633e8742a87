"""Brute-force DuckDB reference queries for the exact nearest-neighbour jobs."""

from reelrank.plans.common_sql import cosine

NONZERO_MOVIE_FACTORS = """
directed AS (
    SELECT * FROM movie_factors WHERE list_min(features) <> 0 OR list_max(features) <> 0
),
listed AS (SELECT * FROM directed WHERE movie_id IN (SELECT movie_id FROM movies))"""

NEAREST_MOVIES = f"""
WITH {NONZERO_MOVIE_FACTORS},
nearest AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
           {cosine("a.features", "b.features")} AS similarity,
           row_number() OVER (PARTITION BY a.movie_id
                              ORDER BY round(similarity, 9) DESC, b.movie_id)::INT AS rank
    FROM listed a JOIN listed b ON a.movie_id <> b.movie_id QUALIFY rank <= 20
)
SELECT n.movie_id, rank, similar_movie_id, title AS similar_title, similarity
FROM nearest n JOIN movies m ON m.movie_id = n.similar_movie_id"""

RATER_OVERLAPS = """
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS raters
    FROM (SELECT DISTINCT user_id, movie_id FROM rating_events)
),
shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_users,
           count(*) / (a.raters + b.raters - count(*)) AS jaccard
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.raters, b.raters
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_movie_id)::INT AS rank,
       other_movie_id, shared_users, jaccard
FROM shared QUALIFY rank <= 20"""

CLOSEST_LIKED_MOVIES = f"""
WITH {NONZERO_MOVIE_FACTORS},
reasons AS (
    SELECT r.user_id, r.movie_id, s.movie_id AS because_movie_id,
           {cosine("a.features", "b.features")} AS similarity
    FROM stored_recommendations r
    JOIN stored_ratings s ON s.user_id = r.user_id AND s.movie_id <> r.movie_id AND s.rating > 2.5
    JOIN directed a ON a.movie_id = r.movie_id
    JOIN listed b ON b.movie_id = s.movie_id
    QUALIFY row_number() OVER (PARTITION BY r.user_id, r.movie_id
                               ORDER BY round(similarity, 9) DESC, s.movie_id) = 1
)
SELECT r.user_id, r.movie_id, because_movie_id, title AS because_title, similarity
FROM stored_recommendations r
LEFT JOIN reasons USING (user_id, movie_id)
LEFT JOIN movies m ON m.movie_id = because_movie_id"""
