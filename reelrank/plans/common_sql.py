"""Shared DuckDB SQL expressions and common table expressions (CTEs)."""

EVENT_TIME = "coalesce(rated_at, received_at)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def try_cast_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INT) END"


def dot(left: str, right: str) -> str:
    return f"(list_dot_product({left}::DOUBLE[], {right}::DOUBLE[]) + 0)"


def cosine(left: str, right: str) -> str:
    return f"({dot(left, right)} / sqrt({dot(left, left)}) / sqrt({dot(right, right)}))"


def truncate_to_int(score: str) -> str:
    return f"trunc(greatest(least({score}, 2147483647), -2147483648))::INT"


SCORE = dot("u.features", "m.features")

PARSED_LINES = f"""
line_fields AS (
    SELECT line_id, received_at, len(f) AS field_count, f[4] AS seconds,
           {try_cast_int("f[1]")} AS u, {try_cast_int("f[2]")} AS m, {try_cast_int("f[3]")} AS r
    FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines)
),
checked_lines AS (
    SELECT *, CASE WHEN coalesce(field_count, 0) < 3 THEN 'missing_field'
                   WHEN u IS NULL OR m IS NULL THEN 'bad_id'
                   WHEN r IS NULL THEN 'bad_rating' END AS reason
    FROM line_fields
),
valid_lines AS (
    SELECT line_id, u::BIGINT AS user_id, m::BIGINT AS movie_id, r AS rating,
           CASE WHEN regexp_full_match(seconds, '[0-9]{{1,10}}')
                THEN make_timestamp(seconds::BIGINT * 1000000) END AS rated_at,
           {to_utc("received_at")} AS received_at
    FROM checked_lines WHERE reason IS NULL
)"""

MOVIE_GENRES = """
movie_genres AS (
    SELECT DISTINCT movie_id, translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''
)"""


def saved_model_recommendations_cte(ratings_table: str = "rating_events") -> str:
    """Build the ``candidates`` and ``lists`` CTEs.

    ``candidates`` holds all scorable user-movie pairs not in ``ratings_table``, and ``lists``
    holds the top 20 candidates per user.
    """
    return f"""
candidates AS (
    SELECT u.user_id, m.movie_id, {SCORE} AS score
    FROM user_factors u, movie_factors m
    WHERE m.movie_id IN (SELECT movie_id FROM movies)
      AND NOT EXISTS (SELECT 1 FROM {ratings_table} e
                      WHERE e.user_id = u.user_id AND e.movie_id = m.movie_id)
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
           {truncate_to_int("score")} AS rating
    FROM candidates QUALIFY rank <= 20
)"""
