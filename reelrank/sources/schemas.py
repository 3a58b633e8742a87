"""Explicit schemas for the input tables. Schema inference is never used."""

INPUT_SCHEMAS = {
    "rating_events": (
        "user_id BIGINT, movie_id BIGINT, rating INT, rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "rating_lines": "line_id BIGINT, received_at TIMESTAMP, line STRING",
    "catalog_uploads": "upload_id BIGINT, uploaded_at TIMESTAMP, body STRING",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "stored_ratings": "user_id BIGINT, movie_id BIGINT, rating INT",
    "stored_recommendations": (
        "user_id BIGINT, movie_id BIGINT, rating INT, run_id BIGINT, written_at TIMESTAMP"
    ),
    "user_factors": "user_id BIGINT, features ARRAY<FLOAT>",
    "movie_factors": "movie_id BIGINT, features ARRAY<FLOAT>",
    "lookup_requests": "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP",
    "score_requests": "user_id BIGINT, movie_id BIGINT",
}

# Length of every vector in user_factors and movie_factors.
SAVED_MODEL_RANK = 10
