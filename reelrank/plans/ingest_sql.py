"""DuckDB reference queries for the ingest jobs."""

from reelrank.plans.common_sql import PARSED_LINES, try_cast_int, to_utc

PARSED_RATING_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, user_id, movie_id, rating, rated_at, reason
FROM checked_lines LEFT JOIN valid_lines USING (line_id)"""

RECOVERED_EVENTS = rf"""
WITH {PARSED_LINES},
readings AS (
    SELECT line_id, reason,
           list_transform(
               string_split(regexp_replace(line, '^[\s\x{{FEFF}}]+|\s+$', '', 'g'), separator),
               lambda field: trim(field, ' ')) AS f
    FROM rating_lines JOIN checked_lines USING (line_id),
         unnest(['::', ',', ';', chr(9)]) separators(separator)
    WHERE reason IS NOT NULL
)
SELECT line_id, ({try_cast_int("f[1]")})::BIGINT AS user_id, ({try_cast_int("f[2]")})::BIGINT AS movie_id,
       {try_cast_int("regexp_replace(f[3], '[.]0+$', '')")} AS rating,
       CASE WHEN length(f[4]) <= 10 THEN make_timestamp(f[4]::BIGINT * 1000000) END AS rated_at,
       reason AS rejected_as
FROM readings
WHERE (len(f) = 3 OR len(f) = 4 AND regexp_full_match(f[4], '[0-9]+'))
  AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"""

DELIVERY_VALIDATION_RESULTS = f"""
WITH {PARSED_LINES}
SELECT {to_utc("received_at")}::DATE AS day, count(*) AS lines,
       count(*) FILTER (reason = 'missing_field') AS missing_field,
       count(*) FILTER (reason = 'bad_id') AS bad_id,
       count(*) FILTER (reason = 'bad_rating') AS bad_rating,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
       count(reason) = 0 AS accepted
FROM checked_lines GROUP BY day"""

EXTENDED_LOG = f"""
WITH {PARSED_LINES}
SELECT user_id, movie_id, rating,
       {to_utc("rated_at")} AS rated_at, {to_utc("received_at")} AS received_at
FROM rating_events
UNION ALL
SELECT user_id, movie_id, rating, rated_at, received_at FROM valid_lines"""

VALID_EVENTS = f"WITH {PARSED_LINES} SELECT * FROM valid_lines"
