"""Parse raw rating lines of the form ``user::movie::rating[::epoch seconds]``."""

from pyspark.sql import DataFrame

from reelrank.functions.expressions import (
    FIELD_SEPARATOR,
    pushdown_barrier,
    strict_int,
    utc_day,
)
from reelrank.functions.frames import aggregate

REJECTION_REASONS = ("missing_field", "bad_id", "bad_rating")

# Nearly all lines start with three short unsigned integers, and such lines are always valid.
FAST_PATH_CONDITION = r"line RLIKE r'\A[0-9]{1,9}::[0-9]{1,9}::[0-9]{1,9}(::|\z)'"

# Matches records that only have formatting errors: whitespace padding, a leading byte order mark,
# a different but consistent delimiter, or an integer rating written with a decimal point.
LENIENT_RECORD_PATTERN = (
    r"\A[\s\x{FEFF}]*([+-]?[0-9]+) *(::|[,;\t]) *([+-]?[0-9]+)"
    r" *\2 *([+-]?[0-9]+)(?:\.0+)?(?: *\2 *([0-9]+))?\s*\z"
)
CANONICAL_RECORD_REPLACEMENT = "$1::$3::$4::$5"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``movie_id``, ``rating`` and ``rated_at``, or a rejection ``reason``.

    Fields are not trimmed and the rating range is not validated. A timestamp that is not one to
    ten digits becomes null, and any fields after it are ignored.
    """
    input_columns = lines.columns
    fields = lines.selectExpr("*", f"split(line, '{FIELD_SEPARATOR}', 5) AS fields")
    typed = fields.selectExpr(
        *input_columns,
        "get(fields, 2) IS NULL AS is_short",
        f"{strict_int('get(fields, 0)')} AS user_id",
        f"{strict_int('get(fields, 1)')} AS movie_id",
        f"{strict_int('get(fields, 2)')} AS rating",
        r"IF(get(fields, 3) RLIKE r'\A[0-9]{1,10}\z', get(fields, 3), NULL) AS seconds",
    )
    validated = typed.selectExpr(
        "*",
        """CASE WHEN is_short THEN 'missing_field'
                WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                WHEN rating IS NULL THEN 'bad_rating' END AS reason""",
    )
    parsed_expr = pushdown_barrier(
        user_id="IF(reason IS NULL, CAST(user_id AS BIGINT), NULL)",
        movie_id="IF(reason IS NULL, CAST(movie_id AS BIGINT), NULL)",
        rating="IF(reason IS NULL, rating, NULL)",
        rated_at="IF(reason IS NULL, timestamp_seconds(CAST(seconds AS BIGINT)), NULL)",
        reason="reason",
    )
    return validated.selectExpr(*input_columns, parsed_expr)


def get_valid_events(lines: DataFrame) -> DataFrame:
    """Return one event per valid line, preserving the other input columns."""
    return parse_lines(lines).filter("reason IS NULL").drop("line", "reason")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail to parse, each with its rejection ``reason``."""
    slow_path_lines = lines.filter(f"({FAST_PATH_CONDITION}) IS NOT TRUE")
    return (
        parse_lines(slow_path_lines)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )


def recover_events(rejected: DataFrame) -> DataFrame:
    """Recover events from unambiguous rejected lines, keeping the original rejection reason.

    Values are never inferred: lines with a half-star rating or a missing field stay rejected.
    """
    repaired = rejected.selectExpr(
        "* EXCEPT (line, reason)",
        "reason AS rejected_as",
        f"regexp_replace(line, r'{LENIENT_RECORD_PATTERN}', '{CANONICAL_RECORD_REPLACEMENT}') AS line",
    )
    return get_valid_events(repaired)


def with_delivery_day(df: DataFrame) -> DataFrame:
    """Add the UTC ``day`` of ``received_at``. All rows received on one day form a delivery."""
    return df.selectExpr("*", f"{utc_day('received_at')} AS day")


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Count each delivery's rejected lines by reason and mark it ``accepted`` if it has none."""
    return aggregate(
        parse_lines(with_delivery_day(lines)),
        ["day"],
        lines="count(*)",
        **{reason: f"count_if(reason = '{reason}')" for reason in REJECTION_REASONS},
        first_bad_line_id="min(IF(reason IS NULL, NULL, line_id))",
        accepted="count(reason) = 0",
    )
