"""Spark SQL expressions shared across the library.

They are plain strings, so they compose with f-strings and work in ``selectExpr``, ``where`` and
``spark.sql``. None of them depends on the session's time zone or ANSI mode.
"""

from string import ascii_lowercase, ascii_uppercase

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Ratings above this value are likes, those below it dislikes.
NEUTRAL_RATING = 2.5
LIKED = f"rating > {NEUTRAL_RATING}D"
IMPLICIT_VALUE = f"(rating - {NEUTRAL_RATING}D)"

# Event time of a rating: the producer's timestamp, falling back to the arrival time.
EVENT_TIME = "coalesce(rated_at, received_at)"

FIELD_SEPARATOR = "::"

# An unrolled dot product benefits from codegen, but the JVM does not compile very long ones.
MAX_UNROLLED_RANK = 16


def floor_div(value: str, divisor: int) -> str:
    """Return the integer quotient, rounded toward negative infinity."""
    return f"((({value}) - pmod({value}, {divisor}L)) DIV {divisor}L)"


def time_bucket(timestamp: str, interval_micros: int) -> str:
    """Return the index of the epoch-aligned interval that contains the timestamp."""
    return floor_div(f"unix_micros({timestamp})", interval_micros)


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(CAST({time_bucket(timestamp, MICROS_PER_DAY)} AS INT))"


def strict_int(text: str) -> str:
    """Parse a signed 32-bit int or return null. Unlike a cast, reject whitespace and fractions."""
    return rf"IF({text} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text} AS INT), NULL)"


def trim_controls(text: str) -> str:
    """Trim leading and trailing spaces and control characters (up to U+0020)."""
    trimmed = f"btrim({text}, CAST(X'{bytes(range(0x21)).hex()}' AS STRING))"
    # Trimming a set of characters is slow, and most values do not need it.
    return f"IF(ascii({text}) > 32 AND ascii(right({text}, 1)) > 32, {text}, {trimmed})"


def genre_names(genres: str) -> str:
    """Parse a ``|``-delimited list into distinct, trimmed, ASCII-lowercased genres."""
    lowered = (
        f"translate(coalesce({genres}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    names = f"transform(split({lowered}, '[|]'), name -> trim(name))"
    return f"array_remove(array_distinct({names}), '')"


def pushdown_barrier(**columns: str) -> str:
    """Project columns through a generator to block predicate pushdown.

    Spark would otherwise inline their expressions and dependencies into every filter on them.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"inline(array(struct({fields})))"


def hash_bucket(num_buckets: int | str, *columns: str) -> str:
    """Hash the columns to a deterministic, uniformly distributed bucket in ``[0, num_buckets)``."""
    return f"CAST(pmod(xxhash64({', '.join(columns)}), {num_buckets}) AS INT)"


def dot(left: str, right: str, rank: int) -> str:
    """Return the double-precision dot product of two arrays of length ``rank``."""
    if rank > MAX_UNROLLED_RANK:
        products = f"zip_with({left}, {right}, (x, y) -> CAST(x AS DOUBLE) * y)"
        return f"aggregate({products}, 0D, (total, product) -> total + product)"
    products = (f"CAST({left}[{i}] AS DOUBLE) * {right}[{i}]" for i in range(rank))
    return f"({' + '.join(['0D', *products])})"


def predicted_rating(score: str) -> str:
    """Truncate a score toward zero to an integer rating, clamped to the 32-bit range."""
    return f"CAST(greatest(least({score}, 2147483647D), -2147483648D) AS INT)"
