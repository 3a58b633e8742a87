"""Small input tables for tests. All data is synthetic, including the malformed text."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank import limits
from reelrank.sources.schemas import INPUT_SCHEMAS, SAVED_MODEL_RANK

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}

# Limits so low that even the edge-case tables are too large for any broadcast or single task.
TIGHT_LIMITS = {
    limits.BROADCAST_VECTORS.setting: 12,
    limits.TILE_SIZE.setting: 25,
    limits.HOT_KEY_ROWS.setting: 8,
    limits.TASK_ROWS.setting: 20,
    limits.MAX_HISTORY_LENGTH.setting: 15,
    limits.SUM_BYTES.setting: 64,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

MIDNIGHT = datetime(2024, 4, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)

GUEST_USER_ID = 7
USERS = [*range(-2, 34), 2**40, -(2**63), 2**63 - 1]
MOVIES = [*range(-3, 42), 2**33, 2**63 - 1]

EDGE_CASE_LINES = [
    *(
        None,
        "",
        "::",
        "1::2",
        "1::2::",
        "::2::3",
        "user::movie::stars",
        "1,2,3",
        "1:::2::3",
    ),
    *(
        "1::2::3.5",
        "1::2:: 5",
        " 1::2::5",
        "1::2::5\n",
        "1::2::5\r",
        "\ufeff1::2::5",
        "1::٢::5",
    ),
    *(
        "2147483648::2::5",
        "1::2::2147483648",
        "-2147483648::2::-9",
        "+007::0003::+05::0000000001",
    ),
    *(
        "1::2::5::junk",
        "1::2::5::-1",
        "1::2::5::1700000000000",
        "1::2::5::9999999999::a::b",
    ),
    *(
        "1::2::5::17\n",
        "1::2::5 1::3::4",
        "1::2::5:::17",
        "0" * 3000 + "4::5::1",
        "x" * 5000,
    ),
    *(
        "1::2::4.00::17",
        "1::2::3,5",
        "1.000::2::3",
        "1\t2\t3\t17000000000",
        "1 ; 2 ; 3",
        "1,2;3",
    ),
]

EDGE_CASE_BODIES = [
    *(None, "", " \t\r\n", "7", "7::", "7::::B", "7 ::A", "::A", "\ufeff8::Marked"),
    "1::First\n1::Second\r\n\r\n2:::Colon::Drama\r900::New::x::y",
    "\n\x00 3::Padded \t\n   \n4::After the blank",
    "5::Before\nx::Bad\n6::After\n2147483648::Too big",
    "+0009:: Spaced ::Drama\n-3::Négatif (2001)\xa0",
    "900::Newer\n10::Title 10",
]

GENRES = [
    None,
    "",
    "|",
    "Drama",
    " drama |DRAMA",
    "Drama|Comedy",
    "Émigré|Heist|\tTab",
    "comedy",
]
TITLES = [
    "Same",
    "Same",
    " Same",
    'Say "hi" \\ bye',
    "Tab\there",
    "Line\nbreak",
    "Тень 影 🎬",
    "",
]


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        add_input_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def add_input_file(folder: Path, table_name: str, rows: list[tuple]) -> Path:
    """Atomically add a Parquet file to an input table and return the file's path."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table_name, rows), table_dir / "_incoming")
    return (table_dir / "_incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    )
    return list(zip(*table.to_pydict().values()))


def make_events(*ratings: tuple[int, int, int]) -> list[tuple]:
    """Build rating events from (user, movie, rating) triples, received one minute apart."""
    return [
        (*row, None, MIDNIGHT + timedelta(minutes=n)) for n, row in enumerate(ratings)
    ]


def make_lines(*lines: str | None) -> list[tuple]:
    return [(n, MIDNIGHT + timedelta(minutes=n), line) for n, line in enumerate(lines)]


def uploads(*bodies: str | None) -> list[tuple]:
    return [(n, MIDNIGHT, body) for n, body in enumerate(bodies, 1)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with a hot user key, duplicates, ties, extreme ids and boundary timestamps."""
    rng = random.Random(1)
    events = _make_edge_case_events(rng)
    event_lines = [
        f"{user}::{movie}::{rating}::{n}"
        for n, (user, movie, rating, *_) in enumerate(events)
    ]
    lines = EDGE_CASE_LINES + event_lines[:250] + event_lines[:5]
    stored_ratings = {
        (user, movie): rng.choice([rating, rating, 2])
        for user, movie, rating, *_ in events
    }
    recommended_pairs = {
        (rng.choice(USERS[3:]), rng.choice(MOVIES)) for _ in range(300)
    }
    recommended_pairs |= {(GUEST_USER_ID, movie) for movie in MOVIES} | {
        (800, 1),
        (801, 1),
        (801, 2),
    }
    lookup_user_ids = (
        [GUEST_USER_ID] * 60 + [None, 800, 801, 999] + rng.choices(USERS, k=60)
    )
    lookups = [
        (n, user, _random_boundary_timestamp(rng))
        for n, user in enumerate(lookup_user_ids, -5)
    ]
    return {
        "rating_events": events,
        "rating_lines": [
            (
                n * 3 - 9,
                MIDNIGHT + timedelta(hours=3 * n) - n % 2 * ONE_MICROSECOND,
                line,
            )
            for n, line in enumerate(lines)
        ],
        "catalog_uploads": uploads(*EDGE_CASE_BODIES),
        "movies": [
            (
                movie,
                TITLES[n] if n < len(TITLES) else f"Title {movie}",
                rng.choice(GENRES),
            )
            for n, movie in enumerate(MOVIES[:38] + MOVIES[41:] + [500, 501])
        ],
        "stored_ratings": [
            (*pair, rating) for pair, rating in list(stored_ratings.items())[30:]
        ]
        + [(801, 1, 5), (802, 600, 3)],
        "stored_recommendations": [
            (
                *pair,
                rng.randint(-1, 6),
                rng.randint(1, 3),
                _random_boundary_timestamp(rng),
            )
            for pair in sorted(recommended_pairs)
        ],
        "user_factors": _make_edge_case_factors(rng, USERS[4:] + [700, 701]),
        "movie_factors": _make_edge_case_factors(
            rng, MOVIES[:20] + MOVIES[26:] + [500, 600]
        ),
        "lookup_requests": lookups + lookups[::7],
        "score_requests": [(GUEST_USER_ID, movie) for movie in MOVIES * 2]
        + [
            (rng.choice([None, *USERS]), rng.choice([None, *MOVIES]))
            for _ in range(200)
        ],
    }


def _random_boundary_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp within a microsecond of a half-hour boundary near the holdout cutoff."""
    day_offset = timedelta(days=rng.choice([-8, -7, -1, -1, 0, 0, 6]))
    time_offset = timedelta(minutes=30 * rng.randint(-3, 4))
    return MIDNIGHT + day_offset + time_offset + rng.randint(-1, 1) * ONE_MICROSECOND


def _make_edge_case_events(rng: random.Random) -> list[tuple]:
    def make_event(user: int, movie: int) -> tuple:
        rating = rng.choice([-1, 0, 1, 2, 2, 3, 3, 4, 4, 5, 5, 10])
        event_times = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
            *[_random_boundary_timestamp(rng)] * 8,
        ]
        return (
            user,
            movie,
            rating,
            rng.choice(event_times),
            _random_boundary_timestamp(rng),
        )

    events = [make_event(GUEST_USER_ID, movie) for movie in MOVIES[2:] * 2] + [
        make_event(GUEST_USER_ID, 5) for _ in range(90)
    ]
    events += [make_event(rng.choice(USERS), rng.choice(MOVIES)) for _ in range(330)]
    events += [make_event(900, 950), make_event(901, 950), make_event(950, 900)]
    events += events[::11]
    rng.shuffle(events)
    return events


def _make_edge_case_factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Build random factors, including a zero, a duplicate, a parallel and a large-norm vector."""
    vectors = [[rng.gauss(0.3, 0.6) for _ in range(SAVED_MODEL_RANK)] for _ in ids]
    vectors[3] = [0.0] * SAVED_MODEL_RANK
    vectors[9] = vectors[6]
    vectors[12] = [2 * value for value in vectors[6]]
    vectors[14] = [64 * value for value in vectors[14]]
    return list(zip(ids, vectors))
