"""Small synthetic corpora and DataFrame helpers for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tu sa vor el qui dan".split()
SHORT_WORDS = "a an of to in is the".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "ONE",
    "Ünï ça 漢字 😀 no\u00a0break \x1c\x00 end\n",
    "x" * 70_000,
    "echo " * 3_000,
    "echo " * 40,
]


def random_word(rng: random.Random) -> str:
    if rng.random() < 0.35:
        return rng.choice(SHORT_WORDS)
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def words(rng: random.Random, count: int) -> str:
    return " ".join(random_word(rng) for _ in range(count))


def random_prose(rng: random.Random, num_lines: int = 4) -> str:
    def random_sentence() -> str:
        return f"{words(rng, rng.randint(5, 14)).capitalize()}."

    return "\n".join(
        " ".join(random_sentence() for _ in range(rng.randint(1, 4)))
        for _ in range(num_lines)
    )


def random_low_quality_text(rng: random.Random) -> str:
    """Generate prose with one of four randomly chosen quality defects."""
    tokens = random_prose(rng).split()
    return rng.choice(
        [
            " ".join(f"{token}{rng.choice('#$%&*') * 3}" for token in tokens),
            " ".join(f"{token.upper()}!!" for token in tokens[:12] * 4),
            " | ".join(token for token in tokens if len(token) > 4),
            " ".join(token for token in tokens[:3] for _ in range(30)),
        ]
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [random_word(rng)]
    return " ".join(tokens)


def make_mixed_corpus(seed: int = 1) -> dict[int, str | None]:
    """Build a corpus keyed by random document IDs.

    Includes exact and near duplicates, shared lines, low-quality text, a long document
    and edge cases.
    """
    rng = random.Random(seed)
    originals = [random_prose(rng) for _ in range(40)]
    boilerplate = [random_prose(rng, 1) for _ in range(4)]
    texts = [
        f"{text}\n{rng.choice(boilerplate)}" for text in originals[:20]
    ] + originals[20:]
    texts += [
        f"  {rng.choice(boilerplate).upper()}\t\r\n{random_prose(rng, 1)}\n" * 2
        for _ in range(5)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 6))
        for _ in range(60)
    ]
    texts += (
        [originals[0]] * 40
        + [random_low_quality_text(rng) for _ in range(12)]
        + EDGE_CASE_TEXTS
    )
    texts.append(f"{random_prose(rng, 1_000)}\n{originals[1]}")
    return dict(zip((rng.randrange(-(1 << 62), 1 << 62) for _ in texts), texts))


def make_docs_df(
    spark: SparkSession, rows: dict | list, num_partitions: int = 3
) -> DataFrame:
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    columns = {
        "doc_id": [doc_id for doc_id, _ in rows],
        "text": [text for _, text in rows],
    }
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    return spark.createDataFrame(table).coalesce(num_partitions)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
