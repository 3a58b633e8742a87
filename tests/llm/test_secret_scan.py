import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from reelrank.llm.queries import secret_findings
from reelrank.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from reelrank.llm.secret_scan import find_secrets, fit_thresholds
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    random_prose,
    random_word,
)

# All credentials in this file are synthetic test data.


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_pattern_spans_use_code_point_offsets(spark):
    docs = {
        1: f"😀 API_KEY' := x Token = \"{'0f' * 12}\" AKIA{'A' * 16}",
        2: f"secret: short passwd=token=abcdef AKIA{'A' * 15} {'a' * 23} ſecret=abcdefgh",
    } | dict(enumerate(EDGE_CASE_TEXTS, 3))
    actual = collect_by_doc_id(
        find_secrets(make_docs_df(spark, docs)), "secrets", "redacted"
    )
    assert actual.pop(1) == (
        [("assign", 16, 49), ("hex", 25, 49), ("access", 51, 71)],
        '😀 API_KEY\' := x Token = "[SECRET]" [SECRET]',
    )
    assert actual.pop(2)[0] == [("assign", 14, 33)]
    assert actual == {doc_id: ([], docs[doc_id]) for doc_id in range(3, len(docs) + 1)}


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    docs = {1: f"é my_token: '{'0f' * 12}' passwd=AKIA{'A' * 16}", 2: None}
    make_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:5:37,hex:13:37,assign:39:66,access:46:66"
    assert sorted(map(tuple, secret_findings(spark, str(tmp_path)).collect())) == [
        (1, 2, 1, 1, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_tokens_have_approximately_uniform_p_values(encoding):
    rng = random.Random(1)
    p_values = np.array(
        [
            randomness_p_value(random_token(rng, encoding, 40), encoding)
            for _ in range(1_000)
        ]
    )
    assert (p_values < 0.001).mean() < 0.015
    assert np.median(p_values) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(
    "orderly", ["0123456789abcdef" * 2, "a1" * 16, "AbstractSingletonProxyFactoryBean2"]
)
def test_structured_tokens_fail_randomness_tests(orderly):
    assert randomness_p_value(orderly, infer_encoding(orderly)) < 0.001


def test_detects_keys_among_identifiers_with_low_false_discovery_rate(spark):
    rng = random.Random(2)

    def random_identifier() -> str:
        return (
            "".join(random_word(rng).title() for _ in range(20))[: rng.choice([19, 39])]
            + "2"
        )

    keys = [
        random_token(rng, rng.choice([*ENCODINGS][1:]), rng.choice([20, 40]))
        for _ in range(400)
    ]
    tokens = keys + [random_identifier() for _ in range(800)]
    docs_df = make_docs_df(
        spark,
        {
            n: f"{random_prose(rng, 1)} {t} {random_prose(rng, 1)}"
            for n, t in enumerate(tokens)
        },
    )
    thresholds = fit_thresholds(docs_df)
    flagged_ids = [
        n
        for n, secrets in collect_by_doc_id(
            find_secrets(docs_df, thresholds), "secrets"
        ).items()
        if secrets
    ]
    assert sum(n >= len(keys) for n in flagged_ids) <= 0.08 * len(flagged_ids)
    assert sum(n < len(keys) for n in flagged_ids) >= 0.85 * len(keys)
    assert thresholds[20 // 8] < thresholds[40 // 8]


@pytest.mark.parametrize("encoding", ["base62", "base64", "base64url"])
def test_detects_keys_in_strings_with_mixed_separators(spark, encoding):
    rng = random.Random(3)
    keys = [random_token(rng, encoding, 40) for _ in range(200)]
    docs = {
        n: f"example.com/my-hook/{key} {random_prose(rng, 2)}"
        for n, key in enumerate(keys)
    }
    findings = collect_by_doc_id(
        find_secrets(make_docs_df(spark, docs)), "secrets"
    ).values()
    full_matches = [
        s for secrets in findings for s in secrets if s.start <= 20 and s.end == 60
    ]
    assert len(full_matches) >= 0.85 * len(keys)
    assert all(a.end <= b.start for secrets in findings for a, b in pairwise(secrets))
    assert encoding != "base62" or set(full_matches) == {("random", 20, 60)}


def test_short_base32_seeds_use_separate_threshold(spark):
    rng = random.Random(4)
    seeds = [random_token(rng, "base32", 16) for _ in range(200)]
    identifiers = [
        "".join(random_word(rng).title() for _ in range(20))[:15] + "2"
        for _ in range(200)
    ]
    keys = [random_token(rng, "base62", 20) for _ in range(200)]
    texts = [
        f"{random_prose(rng, 1)} {t} {random_prose(rng, 1)}"
        for t in seeds + identifiers + keys
    ]
    docs_df = make_docs_df(spark, dict(enumerate(texts)))
    thresholds = fit_thresholds(docs_df)
    findings = collect_by_doc_id(
        find_secrets(docs_df.filter("doc_id < 400"), thresholds), "secrets"
    )
    flagged_ids = [n for n, secrets in findings.items() if secrets]
    assert sum(n < len(seeds) for n in flagged_ids) >= 0.5 * len(seeds)
    assert sum(n >= len(seeds) for n in flagged_ids) <= 0.08 * len(flagged_ids)
    assert (
        thresholds[20 // 8] == fit_thresholds(docs_df.filter("doc_id >= 400"))[20 // 8]
    )
