"""Credential detection using three fixed regex patterns and a token randomness test.

A short token can look random by chance, so the detection threshold depends on token length.
Thresholds are calibrated on the corpus itself with the target-decoy method (Elias and Gygi, 2007).
Each candidate is paired with a decoy, an identifier of the same length built from the surrounding
words. The fraction of decoys that pass a threshold is used to estimate how many of the passing
candidates are false discoveries.
"""

import re
from collections.abc import Iterator, Mapping
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm import corpus
from reelrank.llm.randomness import infer_encoding, randomness_p_value

ASSIGNMENT = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Maps each kind to a regex that captures the secret and to the secret's minimum length.
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
RANDOM = "random"

# Length of the shortest common key format: 80 bits in base32.
MIN_TOKEN_LENGTH = 16

# CANDIDATE matches characters from any encoding; the others each match one of the three largest.
CANDIDATE, BASE62, BASE64, BASE64URL = (
    re.compile(f"([A-Za-z0-9{signs}]{{{MIN_TOKEN_LENGTH},}})={{0,2}}")
    for signs in ("+/_-", "", "+/", "_-")
)

# Plain words and numbers, including paths and hyphenated forms, are not treated as encoded data.
PLAIN = re.compile("(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?(?:[+/_-]|$))*+")

# A path segment that is unlikely to be the prefix or suffix of a key.
WORD = re.compile("[A-Za-z][a-z]{2,}")

# Matches every text that has a finding. Prefiltering in Arrow is much faster than a Python search.
PREFILTER_PATTERN = f"(?i:{ASSIGNMENT})|{CANDIDATE.pattern}"

# A token's grade is its quantised -log10(p-value): 0 if it looks fully random, plus
# GRADES_PER_DECADE per tenfold drop. Tokens at FAILING_GRADE (p <= 0.001) never count as random.
GRADES_PER_DECADE, FAILING_GRADE = 4, 12

# Tokens are bucketed into length bands for calibration; the last band has no upper bound.
BAND_CHARS, LAST_BAND = 8, 8

# Camel-case identifiers shorter than SHORT_CHARS often look random. Short tokens get separate bands
# so that these identifiers do not tighten the threshold for longer or single-case keys.
SHORT_CHARS = 20
SHORT_MIXED_BAND = 0
SHORT_ONE_CASE_BAND = 1


class Finding(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame, bars: Mapping[int, int] | None = None) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) structs and the ``redacted`` text.

    Offsets are in code points and the end is exclusive. Findings are sorted by start, then by kind
    in ``PATTERNS`` order. An assignment's span starts at its keyword, but only its value is
    redacted. ``bars`` maps length bands to grade thresholds and is fitted to ``docs`` by default.
    A token graded below its threshold is reported as ``random`` unless a pattern already covers
    it. Existing columns with these names are overwritten.

    Each row is scanned independently and in full; ids are ignored and duplicate rows are preserved.
    Null and empty texts have no secrets and are unchanged. Empty input returns an empty DataFrame.
    """
    bars = fit_thresholds(docs) if bars is None else bars

    def scan_batch(texts: pa.Array) -> corpus.Columns:
        secrets, redacted = [[]] * len(texts), []
        candidate_mask = _prefilter_mask(texts)
        for row_index, text in zip(
            np.flatnonzero(candidate_mask), _decode_texts(texts.filter(candidate_mask))
        ):
            secrets[row_index] = _find_secrets(text, bars)
            redacted.append(_redact(text, secrets[row_index]))
        redacted = pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted, texts.type)
        )
        return {"secrets": secrets, "redacted": redacted}

    schema = (
        "secrets ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>, redacted STRING"
    )
    return corpus.with_fields(docs, corpus.make_text_udf(scan_batch, schema)("text"))


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> dict[int, int]:
    """Fit a grade threshold per length band, below which tokens are classified as secrets.

    Uses the Benjamini-Hochberg procedure, with the decoys as the null distribution.
    """

    def grade_block(block: pa.Table) -> corpus.Columns:
        texts = block["text"].combine_chunks()
        records = []
        for text in _decode_texts(texts.filter(_prefilter_mask(texts))):
            for match in _find_candidates(text):
                for is_decoy, token in enumerate((match[1], _make_decoy(text, match))):
                    if token:
                        records.append((_length_band(token), is_decoy, _grade(token)))
        return dict(
            zip(
                ("band", "decoy", "grade"), np.array(records, np.int32).reshape(-1, 3).T
            )
        )

    grades_df = corpus.map_blocks(
        docs.select("text"), grade_block, "band INT, decoy INT, grade INT"
    )
    counts = np.zeros((LAST_BAND + 1, 2, FAILING_GRADE + 1))
    for *index, count in grades_df.groupBy("band", "decoy", "grade").count().collect():
        counts[*index] = count
    thresholds = {}
    for band, (targets, decoys) in enumerate(counts.cumsum(axis=2)):
        expected_false_positives = targets[-1] * decoys[:-1] / max(decoys[-1], 1)
        acceptable_grades = np.flatnonzero(
            expected_false_positives <= false_discovery_rate * targets[:-1]
        )
        thresholds[band] = int(acceptable_grades.max(initial=-1)) + 1
    return thresholds


def _prefilter_mask(texts: pa.Array) -> np.ndarray:
    return np.asarray(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _find_secrets(text: str, bars: Mapping[int, int]) -> list[Finding]:
    pattern_findings = [
        Finding(kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    is_covered = np.zeros(len(text), bool)
    for finding in pattern_findings:
        is_covered[finding.start : finding.end] = True
    random_findings = [
        Finding(RANDOM, *match.span())
        for match in _find_candidates(text)
        if not is_covered[slice(*match.span(1))].all()
        and _grade(match[1]) < bars[_length_band(match[1])]
    ]
    return sorted(
        pattern_findings + _merge_findings(random_findings),
        key=lambda finding: finding.start,
    )


def _merge_findings(findings: list[Finding]) -> list[Finding]:
    """Merge overlapping matches of the same key into a single finding."""
    merged = []
    for finding in sorted(findings):
        if merged and finding.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, finding.end))
        else:
            merged.append(finding)
    return merged


def _find_candidates(text: str) -> Iterator[re.Match]:
    for match in CANDIDATE.finditer(text):
        if not PLAIN.fullmatch(match[1]):
            yield from [match] if infer_encoding(match[1]) else _pieces(text, match)


def _pieces(text: str, candidate: re.Match) -> Iterator[re.Match]:
    """Yield tokens from a mixed-encoding match, where a symbol may be a delimiter or in a key."""
    yield from (
        match
        for match in BASE62.finditer(text, *candidate.span())
        if not PLAIN.fullmatch(match[1])
    )
    for pattern in (BASE64, BASE64URL):
        for submatch in pattern.finditer(text, *candidate.span()):
            non_words = [
                segment
                for segment in re.split("[+/_-]", submatch[1])
                if not WORD.fullmatch(segment)
            ]
            # A single long segment among plain words was already checked by the BASE62 pass.
            already_checked = (
                len(non_words) == 1 and len(non_words[0]) >= MIN_TOKEN_LENGTH
            )
            if not (already_checked or PLAIN.fullmatch(submatch[1])):
                yield submatch


def _make_decoy(text: str, match: re.Match) -> str | None:
    """Build a camel-case decoy from the words around a candidate, or return None if too few.

    The decoy gets a numeric suffix if the candidate contains digits. For a short single-case
    candidate, the decoy is converted to the same case.
    """
    length, (start, end) = len(match[1]), match.span()
    after = text[end : end + 4 * length]
    before = text[max(start - 4 * length, 0) : start]
    identifier = "".join(
        word.title() for word in re.findall(r"\b[A-Za-z]{1,15}\b", f"{after} {before}")
    )
    if _length_band(match[1]) == SHORT_ONE_CASE_BAND:
        identifier = identifier.upper() if match[1].isupper() else identifier.lower()
    suffix = "".join(re.findall("[0-9]+", match[1])[-1:])[-2:]
    return (
        identifier[: length - len(suffix)] + suffix
        if len(identifier) >= length
        else None
    )


def _length_band(token: str) -> int:
    if len(token) < SHORT_CHARS:
        return (
            SHORT_ONE_CASE_BAND
            if token.isupper() or token.islower()
            else SHORT_MIXED_BAND
        )
    return min(len(token) // BAND_CHARS, LAST_BAND)


def _grade(token: str) -> int:
    p_value = max(randomness_p_value(token, infer_encoding(token)), 1e-300)
    return min(int(-GRADES_PER_DECADE * log10(p_value)), FAILING_GRADE)


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(_secret_span(text, finding) for finding in findings):
        if start >= cursor:
            parts += [text[cursor:start], "[SECRET]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _secret_span(text: str, finding: Finding) -> tuple[int, int]:
    if finding.kind == RANDOM:
        return finding.start, finding.end
    pattern, _ = PATTERNS[finding.kind]
    return pattern.match(text, finding.start).span(1)
