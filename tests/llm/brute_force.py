"""Pure-Python reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from itertools import combinations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER if lower else {})
    )


def windows(items: list, ngram_size: int) -> list[tuple]:
    return [
        tuple(items[start : start + ngram_size])
        for start in range(len(items) - ngram_size + 1)
    ]


def tokenize_benchmark_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def compute_overlap(
    text: str | None,
    benchmark_items: list,
    get_ngram_size=lambda word_count: min(word_count, 10),
) -> tuple:
    """Return a text's word count, its uncontaminated words and the matching benchmark item ids."""
    words = tokenize_benchmark_text(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        if item_words := tokenize_benchmark_text(item_text):
            ngram_size = get_ngram_size(len(item_words))
            item_ngrams = set(windows(item_words, ngram_size))
            for start, ngram in enumerate(windows(words, ngram_size)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
    clean_words = [
        word for position, word in enumerate(words) if position not in matched_positions
    ]
    return len(words), clean_words, sorted(map(str, matched_ids - {None}))


def deduplicate_passages(docs: dict, ngram_size: int = 13) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(docs):
        words = split(docs[doc_id])
        ngrams = windows(words, ngram_size)
        duplicate_positions = {
            p
            for s, ngram in enumerate(ngrams)
            if ngram in seen
            for p in range(s, s + ngram_size)
        }
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated


def deduplicate_lines(docs: dict) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(docs):
        lines = (docs[doc_id] or "").split("\n")
        keys = [line.strip(" \t\n\v\f\r").translate(LOWER) for line in lines]
        deduplicated[doc_id] = [
            line for line, key in zip(lines, keys) if key not in seen
        ]
        seen.update(key for key in keys if len(key) >= 10)
    return deduplicated


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    counts = Counter(ngrams := windows(words, 8))
    repeated_positions = {
        p
        for s, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for p in range(s, s + 8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_components(
    docs: dict, shingle_size: int = 5, min_jaccard_percent: int = 75
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the smallest id in its connected component."""
    shingles = {}
    for doc_id, text in docs.items():
        words = split(text, lower=True)
        shingles[doc_id] = (
            set(windows(words, min(shingle_size, len(words)))) if words else set()
        )
    components = {doc_id: {doc_id} for doc_id in docs}
    for a, b in combinations(docs, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= min_jaccard_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in docs}
