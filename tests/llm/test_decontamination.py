import random
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.decontamination import decontaminate
from reelrank.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    random_prose,
    words,
)

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=14)
ITEMS_SCHEMA = "item_id LONG, text STRING"


@given(st.lists(SYMBOL_LISTS, max_size=4), SYMBOL_LISTS)
def test_suffix_automaton_tracks_longest_match(sequences, stream):
    substrings = {
        w for s in sequences for n in range(15) for w in brute_force.windows(s, n)
    } | {()}
    ends = range(1, len(stream) + 1)
    expected = [
        max(n for n in range(e + 1) if tuple(stream[e - n : e]) in substrings)
        for e in ends
    ]
    automaton = SuffixAutomaton(sequences)
    assert [match_length for _, match_length in automaton.walk(stream)] == expected
    assert len(automaton.lengths) <= 2 * sum(map(len, sequences)) + 1


def test_removes_passages_ignoring_case_and_punctuation(spark):
    items_df = spark.createDataFrame(
        [(7, "a b c d e f g h i j k l"), (10, "Short one")], ITEMS_SCHEMA
    )
    docs = {
        1: "Keep: A, b-C d e f g h i\nj k! Keep. short ONE",
        2: "a b c d e f g h i",
        3: None,
    }
    cleaned_df = decontaminate(make_docs_df(spark, docs), items_df)
    actual = collect_by_doc_id(cleaned_df, "text", "n_hit", "item_ids", "longest_match")
    assert actual == {
        1: ("Keep: ! Keep. ", 13, ["10", "7"], 11),
        2: ("a b c d e f g h i", 0, [], 0),
        3: (None, 0, [], 0),
    }


@pytest.mark.parametrize(
    "coverage, automaton_bytes", [(1.0, 1 << 20), (0.5, 1 << 20), (1.0, 1500)]
)
def test_decontamination_matches_brute_force(spark, coverage, automaton_bytes):
    rng = random.Random(3)
    passages = [words(rng, rng.randint(2, 30)) for _ in range(20)]
    edge_cases = [
        (20, None),
        (21, "?!"),
        (None, "漢字"),
        (3, "echo"),
        (22, passages[0]),
        (22, passages[0]),
    ]
    items = [*enumerate(passages), *edge_cases, (23, f"{passages[1]} {passages[2]}")]
    suffixes = [passage.split()[rng.randint(0, 4) :] for passage in passages * 2]
    texts = [
        f"{random_prose(rng, 1)} {', '.join(suffix).upper()} {random_prose(rng, 1)}"
        for suffix in suffixes
    ]
    docs = dict(enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(passages)]))
    cleaned_df = decontaminate(
        make_docs_df(spark, docs),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        10,
        coverage,
        automaton_bytes,
    )
    actual = collect_by_doc_id(cleaned_df, "n_words", "n_hit", "text", "item_ids")
    assert actual.keys() == docs.keys()
    for doc_id, (n_words, n_hit, text, item_ids) in actual.items():
        expected = brute_force.compute_overlap(
            docs[doc_id], items, lambda n: min(ceil(n * coverage), 10)
        )
        assert (
            n_words,
            brute_force.tokenize_benchmark_text(text),
            item_ids,
        ) == expected
        assert n_hit == n_words - len(expected[1])


def test_empty_benchmark_leaves_text_unchanged(spark):
    cleaned_df = decontaminate(
        make_docs_df(spark, {1: "some text"}), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert collect_by_doc_id(cleaned_df, "text", "n_hit") == {1: ("some text", 0)}
