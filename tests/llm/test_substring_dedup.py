import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import substring_dedup
from reelrank.llm.substring_dedup import Prefixes, remove_repeats
from reelrank.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    make_mixed_corpus,
    random_word,
)


@pytest.mark.parametrize(
    "min_words, block_bytes", [(13, 8 << 20), (13, 4_000), (3, 20_000)]
)
def test_substring_dedup_matches_brute_force(spark, min_words, block_bytes):
    docs = make_mixed_corpus()
    actual = collect_by_doc_id(
        remove_repeats(make_docs_df(spark, docs), min_words, block_bytes),
        "text",
        "n_removed",
    )
    expected = brute_force.deduplicate_passages(docs, min_words)
    assert {
        doc_id: brute_force.split(text) for doc_id, (text, _) in actual.items()
    } == expected
    for doc_id, (_, n_removed) in actual.items():
        assert n_removed == len(brute_force.split(docs[doc_id])) - len(expected[doc_id])


def test_removes_maximal_repeats_based_on_original_text(spark):
    docs = {1: "a b c d a b c", 2: "x\ta b  c d y z\n", 3: "d y z A B C", 4: None}
    assert collect_by_doc_id(
        remove_repeats(make_docs_df(spark, docs), min_words=3), "text", "removed"
    ) == {
        1: ("a b c d a b c", []),
        2: ("x\t y z\n", [(1, 5)]),
        3: (" A B C", [(0, 3)]),
        4: (None, []),
    }


@pytest.mark.parametrize("buckets", [1 << 19, 8])
def test_extends_skewed_prefix_until_groups_are_balanced(spark, monkeypatch, buckets):
    monkeypatch.setattr(substring_dedup, "MOST_BUCKETS", buckets)
    rng = random.Random(5)
    text = " ".join(f"of the {random_word(rng)}x" for _ in range(4_000))
    prefixes = Prefixes.count(make_docs_df(spark, {1: text}), depth=13, groups=20)
    words = Words(pa.array([text]))
    group_sizes = np.bincount(prefixes.groups_of(words, words.windows(13)[0]))
    assert group_sizes.max() < 2 * group_sizes.mean()
