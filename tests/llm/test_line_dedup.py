import random

import pytest

from reelrank.llm.line_dedup import drop_repeated_lines, candidate_duplicate_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    make_mixed_corpus,
    random_prose,
)


@pytest.mark.parametrize("filter_bytes", [1 << 20, 16])
def test_line_dedup_matches_brute_force_regardless_of_filter_saturation(
    spark, tight_limits, filter_bytes
):
    docs = make_mixed_corpus()
    deduped_df = drop_repeated_lines(
        make_docs_df(spark, docs), filter_bytes=filter_bytes
    )
    expected = {}
    for doc_id, retained_lines in brute_force.deduplicate_lines(docs).items():
        n_lines = (docs[doc_id] or "").count("\n") + 1
        expected[doc_id] = (
            docs[doc_id] and "\n".join(retained_lines),
            n_lines,
            n_lines - len(retained_lines),
        )
    assert collect_by_doc_id(deduped_df, "text", "n_lines", "n_dropped") == expected


def test_preserves_short_lines_and_duplicates_within_first_document(spark):
    docs = {
        5: "Cookie notice\ncookie notice\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ",
        8: "ÉÉÉÉÉÉÉÉÉ\néééééééééé\n COOKIE NOTICE\r",
        9: "cookie notice",
    }
    assert collect_by_doc_id(
        drop_repeated_lines(make_docs_df(spark, docs)), "text"
    ) == {
        5: docs[5],
        8: "ÉÉÉÉÉÉÉÉÉ\néééééééééé",
        9: "",
    }


def test_duplicate_candidates_have_few_false_positives(spark):
    rng = random.Random(2)
    docs = {
        doc_id: f"{random_prose(rng, 20)}\nAll rights reserved" for doc_id in range(200)
    }
    keys = [
        row.key
        for row in candidate_duplicate_lines(
            make_docs_df(spark, docs), 10, 1 << 20
        ).collect()
    ]
    assert keys.count("all rights reserved") == 200
    assert len(keys) < 240
