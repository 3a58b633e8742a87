import random

import numpy as np
import pytest

from reelrank.llm.quality_rules import LabelModel, Rule, judge_by_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    random_low_quality_text,
    make_mixed_corpus,
    random_prose,
)


def test_base_metrics_match_brute_force(spark):
    docs = make_mixed_corpus()
    metric_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    actual = collect_by_doc_id(
        judge_by_rules(make_docs_df(spark, docs)),
        *metric_columns,
        "base_failed",
        "kept",
    )
    assert actual.keys() == docs.keys()
    for doc_id, (*metrics, base_failed, is_kept) in actual.items():
        assert tuple(metrics) == brute_force.compute_base_metrics(docs[doc_id])
        assert base_failed == (metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0])
        assert not (base_failed and is_kept)


def test_label_model_recovers_rule_accuracies_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1), p=[0.3, 0.7])
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit([Rule(name, "", "") for name in "abcde"], patterns, counts)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.classes[0] == pytest.approx(0.3, abs=0.02)


def test_rejects_low_quality_text_but_tolerates_single_negative_vote(spark):
    rng = random.Random(4)
    docs = {
        n: random_prose(rng, 6) if n < 300 else random_low_quality_text(rng)
        for n in range(360)
    }
    docs[0] = docs[0].upper()
    actual = collect_by_doc_id(
        judge_by_rules(make_docs_df(spark, docs)), "kept", "votes"
    )
    assert {doc_id for doc_id, (is_kept, _) in actual.items() if is_kept} == set(
        range(300)
    )
    assert actual[0][1].count(-1) == 1


def test_keeps_all_clean_documents_that_pass_base_rules(spark):
    rng = random.Random(6)
    result_df = judge_by_rules(
        make_docs_df(spark, {n: random_prose(rng, 1 + n % 8) for n in range(3_000)})
    )
    assert result_df.filter("NOT kept AND NOT base_failed").isEmpty()
