import random

import pytest

from reelrank.llm.quality_classifier import fit_line_model, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    random_low_quality_text,
    random_prose,
)

LABELS_SCHEMA = "doc_id LONG, quality INT"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    docs = {
        n: (
            random_prose(rng)
            if n % 3
            else f"{random_prose(rng, 1)[:30]}.\n{random_low_quality_text(rng)}"
        )
        for n in range(400)
    }
    edge_cases = [(None, 1), (1, None), (2, 1), (4, 7), (999, 0)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in docs] + edge_cases, LABELS_SCHEMA
    )
    return fit_line_model(
        make_docs_df(spark, docs), labels_df, most_documents=350, most_lines=1_000
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(9)
    docs = {
        n: random_prose(rng) if n % 2 else random_low_quality_text(rng)
        for n in range(200)
    }
    assert collect_by_doc_id(
        score_quality(make_docs_df(spark, docs), model), "predicted"
    ) == {n: n % 2 for n in docs}


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(10)
    lines = [
        *random_prose(rng, 5).split("\n"),
        random_low_quality_text(rng),
        *random_prose(rng, 5).split("\n"),
    ]
    row = score_quality(make_docs_df(spark, {1: "\n\n".join(lines)}), model).first()
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert row.line_scores[5] < 0.5 < min(row.line_scores[:3] + row.line_scores[-3:])
    weighted_sum = sum(
        length * score for length, score in zip(lengths, row.line_scores, strict=True)
    )
    assert row.score == pytest.approx(weighted_sum / sum(lengths))


def test_edge_case_texts_have_valid_scores(spark, model):
    scores = collect_by_doc_id(
        score_quality(make_docs_df(spark, dict(enumerate(EDGE_CASE_TEXTS))), model),
        "score",
    )
    assert [scores[n] for n in range(4)] == [0] * 4
    assert all(0 <= score <= 1 for score in scores.values())


def test_model_trained_without_labels_returns_neutral_score(spark):
    docs_df = make_docs_df(spark, {1: "some\ntext"})
    model = fit_line_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_by_doc_id(score_quality(docs_df, model), "score") == {1: 0.5}
