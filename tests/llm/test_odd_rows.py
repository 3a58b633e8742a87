"""Test each operator on empty input, null and duplicate IDs, and column name collisions."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelrank.llm.decontamination import decontaminate
from reelrank.llm.jaccard_join import drop_near_duplicates, similarity_components
from reelrank.llm.language_model import score_texts
from reelrank.llm.line_dedup import drop_repeated_lines
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality_classifier import NUM_LINE_FEATURES, LineModel, score_quality
from reelrank.llm.quality_rules import judge_by_rules
from reelrank.llm.queries import word_tokenizer
from reelrank.llm.secret_scan import find_secrets
from reelrank.llm.substring_dedup import remove_repeats
from tests.llm.corpora import make_docs_df

TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen"
ROWS = [
    (None, TEXT),
    (None, None),
    (1, TEXT),
    (1, TEXT),
    (1, "lesser"),
    (2, TEXT),
    (3, None),
]

EVERY_ROW = [None, None, 1, 1, 1, 2, 3]
EVERY_ID = [None, None, 1, 2, 3]

# Intermediate column names used by the operators, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "key spans shard size class node count word lines place a.b".split()
)
OUTPUT_COLUMN_NAMES = (
    "n_words n_lines score votes secrets kept start component_id".split()
)


def _decontaminate(docs):
    return decontaminate(
        docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'two three' AS text")
    )


def _score_quality(docs):
    return score_quality(docs, LineModel(np.zeros(4 + 3 * NUM_LINE_FEATURES)))


def _score_texts(docs):
    return score_texts(docs, iterations=1)


def _pack_documents(docs):
    return pack_documents(docs, word_tokenizer())


# Maps each operator to (expected output IDs, whether extra input columns are preserved).
EXPECTED = {
    _decontaminate: (EVERY_ROW, True),
    remove_repeats: (EVERY_ID, True),
    judge_by_rules: (EVERY_ROW, True),
    drop_repeated_lines: (EVERY_ID, True),
    find_secrets: (EVERY_ROW, True),
    _pack_documents: (EVERY_ID, False),
    _score_texts: (EVERY_ROW, False),
    similarity_components: ([1, 2, 3], False),
    drop_near_duplicates: ([None, None, 1, 3], True),
    _score_quality: (EVERY_ROW, True),
}


@pytest.mark.parametrize("operator", EXPECTED)
def test_handles_nulls_duplicate_ids_and_column_collisions(spark, operator):
    expected_ids, preserves_columns = EXPECTED[operator]
    colliding_columns = dict.fromkeys(
        INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, lit("own")
    )
    docs = make_docs_df(spark, ROWS, 2).withColumns(colliding_columns)
    result_df = operator(docs)
    rows = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == expected_ids
    assert len(set(result_df.columns)) == len(result_df.columns)
    if preserves_columns:
        assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"own"}
    if operator in (remove_repeats, drop_repeated_lines):
        expected = {(None, TEXT), (None, None), (1, TEXT), (2, ""), (3, None)}
        assert {(row.doc_id, row.text) for row in rows} == expected


@pytest.mark.parametrize("operator", EXPECTED)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_docs_df(spark, [])).collect() == []
