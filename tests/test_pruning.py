"""Pruning predicates match every value in a batch and few values outside it."""

import pytest

from reelrank.functions.pruning import (
    MOST_SPANS,
    MOST_VALUES,
    user_pruning_predicate,
    covering_spans,
)


@pytest.mark.parametrize("count", [5, 3 * MOST_VALUES])
def test_outliers_get_separate_spans_for_any_batch_size(spark, count):
    min_long, max_long = -(1 << 63), (1 << 63) - 1
    df = spark.range(count).union(spark.sql(f"VALUES {min_long}L, {max_long}L, NULL"))
    assert covering_spans(df, "id") == [
        (min_long, min_long),
        (0, count - 1),
        (max_long, max_long),
    ]


@pytest.mark.parametrize("count", [0, 100, 3 * MOST_VALUES])
def test_predicate_matches_all_sparse_user_ids_within_span_limit(spark, count):
    users = spark.range(count).selectExpr("xxhash64(id) AS user_id")
    assert len(covering_spans(users, "user_id")) <= MOST_SPANS
    assert users.filter(user_pruning_predicate(users)).count() == count
