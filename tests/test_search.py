import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.functions.arrays import normalize_rows
from reelrank.functions.search import Exclusions, ExactSearch, ShortlistSearch


def brute_force_top_k(queries, targets, is_excluded, k, decimals):
    matches = []
    for row, query in enumerate(queries):
        scores = sum(
            (value * column for value, column in zip(query, targets.T)), start=0.0
        )
        ranking_scores = scores if decimals is None else scores.round(decimals)
        candidates = [
            c
            for c in np.argsort(-ranking_scores, kind="stable")
            if not is_excluded[row, c]
        ]
        matches += [(row, column, scores[column]) for column in candidates[:k]]
    return matches


def make_edge_case_vectors(rng, count, kind):
    vectors = rng.normal(size=(count, 4))
    if kind == "ties":
        return vectors.round()
    if kind == "near ties":
        return 1 + vectors * 1e-9
    if kind == "magnitudes":
        return vectors * 10.0 ** rng.integers(-40, 38, size=(count, 1))
    return vectors


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    count=st.integers(1, 400),
    k=st.integers(1, 25),
    kind=st.sampled_from(["plain", "ties", "near ties", "magnitudes"]),
    barred_share=st.sampled_from([0, 0.3, 0.97, 1]),
    decimals=st.sampled_from([None, 1, 9]),
)
def test_exact_search_matches_brute_force(seed, count, k, kind, barred_share, decimals):
    rng = np.random.default_rng(seed)
    queries = make_edge_case_vectors(rng, 6, kind)
    targets = make_edge_case_vectors(rng, count, kind)
    queries[0] = 0
    is_excluded = rng.random((len(queries), count)) < barred_share

    matches = ExactSearch(targets, k, decimals)(
        queries, Exclusions(*is_excluded.nonzero())
    )

    assert list(zip(*matches)) == brute_force_top_k(
        queries, targets, is_excluded, k, decimals
    )


def test_exact_search_preserves_query_indices_across_chunks():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(70, 4))
    targets = rng.normal(size=(40_000, 4))
    is_excluded = rng.random((70, 40_000)) < 0.01

    matches = ExactSearch(targets, 3)(queries, Exclusions(*is_excluded.nonzero()))

    assert list(zip(*matches)) == brute_force_top_k(
        queries, targets, is_excluded, 3, None
    )


@pytest.mark.parametrize("best_barred", [0, 10, 11, 1995])
def test_shortlist_search_maintains_recall_when_top_targets_are_excluded(best_barred):
    rng = np.random.default_rng(0)
    queries = rng.normal(1, 0.5, size=(900, 10))
    targets = rng.normal(size=(2000, 10))
    search = ShortlistSearch(
        targets, 10, normalize_rows(queries[:32]), queries[32:400], recall=0.95
    )
    order = np.argsort(-queries @ targets.T, axis=1)
    exclusions = Exclusions(
        np.repeat(np.arange(900), best_barred), order[:, :best_barred].ravel()
    )

    approximate = search(queries, exclusions)
    exact = ExactSearch(targets, 10)(queries, exclusions)

    assert search.shortlists.shape[1] < len(targets) / 5
    assert approximate.rows.tolist() == exact.rows.tolist()
    assert not set(zip(approximate.rows, approximate.columns)) & set(zip(*exclusions))
    assert len(set(zip(*approximate)) & set(zip(*exact))) >= 0.92 * len(exact.rows)
