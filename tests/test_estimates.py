"""Tests that approximate jobs match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from reelrank.operators.sketches import SKETCHES_SCHEMA, estimate_counts
from reelrank.plans import neighbours, profiling, scoring
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import read_rows, write_tables


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts(estimates, events):
    exact_counts = [
        len({row[key_slice] for row in events})
        for key_slice in (slice(0, 1), slice(1, 2), slice(0, 2))
    ]
    assert estimates[0] == len(events)
    assert list(estimates[1:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def collect_ranked_lists(result_df):
    """Return (candidate id, score) pairs per query id, asserting that ranks follow score order."""
    ranked_lists = defaultdict(list)
    for query_id, rank, candidate_id, score in sorted(collect_rows(result_df)):
        ranked_lists[query_id].append((candidate_id, score))
        assert rank == len(ranked_lists[query_id])
    for ranking in ranked_lists.values():
        assert ranking == sorted(
            dict(ranking).items(), key=lambda pair: (-pair[1], pair[0])
        )
    return ranked_lists


def test_sketches_estimate_counts_for_any_set_of_months(spark, data_dir, store):
    events = read_rows(data_dir, "rating_events")
    events_by_month = defaultdict(list)
    for row in events:
        events_by_month[f"{row[4]:%Y-%m}"].append(row)

    rows = collect_rows(profiling.approx_rating_counts(spark, data_dir, store.root))

    assert sorted(row[0] for row in rows) == [*sorted(events_by_month), "all"]
    for period, *estimates in rows:
        assert_counts(estimates, events if period == "all" else events_by_month[period])
    recent_sketches_df = (
        store.table("monthly_sketches", SKETCHES_SCHEMA)
        .read()
        .filter("period > '2024-03'")
    )
    recent_events = [
        row
        for month in events_by_month
        if month > "2024-03"
        for row in events_by_month[month]
    ]
    assert_counts(estimate_counts(recent_sketches_df).first(), recent_events)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    events = read_rows(data_dir, "rating_events")
    users, movies = zip(*{row[:2] for row in events})
    delays = [
        (row[4] - row[3]) // timedelta(milliseconds=1) for row in events if row[3]
    ]
    values_by_measure = {
        "movies_per_user": sorted(Counter(users).values()),
        "users_per_movie": sorted(Counter(movies).values()),
        "delay_millis": sorted(delays),
    }

    rows = collect_rows(profiling.approx_activity_quantiles(spark, data_dir))

    assert sorted(row[:2] for row in rows) == sorted(
        product(values_by_measure, (10, 50, 90, 99))
    )
    for measure, percentile, population, estimate in rows:
        values = values_by_measure[measure]
        tolerance = 0.001 * population + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert population == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= population * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    ratings = brute_force.read_rating_triples(data_dir)
    exact_counts = Counter(
        key for user, movie, _ in ratings for key in (("user", user), ("movie", movie))
    )

    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(profiling.approx_heavy_hitters(spark, data_dir))
    }

    assert heavy_hitters.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(ratings)
    }
    for key, (estimate, total) in heavy_hitters.items():
        assert total == len(ratings) and exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.005 * total


def test_empty_log_produces_only_total_row(spark, empty_dir):
    assert_rows(profiling.approx_rating_counts(spark, empty_dir), [("all", 0, 0, 0, 0)])
    assert_rows(profiling.approx_activity_quantiles(spark, empty_dir), [])
    assert_rows(profiling.approx_heavy_hitters(spark, empty_dir), [])
    assert_rows(scoring.approx_recommendations(spark, empty_dir), [])


def test_approx_recommendations_have_full_length_exact_scores_and_high_recall(
    spark, data_dir
):
    user_factors = brute_force.read_saved_vectors(data_dir, "user_factors")
    movie_factors = brute_force.read_saved_vectors(data_dir, "movie_factors")
    rated_pairs = {row[:2] for row in brute_force.read_rating_triples(data_dir)}
    catalog_ids = brute_force.read_catalog_ids(data_dir)
    exact = collect_ranked_lists(
        scoring.recommend_from_saved_model(spark, data_dir).drop("title", "rating")
    )

    approx = collect_ranked_lists(scoring.approx_recommendations(spark, data_dir))

    assert {user: len(ranking) for user, ranking in approx.items()} == {
        u: len(r) for u, r in exact.items()
    }
    rows = [
        (user, movie, score)
        for user, ranking in approx.items()
        for movie, score in ranking
    ]
    assert all(
        movie in catalog_ids and (user, movie) not in rated_pairs
        for user, movie, _ in rows
    )
    assert all(
        abs(score - user_factors[user] @ movie_factors[movie]) < 1e-9
        for user, movie, score in rows
    )
    assert np.mean([score >= exact[user][-1][1] for user, _, score in rows]) >= 0.9


def assert_near_neighbours(spark, data_dir):
    user_factors = brute_force.read_saved_vectors(data_dir, "user_factors")
    unit_vectors = {
        user: x / np.linalg.norm(x) for user, x in user_factors.items() if x.any()
    }
    user_matrix = np.array(list(unit_vectors.values()))
    k = min(10, len(unit_vectors) - 1)

    approx = collect_ranked_lists(neighbours.approx_similar_users(spark, data_dir))

    assert {user: len(ranking) for user, ranking in approx.items()} == dict.fromkeys(
        unit_vectors, k
    )
    hits = []
    for user, ranking in approx.items():
        kth_similarity = np.sort(user_matrix @ unit_vectors[user])[-k - 1]
        for neighbour, similarity in ranking:
            assert (
                neighbour != user
                and abs(similarity - unit_vectors[user] @ unit_vectors[neighbour])
                < 1e-9
            )
            hits.append(similarity >= kth_similarity - 1e-6)
    assert np.mean(hits) >= 0.8


def test_similar_users_have_high_recall(spark, data_dir):
    assert_near_neighbours(spark, data_dir)


def test_similar_users_have_high_recall_when_tiled(spark, odd_dir, tight_limits):
    assert_near_neighbours(spark, odd_dir)


@pytest.mark.parametrize(("scattered", "copies"), [(3000, 1500), (0, 40), (2, 1)])
def test_similar_users_with_random_and_duplicate_vectors(
    spark, tmp_path, scattered, copies
):
    vectors = (
        np.random.default_rng(0).normal(size=(scattered, 10)).tolist()
        + [[1.0] * 10] * copies
    )
    assert_near_neighbours(
        spark, write_tables(tmp_path, user_factors=list(enumerate(vectors)))
    )


def test_no_neighbours_with_fewer_than_two_nonzero_vectors(spark, tmp_path, empty_dir):
    data_dir = write_tables(tmp_path, user_factors=[(1, [1.0] * 10), (2, [0.0] * 10)])
    assert_rows(neighbours.approx_similar_users(spark, data_dir), [])
    assert_rows(neighbours.approx_similar_users(spark, empty_dir), [])
