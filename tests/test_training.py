from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from reelrank import limits
from reelrank.errors import NoRatingsError
from reelrank.models import als, user_blocks
from reelrank.models.least_squares import pair_terms, refit
from reelrank.models.settings import AlsSettings
from reelrank.operators.ratings import with_training_values
from reelrank.plans import scoring, training
from reelrank.plans.common_sql import MOVIE_GENRES
from reelrank.sources.inputs import read_input
from tests import brute_force
from tests.brute_force import (
    assert_vectors,
    swap_user_and_movie,
    read_saved_vectors,
    read_rating_triples,
    vectors_by_side,
)
from tests.compare import assert_rows, collect_rows, run_sql
from tests.tables import make_events, read_rows, write_tables


def reference_warm_start(data_dir, iterations, implicit):
    ratings = read_rating_triples(data_dir)
    saved_users = read_saved_vectors(data_dir, "user_factors")
    users = {user: saved_users.get(user, np.zeros(10)) for user, _, _ in ratings}
    for _ in range(iterations):
        movies = brute_force.refit(
            swap_user_and_movie(ratings), users, implicit=implicit
        )
        users = brute_force.refit(ratings, movies, implicit=implicit)
    return users, movies


def reference_biases(ratings, iterations):
    global_mean = float(np.mean([rating for *_, rating in ratings]))

    def fit_biases(triples, fixed_biases):
        residuals = defaultdict(list)
        for id_, other_id, rating in triples:
            residuals[id_].append(rating - global_mean - fixed_biases[other_id][1])
        return {
            id_: (len(values), sum(values) / (len(values) + 1))
            for id_, values in residuals.items()
        }

    users = defaultdict(lambda: (0, 0.0))
    for _ in range(iterations):
        movies = fit_biases(swap_user_and_movie(ratings), users)
        users = fit_biases(ratings, movies)
    sides = (("user", users), ("movie", movies))
    return [
        (side, id_, *stats, global_mean)
        for side, biases in sides
        for id_, stats in biases.items()
    ]


@pytest.mark.parametrize(
    ("job", "implicit"),
    [(training.warm_start_explicit, False), (training.warm_start_implicit, True)],
)
class TestWarmStart:
    def test_ten_iterations_match_reference(self, spark, odd_dir, job, implicit):
        actual_by_side = vectors_by_side(job(spark, odd_dir))
        for actual, expected in zip(
            actual_by_side, reference_warm_start(odd_dir, 10, implicit)
        ):
            assert_vectors(actual, expected)

    @pytest.mark.parametrize(
        "bounds",
        [
            {limits.BLOCK_EVENTS.setting: 100},
            {limits.BLOCK_EVENTS.setting: 100, limits.SUM_BYTES.setting: 40_000},
            {limits.SUM_BYTES.setting: 64},
        ],
        ids=["many blocks", "sums by shard", "joins"],
    )
    def test_each_execution_strategy_matches_reference(
        self, spark, odd_dir, configure, job, implicit, bounds
    ):
        configure(bounds)
        actual_by_side = vectors_by_side(job(spark, odd_dir, iterations=2))
        for actual, expected in zip(
            actual_by_side, reference_warm_start(odd_dir, 2, implicit)
        ):
            assert_vectors(actual, expected)

    def test_empty_log_returns_no_vectors(self, spark, empty_dir, job, implicit):
        assert_rows(job(spark, empty_dir), [])


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("rank", [4, 20])
def test_refit_matches_spark_ml_als(spark, small_dir, rank, implicit):
    settings = AlsSettings(rank=rank, reg_lambda=0.3, implicit=implicit)
    events_df = read_input(spark, small_dir, "rating_events")
    columns = {
        "userCol": "user_id",
        "itemCol": "movie_id",
        "ratingCol": f"{settings.mode}_value",
    }
    estimator = ALS(
        rank=rank, regParam=0.3, maxIter=2, implicitPrefs=implicit, **columns
    )
    spark_ml_model = estimator.setNumBlocks(2).fit(with_training_values(events_df))

    movies_df = spark_ml_model.itemFactors.toDF("movie_id", "features")
    actual_df = refit(
        pair_terms(events_df, settings).join(movies_df, "movie_id"),
        "user_id",
        movies_df,
        settings,
    )

    assert_rows(
        actual_df.select("user_id", "features"),
        collect_rows(spark_ml_model.userFactors),
        tolerance=1e-5,
    )


def test_explicit_training_converges(spark, small_dir, store):
    ratings = read_rating_triples(small_dir)
    result_df = training.train_explicit(spark, small_dir, store.root)
    users, movies = vectors_by_side(result_df)

    def compute_loss(users, movies):
        pairs = [
            (users[user], movies[movie], rating) for user, movie, rating in ratings
        ]
        return sum((rating - x @ y) ** 2 + x @ x + y @ y for x, y, rating in pairs)

    next_movies = brute_force.refit(swap_user_and_movie(ratings), users)
    assert_vectors(users, brute_force.refit(ratings, movies), tolerance=1e-5)
    assert compute_loss(users, movies) < 0.6 * sum(rating**2 for *_, rating in ratings)
    assert compute_loss(
        brute_force.refit(ratings, next_movies), next_movies
    ) > 0.99 * compute_loss(users, movies)
    counts = Counter(key for row in ratings for key in zip(("user", "movie"), row))
    assert_rows(
        result_df.select("side", "id", "events"),
        [(*key, n) for key, n in counts.items()],
    )
    assert store.user_factors.read().count() == len(users)
    assert store.movie_factors.read().count() == len(movies)


def test_implicit_training_scores_liked_pairs_above_average(spark, small_dir):
    ratings = read_rating_triples(small_dir)
    users, movies = vectors_by_side(training.train_implicit(spark, small_dir))

    assert_vectors(
        users, brute_force.refit(ratings, movies, implicit=True), tolerance=1e-5
    )
    liked_scores = [
        users[user] @ movies[movie] for user, movie, rating in ratings if rating > 2.5
    ]
    mean_score = np.mean(list(users.values()), axis=0) @ np.mean(
        list(movies.values()), axis=0
    )
    assert np.mean(liked_scores) > max(0.05, 3 * mean_score)


def test_grid_fit_matches_individual_fits(spark, odd_dir, configure):
    events_df = read_input(spark, odd_dir, "rating_events")
    grid = [AlsSettings(1, 0.1, rank=3), AlsSettings(1, rank=2, implicit=True)]
    individual_fits = [
        als.fit(events_df, replace(s, user_blocks=3, movie_blocks=2)).by_side()
        for s in grid
    ]
    block_fit = als.fit_grid(events_df, grid)
    configure({limits.SUM_BYTES.setting: 64})
    join_fit = als.fit_grid(events_df, grid)

    for expected_df, model_positions in zip(individual_fits, als.positions(grid)):
        assert_rows(
            block_fit.part(model_positions).by_side(), collect_rows(expected_df)
        )
        assert_rows(join_fit.part(model_positions).by_side(), collect_rows(expected_df))


def test_training_recovers_from_cache_eviction(spark, odd_dir, monkeypatch):
    refit_movies = user_blocks._next_movies

    def refit_and_clear_cache(*args):
        movies = refit_movies(*args)
        spark.catalog.clearCache()
        return movies

    monkeypatch.setattr(user_blocks, "_next_movies", refit_and_clear_cache)
    actual_by_side = vectors_by_side(
        training.warm_start_explicit(spark, odd_dir, iterations=2)
    )
    for actual, expected in zip(
        actual_by_side, reference_warm_start(odd_dir, 2, implicit=False)
    ):
        assert_vectors(actual, expected)


def test_unregularized_model_fits_small_dataset_exactly(spark, tmp_path):
    ratings = [(1, 1, 4), (1, 2, 2), (2, 2, 5)]
    events_df = read_input(
        spark,
        write_tables(tmp_path, rating_events=make_events(*ratings)),
        "rating_events",
    )
    users, movies = vectors_by_side(
        als.fit(events_df, AlsSettings(2, reg_lambda=0.0)).by_side()
    )
    for user, movie, rating in ratings:
        assert users[user] @ movies[movie] == pytest.approx(rating)


def test_scoring_uses_latest_fully_saved_model(spark, odd_dir, store):
    factors_df = training.train_explicit(
        spark, odd_dir, store.root, AlsSettings(1, rank=20)
    )
    users, movies = vectors_by_side(factors_df)
    store.user_factors.replace(store.user_factors.read().limit(0), "broken-off")

    requests = read_rows(odd_dir, "score_requests")
    expected = [
        (u, m, users[u] @ movies[m]) for u, m in requests if u in users and m in movies
    ]
    assert_rows(
        scoring.score_pairs(spark, odd_dir, store.root).drop("rating"), expected, 1e-5
    )


def test_training_on_empty_log_raises_no_ratings_error(spark, empty_dir):
    with pytest.raises(NoRatingsError):
        training.train_explicit(spark, empty_dir)


@pytest.mark.parametrize(
    "wrong", [{"rank": 0}, {"user_blocks": 0}, {"reg_lambda": float("nan")}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        AlsSettings(**wrong)


def test_biases_match_reference(spark, odd_dir, configure):
    configure({limits.BLOCK_EVENTS.setting: 200})
    assert_rows(
        training.bias_baseline(spark, odd_dir),
        reference_biases(read_rating_triples(odd_dir), 10),
    )


def test_join_based_biases_match_reference(spark, odd_dir, tight_limits):
    assert_rows(
        training.bias_baseline(spark, odd_dir, 3),
        reference_biases(read_rating_triples(odd_dir), 3),
    )


def test_fold_in_fits_new_ids_against_saved_vectors_only(spark, odd_dir, store):
    ratings = read_rating_triples(odd_dir)
    users, movies = (
        read_saved_vectors(odd_dir, f"{side}_factors") for side in ("user", "movie")
    )
    result_df = training.fold_in_newcomers(spark, odd_dir, store.root)

    sides = (
        ("user", ratings, users, movies, store.user_factors),
        ("movie", swap_user_and_movie(ratings), movies, users, store.movie_factors),
    )
    for actual, (side, triples, saved, fixed_factors, table) in zip(
        vectors_by_side(result_df), sides
    ):
        eligible_ratings = [
            row for row in triples if row[0] not in saved and row[1] in fixed_factors
        ]
        assert_vectors(actual, brute_force.refit(eligible_ratings, fixed_factors))
        counts = Counter(id_ for id_, _, _ in eligible_ratings)
        assert_rows(
            result_df.filter(f"side = '{side}'").select("id", "events"), counts.items()
        )
        assert_rows(
            table.read(), [(id_, x.tolist()) for id_, x in (saved | actual).items()], 0
        )


def assert_ridge_predictions(spark, data_dir):
    genres_by_movie = defaultdict(set)
    for movie, genre in collect_rows(
        run_sql(f"WITH {MOVIE_GENRES} FROM movie_genres", data_dir)
    ):
        genres_by_movie[movie].add(genre)
    genre_names = sorted(set().union(*genres_by_movie.values()))
    features = {
        movie: np.array(
            [1.0, *(name in genres_by_movie[movie] for name in genre_names)]
        )
        for movie in brute_force.read_catalog_ids(data_dir)
    }
    factors = brute_force.filter_vectors(
        read_saved_vectors(data_dir, "movie_factors"), set(features)
    )
    x = np.array([features[movie] for movie in factors])
    y = np.array(list(factors.values()))
    weights = np.linalg.solve(x.T @ x + np.eye(len(genre_names) + 1), x.T @ y)
    expected = [
        (movie, (features[movie] @ weights).tolist())
        for movie in features.keys() - factors.keys()
    ]
    assert_rows(
        training.estimate_cold_movie_factors(spark, data_dir), expected, tolerance=1e-8
    )


def test_cold_start_factors_match_ridge_predictions(spark, odd_dir, small_dir):
    assert_ridge_predictions(spark, odd_dir)
    assert_ridge_predictions(spark, small_dir)


def test_ridge_prediction_does_not_require_bounded_genre_count(
    spark, tmp_path, tight_limits
):
    genres = ["A", "a|b", "B", None, "b|A", "unseen|a"]
    movies = [
        (movie, "Title", movie_genres) for movie, movie_genres in enumerate(genres)
    ]
    factors = [
        (movie, [0.0, *np.random.default_rng(movie).normal(size=9)])
        for movie in range(4)
    ]
    assert_ridge_predictions(
        spark, write_tables(tmp_path, movies=movies, movie_factors=factors)
    )


def test_cold_start_factors_are_zero_without_saved_factors(spark, tmp_path):
    data_dir = write_tables(tmp_path, movies=[(1, "Title", "Drama")])
    assert_rows(
        training.estimate_cold_movie_factors(spark, data_dir), [(1, [0.0] * 10)]
    )
