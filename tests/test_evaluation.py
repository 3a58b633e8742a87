from collections import Counter, defaultdict

import numpy as np
import pytest

from reelrank.models import als
from reelrank.models.settings import AlsSettings
from reelrank.plans import quality
from reelrank.plans.common import HOLDOUT_FROM
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import make_events, read_rows, to_arrow, write_tables


def split(data_dir):
    events = read_rows(data_dir, "rating_events")
    train = [row[:3] for row in events if row[4] < HOLDOUT_FROM]
    return train, [row[:3] for row in events if row[4] >= HOLDOUT_FROM]


def fit_model(spark, ratings, settings):
    """Fit ALS on only the given ratings and return the user and movie factors."""
    events_df = spark.createDataFrame(to_arrow("rating_events", make_events(*ratings)))
    return brute_force.vectors_by_side(als.fit(events_df, settings).by_side())


def test_holdout_ratings_do_not_leak_into_training(spark, odd_dir):
    settings = AlsSettings(2, reg_lambda=0.1)
    train, holdout = split(odd_dir)
    user_factors, movie_factors = fit_model(spark, train, settings)

    def predict(user, movie):
        if user not in user_factors:
            return "cold_user", None
        return (
            ("scored", user_factors[user] @ movie_factors[movie])
            if movie in movie_factors
            else ("cold_movie", None)
        )

    expected = [
        (*row, count, *predict(*row[:2])) for row, count in Counter(holdout).items()
    ]
    assert_rows(
        quality.holdout_predictions(spark, odd_dir, settings=settings), expected
    )


def test_predictions_correlate_with_holdout_ratings(spark, medium_dir):
    scored_df = quality.holdout_predictions(spark, medium_dir).filter(
        "status = 'scored'"
    )
    assert scored_df.corr("score", "rating") >= 0.3


def test_all_users_are_cold_start_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, rating_events=make_events((1, 2, 3)), movies=[(2, "Two", None)]
    )
    assert_rows(
        quality.holdout_predictions(spark, data_dir), [(1, 2, 3, 1, "cold_user", None)]
    )
    tuning_df = quality.tune_explicit(spark, data_dir, ranks=[2], lambdas=[0.5])
    assert_rows(tuning_df, [(2, 0.5, 0, 0, None, None, False)])
    assert_rows(quality.compare_training_modes(spark, data_dir), [])


def test_tuning_reports_rmse_per_model(spark, odd_dir):
    train, holdout = split(odd_dir)
    rows = collect_rows(quality.tune_explicit(spark, odd_dir))
    metrics_by_params = {row[:2]: row[2:] for row in rows}

    assert metrics_by_params.keys() == {
        (rank, reg_lambda) for rank in (5, 10) for reg_lambda in (0.01, 0.1, 1.0)
    }
    assert [row for row in rows if row[6]] == [
        min(rows, key=lambda r: (r[5], r[0], -r[1]))
    ]
    user_factors, movie_factors = fit_model(
        spark, train, AlsSettings(rank=10, reg_lambda=0.1)
    )
    scorable_holdout = [
        row for row in holdout if row[0] in user_factors and row[1] in movie_factors
    ]
    rmses = [
        np.mean(
            [
                (user_factors[user] @ movie_factors[movie] - rating) ** 2
                for user, movie, rating in ratings
            ]
        )
        ** 0.5
        for ratings in (train, scorable_holdout)
    ]
    assert metrics_by_params[10, 0.1][:4] == pytest.approx(
        (len(train), len(scorable_holdout), *rmses)
    )


def test_modes_are_compared_on_same_relevant_movies(spark, odd_dir):
    train, holdout = split(odd_dir)
    train_pairs = {row[:2] for row in train}
    expected = []
    for settings in (AlsSettings(), AlsSettings(implicit=True)):
        user_factors, movie_factors = fit_model(spark, train, settings)
        movie_factors = brute_force.filter_vectors(
            movie_factors, brute_force.read_catalog_ids(odd_dir)
        )
        relevant_by_user = defaultdict(set)
        for user, movie, rating in holdout:
            if (
                rating > 2.5
                and user in user_factors
                and movie in movie_factors
                and (user, movie) not in train_pairs
            ):
                relevant_by_user[user].add(movie)
        for user, relevant in relevant_by_user.items():
            recommended = [
                row[2]
                for row in brute_force.top_k_recommendations(
                    {user: user_factors[user]}, movie_factors, train
                )
            ]
            expected.append(
                (
                    settings.mode,
                    user,
                    len(relevant),
                    recommended,
                    len(relevant & set(recommended)),
                )
            )

    assert_rows(quality.compare_training_modes(spark, odd_dir), expected)


def test_implicit_mode_meets_minimum_holdout_recall(spark, medium_dir):
    metrics_df = quality.compare_training_modes(spark, medium_dir).filter(
        "mode = 'implicit'"
    )
    assert metrics_df.selectExpr("avg(hits / relevant)").first()[0] >= 0.1
