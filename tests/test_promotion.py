from datetime import timedelta

import pytest

from reelrank.models.settings import AlsSettings
from reelrank.plans.builds import promote_model
from reelrank.workflows import build
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import MIDNIGHT, write_tables

SETTINGS = AlsSettings(iterations=3, reg_lambda=0.1)
TRAINING_RATINGS = [(1, 1, 4), (2, 1, 4), (2, 2, 4), (2, 3, 4), (3, 3, 4)]


def run_promotion(spark, folder, store, held_out):
    """Run model promotion against the given holdout ratings.

    The saved model predicts 1 for users 1 and 9; the new model predicts about 4 for users 1 to 3.
    """
    data_dir = write_tables(
        folder,
        rating_events=[
            (*row, None, MIDNIGHT - timedelta(days=1)) for row in TRAINING_RATINGS
        ]
        + [(*row, None, MIDNIGHT) for row in held_out],
        movies=[(movie, "Title", None) for movie in (1, 2, 3)],
        user_factors=[(user, [1.0] + [0.0] * 9) for user in (1, 9)],
        movie_factors=[(movie, [1.0] * 10) for movie in (2, 3)],
    )
    return promote_model(spark, data_dir, store.root, settings=SETTINGS)


def get_model_user_ids(store):
    return {
        user
        for (user,) in collect_rows(build.load_model(store).users.select("user_id"))
    }


@pytest.mark.parametrize(
    ("held_out", "winner", "test_events", "saved_rmse", "users"),
    [
        ([(1, 2, 4), (1, 2, 4), (3, 1, 1), (9, 2, 1)], "new", 2, 3.0, {1, 2, 3}),
        ([(1, 2, 1)], "saved", 1, 0.0, {1, 9}),
        ([(3, 1, 4)], "saved", 0, None, {1, 9}),
    ],
)
def test_promotes_new_model_only_if_rmse_improves(
    spark, tmp_path, store, held_out, winner, test_events, saved_rmse, users
):
    result_df = run_promotion(spark, tmp_path, store, held_out)

    decision_columns = ["winner", "test_events", "saved_rmse"]
    assert_rows(
        result_df.select(decision_columns).distinct(),
        [(winner, test_events, saved_rmse)],
    )
    assert_rows(
        store.promotions.read().select(decision_columns),
        [(winner, test_events, saved_rmse)],
    )
    assert get_model_user_ids(store) == users
    factors = brute_force.vectors_by_side(build.load_model(store).by_side())
    expected = brute_force.top_k_recommendations(*factors, TRAINING_RATINGS + held_out)
    assert_rows(result_df.select("user_id", "rank", "movie_id", "score"), expected)


def test_model_and_recommendations_are_promoted_atomically(
    spark, tmp_path, store, monkeypatch
):
    def simulate_cluster_failure(*_):
        raise RuntimeError("cluster lost")

    run_promotion(spark, tmp_path / "first", store, [(1, 2, 1)])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(build, "publish_lists", simulate_cluster_failure)
        run_promotion(spark, tmp_path / "second", store, [(1, 2, 4)])
    assert get_model_user_ids(store) == {1, 9}

    run_promotion(spark, tmp_path / "again", store, [(1, 2, 4)])
    assert get_model_user_ids(store) == {1, 2, 3}
    assert_rows(store.recommendations.read().select("run_id").distinct(), [(2,)])
    assert_rows(
        store.promotions.read().select("run_id", "winner"), [(1, "saved"), (2, "new")]
    )
