from pathlib import Path

import numpy as np
import pytest

from reelrank.errors import MalformedLinesError, NoRatingsError
from reelrank.models import als
from reelrank.models.settings import AlsSettings
from reelrank.plans import builds
from reelrank.plans.ratings_sql import MERGED_RATINGS
from reelrank.sources.inputs import read_input
from reelrank.workflows import build as workflow
from reelrank.workflows.lookups import get_user_reports
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import (
    MIDNIGHT,
    add_input_file,
    make_events,
    make_lines,
    read_rows,
    to_arrow,
    uploads,
    write_tables,
)

RATINGS = [(10, 1, 3), (10, 2, 4), (11, 2, 4), (11, 3, 4)]
MOVIES = [(1, "One", None), (2, "Two", None), (3, "Three", None), (4, "Four", None)]
FAST_SETTINGS = AlsSettings(iterations=1)


def run_build(store, ratings, movies=MOVIES, settings=FAST_SETTINGS, **options):
    events_df = store.spark.createDataFrame(
        to_arrow("rating_events", make_events(*ratings))
    )
    catalog_df = store.spark.createDataFrame(to_arrow("movies", movies))
    store.catalog.seed(catalog_df)
    return workflow.build(store, events_df, catalog_df, settings, **options)


def read_stored_pairs(store):
    return store.recommendations.read().select("user_id", "movie_id", "run_id")


def test_recommends_movies_rated_only_by_other_users(store):
    assert tuple(run_build(store, [*RATINGS, (10, 1, 5), (11, 9, 1)])) == (
        1,
        6,
        2,
        4,
        4,
    )
    assert_rows(
        get_user_reports(store, [10, 11, 12]).drop("recommended_ids"),
        [
            (10, "ok", None, ["One", "Two"], ["Three"]),
            (11, "ok", None, ["Two", "Three", None], ["One"]),
            (12, "no_ratings", "No ratings found for user 12.", None, None),
        ],
    )
    assert (10, 1, 5) in collect_rows(store.ratings.read().drop("event_time"))


def test_empty_catalog_produces_no_recommendations(store):
    run_build(store, RATINGS, movies=[])
    message = "No recommendations found for user 10."
    assert_rows(
        get_user_reports(store, [10]),
        [(10, "no_recommendations", message, None, None, None)],
    )


@pytest.mark.parametrize(("keep_old", "stale"), [(True, [(11, 1, 1)]), (False, [])])
def test_second_run_keeps_or_drops_stale_rows(store, keep_old, stale):
    run_build(store, RATINGS)
    run_build(store, [*RATINGS, (11, 1, 5), (10, 4, 4)], keep_old=keep_old)
    assert_rows(read_stored_pairs(store), [(10, 3, 2), (11, 4, 2), *stale])


def test_interrupted_run_resumes_with_same_run_id(store, monkeypatch):
    def simulate_cluster_failure(*_):
        raise RuntimeError("cluster lost")

    run_build(store, RATINGS)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(als, "fit_pairs", simulate_cluster_failure)
        run_build(store, RATINGS)
    assert_rows(read_stored_pairs(store), [(10, 3, 1), (11, 1, 1)])

    run_build(store, RATINGS)
    assert_rows(read_stored_pairs(store), [(10, 3, 2), (11, 1, 2)])
    assert_rows(store.runs.read().select("run_id"), [(1,), (2,)])


@pytest.mark.parametrize("implicit", [False, True])
def test_preferred_holdout_movie_ranks_first_for_each_user_group(store, implicit):
    movies = [(movie, f"Movie {movie}", None) for movie in range(12)]
    holdout_pairs = {
        (user, (user + offset) % 12) for user in range(24) for offset in (0, 1)
    }
    ratings = [
        (user, movie, 5 if user % 2 == movie % 2 else 1)
        for user in range(24)
        for movie in range(12)
        if (user, movie) not in holdout_pairs
    ]
    run_build(store, ratings, movies, AlsSettings(5, 0.05, rank=2, implicit=implicit))
    top_ranked_df = (
        store.recommendations.read().filter("rank = 1").select("user_id", "movie_id")
    )
    assert_rows(top_ranked_df, [(user, user % 12) for user in range(24)])


@pytest.mark.parametrize(
    ("job", "implicit"),
    [
        (builds.build_recommendations, False),
        (builds.build_recommendations_implicit, True),
    ],
)
def test_build_matches_brute_force_top_k(spark, odd_dir, store, job, implicit):
    result_df = job(spark, odd_dir, store.root, AlsSettings(iterations=3))

    events_df = store.rating_log.read()
    model = als.fit(events_df, AlsSettings(iterations=3, implicit=implicit))
    user_factors, movie_factors = brute_force.vectors_by_side(model.by_side())
    ratings = collect_rows(events_df.select("user_id", "movie_id", "rating"))
    catalog_factors = brute_force.filter_vectors(
        movie_factors, brute_force.read_catalog_ids(odd_dir)
    )
    expected = brute_force.top_k_recommendations(user_factors, catalog_factors, ratings)
    assert_rows(result_df, [(*row, int(row[3])) for row in expected])
    stored_ratings = collect_rows(store.ratings.read().drop("event_time"))
    assert set(stored_ratings) <= set(ratings) and len(stored_ratings) == len(
        {row[:2] for row in ratings}
    )


@pytest.mark.parametrize(("implicit", "tolerance"), [(False, 0.2), (True, 0.03)])
def test_scores_match_reference_als(spark, medium_dir, store, implicit, tolerance):
    settings = AlsSettings(implicit=implicit)
    result_df = builds.build_recommendations(spark, medium_dir, store.root, settings)

    ratings = collect_rows(
        store.rating_log.read().select("user_id", "movie_id", "rating")
    )
    rng = np.random.default_rng(1)
    user_factors = {user: rng.normal(size=10) / 3 for user, _, _ in ratings}
    for _ in range(10):
        movie_factors = brute_force.refit(
            brute_force.swap_user_and_movie(ratings), user_factors, implicit=implicit
        )
        user_factors = brute_force.refit(ratings, movie_factors, implicit=implicit)
    abs_errors = [
        abs(row.score - user_factors[row.user_id] @ movie_factors[row.movie_id])
        for row in result_df.collect()
    ]
    assert np.mean(abs_errors) < tolerance


def test_build_raises_without_valid_lines(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path, rating_lines=make_lines("not a rating"), movies=MOVIES
    )
    with pytest.raises(MalformedLinesError):
        builds.build_recommendations(spark, data_dir, store.root, strict=True)
    assert not Path(store.root).exists()
    with pytest.raises(NoRatingsError):
        builds.build_recommendations(spark, data_dir, store.root)


def test_rebuild_upsert_is_idempotent(spark, odd_dir, store):
    builds.rebuild_recommendations(spark, odd_dir, store.root, FAST_SETTINGS)
    result_df = builds.rebuild_recommendations(
        spark, odd_dir, store.root, FAST_SETTINGS
    )

    model = als.fit(read_input(spark, odd_dir, "rating_events"), FAST_SETTINGS)
    user_factors, movie_factors = brute_force.vectors_by_side(model.by_side())
    catalog_factors = brute_force.filter_vectors(
        movie_factors, brute_force.read_catalog_ids(odd_dir)
    )
    expected = {
        row[:2]: (*row[2:4], None)
        for row in read_rows(odd_dir, "stored_recommendations")
    }
    ratings = brute_force.read_rating_triples(odd_dir)
    for user, _, movie, score in brute_force.top_k_recommendations(
        user_factors, catalog_factors, ratings
    ):
        expected[user, movie] = (int(score), 4, score)
    assert_rows(result_df, [(*pair, *values) for pair, values in expected.items()])
    assert_matches_sql(store.ratings.read().drop("event_time"), MERGED_RATINGS, odd_dir)


def test_feeds_to_reports_is_idempotent_on_restart(spark, tmp_path, store):
    lines = [
        "::".join(map(str, row))
        for row in [*RATINGS, (11, 9, 2), (12, 1, 1), (12, 2, 1)]
    ]
    data_dir = write_tables(
        tmp_path,
        rating_lines=make_lines(*lines, "12::3::1", "not a rating"),
        catalog_uploads=uploads(
            "1::One\n2::Two", "3::Three\n4::Four\n::\n9::Never applied"
        ),
    )
    for _ in range(2):
        reports_df = builds.feeds_to_reports(spark, data_dir, store.root, FAST_SETTINGS)

    assert_rows(
        reports_df,
        [
            (10, "ok", ["One", "Two"], 1, [3], ["Three"]),
            (11, "ok", ["Two", "Three", None], 1, [1], ["One"]),
            (12, "no_recommendations", None, 0, None, None),
        ],
    )
    log_tables = (store.rating_log, store.uploads, store.runs)
    assert [table.read().count() for table in log_tables] == [8, 2, 1]

    add_input_file(tmp_path, "rating_lines", [(99, MIDNIGHT, "10::4::5")])
    reports_df = builds.feeds_to_reports(spark, data_dir, store.root, FAST_SETTINGS)
    assert_rows(reports_df.filter("user_id = 12").select("recommended"), [(["Four"],)])
    assert [table.read().count() for table in log_tables] == [9, 2, 2]
