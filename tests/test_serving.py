"""Tests for serving outputs: integer ratings, recommendation maintenance and JSON exports."""

import json

from reelrank.plans import lookups, scoring, upkeep
from reelrank.plans.lookups_sql import TITLE_LISTS
from reelrank.plans.scoring_sql import TOP_K_WITH_TITLES
from reelrank.plans.upkeep_sql import MERGED_RECOMMENDATIONS
from reelrank.sources.inputs import read_input
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.tables import make_events, write_tables


def test_scores_are_truncated_and_clamped_to_int_range(spark, tmp_path):
    rating_by_score = {
        3.99: 3,
        0.9: 0,
        -0.7: 0,
        6.2: 6,
        1e30: 2**31 - 1,
        -1e30: -(2**31),
    }
    data_dir = write_tables(
        tmp_path,
        user_factors=[(1, [1.0] + [0.0] * 9)],
        movie_factors=[
            (movie, [score] * 10) for movie, score in enumerate(rating_by_score)
        ],
        score_requests=[(1, movie) for movie in range(len(rating_by_score))],
    )
    scored = scoring.score_pairs(spark, data_dir)
    assert_rows(
        scored.select("movie_id", "rating"), enumerate(rating_by_score.values())
    )


def test_score_ties_are_broken_by_lowest_unrated_movie_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_factors=[(1, [0.1] * 10)],
        movie_factors=[(movie, [0.3] * 10) for movie in reversed(range(25))],
        movies=[(movie, "Title", None) for movie in range(25)],
        rating_events=make_events((1, 0, 1)),
    )
    recommendations = scoring.recommend_from_saved_model(spark, data_dir)
    assert_rows(
        recommendations.select("rank", "movie_id"), [(n, n) for n in range(1, 21)]
    )


def test_upsert_is_idempotent(spark, odd_dir, store):
    for _ in range(2):
        result = upkeep.upsert_recommendations(spark, odd_dir, store.root)
    assert_matches_sql(result, MERGED_RECOMMENDATIONS, odd_dir)


def test_replace_keeps_only_new_recommendations(spark, odd_dir, store):
    upkeep.replace_recommendations(spark, odd_dir, store.root)
    result = store.recommendations.read().select("user_id", "movie_id", "rating")
    assert_matches_sql(
        result, f"SELECT user_id, movie_id, rating FROM ({TOP_K_WITH_TITLES})", odd_dir
    )


def test_pruning_preserves_all_columns_of_retained_rows(spark, odd_dir, store):
    verdicts = upkeep.prune_recommendations(spark, odd_dir, store.root)
    stored = read_input(spark, odd_dir, "stored_recommendations")
    retained_keys = {
        row[:2] for row in collect_rows(verdicts.filter("verdict = 'keep'"))
    }
    assert retained_keys
    result = store.recommendations.read().select(stored.columns)
    assert_rows(
        result, [row for row in collect_rows(stored) if row[:2] in retained_keys]
    )


def test_json_export_round_trips_title_lists(spark, odd_dir, tmp_path):
    result = lookups.export_reports_json(spark, odd_dir, str(tmp_path / "export"))

    expected_sql = (
        f"WITH {TITLE_LISTS} FROM rated_lists JOIN recommended_lists USING (user_id)"
    )
    assert_matches_sql(result.drop("document"), expected_sql, odd_dir)
    text = b"".join(
        file.read_bytes() for file in tmp_path.glob("export/part-*")
    ).decode()
    exported = [line.split("\t") for line in text.split("\n")[:-1]]
    assert_rows(
        result.select("user_id", "document"), [(int(id_), doc) for id_, doc in exported]
    )
    assert {
        int(id_): list(json.loads(document).items()) for id_, document in exported
    } == {
        user: [("rated", rated), ("recommended", recommended)]
        for user, rated, recommended in collect_rows(run_sql(expected_sql, odd_dir))
    }
