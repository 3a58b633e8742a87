"""Consecutive jobs can share a store without losing, duplicating or mixing up data."""

import shutil

import pytest

from reelrank.models.settings import AlsSettings
from reelrank.plans import builds, catalog, ingest, scoring, upkeep
from reelrank.sources.inputs import compute_content_fingerprint
from tests.compare import assert_rows, collect_rows
from tests.tables import MIDNIGHT, add_input_file, make_lines, uploads, write_tables

FAST_SETTINGS = AlsSettings(iterations=1)
LINES = make_lines("10::1::3", "10::2::4", "11::2::4", "11::3::4", "broken")
MOVIES = [(1, "One", None), (2, "Two", None), (3, "Three", None)]


def replace_input(data_dir, table_name, rows):
    shutil.rmtree(data_dir / f"{table_name}.parquet")
    add_input_file(data_dir, table_name, rows)


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    tables = [
        "(1, 2), (3, NULL)",
        "(3, NULL), (1, 2)",
        "(1, 2), (NULL, 3)",
        "(1, 2), (1, 2)",
    ]
    fingerprints = [
        compute_content_fingerprint(spark.sql(f"VALUES {rows}"))
        for rows in [*tables, "(3, 4), (3, 4)"]
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


@pytest.mark.parametrize(
    "job", [ingest.append_rating_log, ingest.validate_rating_lines]
)
def test_replaced_and_appended_lines_are_logged_once(spark, tmp_path, store, job):
    job(spark, write_tables(tmp_path, rating_lines=make_lines("1::1::5")), store.root)
    replace_input(tmp_path, "rating_lines", make_lines("2::7::3"))
    job(spark, str(tmp_path), store.root)
    add_input_file(tmp_path, "rating_lines", [(9, MIDNIGHT, "2::7::3")])
    for _ in range(2):
        job(spark, str(tmp_path), store.root)
    assert_rows(store.rating_log.read().select("user_id"), [(1,), (2,), (2,)])


def test_builds_and_streams_share_rating_log(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, rating_lines=LINES, movies=MOVIES)
    builds.build_recommendations(spark, data_dir, store.root, FAST_SETTINGS)
    add_input_file(tmp_path, "rating_lines", [(9, MIDNIGHT, "12::1::5")])
    ingest.ingest_rating_stream(spark, data_dir, store.root)
    for _ in range(2):
        builds.build_recommendations(spark, data_dir, store.root, FAST_SETTINGS)
    assert_rows(store.runs.read().select("run_id", "ratings"), [(1, 4), (2, 5)])
    assert store.rejected_ratings.read().count() == 1


def test_stream_skips_ingested_lines_after_log_compaction(spark, tmp_path, store):
    ingest.append_rating_log(
        spark, write_tables(tmp_path, rating_lines=LINES), store.root
    )
    for _ in range(2):
        store.rating_log.update(lambda df: df)
    for folder in store.rating_log.superseded_folders():
        shutil.rmtree(folder)
    assert ingest.ingest_rating_stream(spark, str(tmp_path), store.root).count() == 4


def test_each_build_returns_and_saves_its_own_model(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path, rating_lines=LINES, movies=MOVIES, score_requests=[(10, 3)]
    )
    first = builds.build_recommendations(spark, data_dir, store.root, FAST_SETTINGS)
    second = builds.build_recommendations_implicit(
        spark, data_dir, store.root, FAST_SETTINGS
    )
    third = builds.build_recommendations(spark, data_dir, store.root, FAST_SETTINGS)

    assert sorted(collect_rows(second)) != sorted(collect_rows(first))
    assert_rows(third, collect_rows(first))
    expected_scores = collect_rows(third.filter("user_id = 10").select("score"))
    assert_rows(
        scoring.score_pairs(spark, data_dir, store.root).select("score"),
        expected_scores,
    )


@pytest.mark.parametrize(
    "job", [catalog.upload_catalog, catalog.upsert_catalog_lenient]
)
def test_changed_uploads_of_equal_size_are_applied(spark, tmp_path, store, job):
    job(
        spark,
        write_tables(tmp_path, catalog_uploads=uploads("1::Zulu", "2::Two")),
        store.root,
    )
    replace_input(tmp_path, "catalog_uploads", uploads("1::Alfa", "3::Tre"))
    result = job(spark, str(tmp_path), store.root).select("movie_id", "title")
    assert_rows(result, [(1, "Alfa"), (2, "Two"), (3, "Tre")])
    assert store.uploads.read().count() == 2


def test_feed_file_overrides_earlier_uploads_but_not_later_ones(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, catalog_uploads=uploads("1::Early\n2::Early"))
    (tmp_path / "feed.txt").write_text("2::File\n1::File")
    catalog.upload_catalog(
        spark, data_dir, store.root, feed_files=[str(tmp_path / "feed.txt")]
    )
    add_input_file(tmp_path, "catalog_uploads", [(2, MIDNIGHT, "1::Late")])
    assert_rows(
        catalog.upload_catalog(spark, data_dir, store.root), [(1, "Late"), (2, "File")]
    )


def test_changed_factors_create_new_run_that_survives_pruning(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path,
        movies=MOVIES,
        movie_factors=[(1, [1.0] * 10)],
        user_factors=[(10, [2.0] * 10)],
        stored_recommendations=[(10, 2, 4, 7, MIDNIGHT)],
    )
    upkeep.upsert_recommendations(spark, data_dir, store.root)
    replace_input(tmp_path, "user_factors", [(10, [0.0] * 10)])
    merged = upkeep.upsert_recommendations(spark, data_dir, store.root)
    verdicts = upkeep.prune_recommendations(spark, data_dir, store.root)

    assert_rows(merged, [(10, 1, 0, 9), (10, 2, 4, 7)])
    assert_rows(verdicts, [(10, 1, 9, "keep"), (10, 2, 7, "superseded")])
    assert_rows(
        store.recommendations.read().select("movie_id", "rank", "score"), [(1, 1, 0.0)]
    )
