"""Streaming results are independent of batch boundaries, arrival order, restarts and crashes."""

import os
import random
from threading import Event, Thread, Timer

import pytest
from pyspark.errors import StreamingQueryException

from reelrank.models import als
from reelrank.models.settings import AlsSettings
from reelrank.plans import catalog, ingest, lookups, monitoring, ratings, upkeep
from reelrank.sources.folders import HadoopPath
from reelrank.sources.inputs import read_inputs
from reelrank.streaming.lookups import read_answered_requests
from reelrank.streaming.service import Service
from reelrank.workflows.adoption import bootstrap_store
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.statements import SQL_BY_JOB, name_of
from tests.tables import (
    MIDNIGHT,
    add_input_file,
    make_events,
    make_lines,
    make_edge_case_tables,
    uploads,
    write_tables,
)

STREAMED_TABLES = (
    "rating_events",
    "rating_lines",
    "catalog_uploads",
    "lookup_requests",
)

JOBS = [
    ingest.ingest_rating_stream,
    catalog.stream_upsert_catalog,
    ratings.stream_upsert_ratings,
    upkeep.stream_retire_recommendations,
    lookups.stream_user_status,
    lookups.stream_lookup_conversions,
    monitoring.stream_daily_counts,
    monitoring.stream_trending_movies,
    monitoring.stream_rating_sessions,
    monitoring.stream_model_drift,
]


def run_incrementally_with_crash(job, spark, data_dir, store, monkeypatch):
    """Run the job on shuffled edge-case data in three batches, crashing the second after one commit."""
    tables = make_edge_case_tables()
    write_tables(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in STREAMED_TABLES},
    )
    commit = HadoopPath.create_empty_file

    def commit_and_crash(marker):
        commit(marker)
        raise RuntimeError("power cut")

    def write_batch(start, end):
        for name in STREAMED_TABLES:
            rows = random.Random(name).sample(tables[name], len(tables[name]))
            add_input_file(
                data_dir, name, rows[int(start * len(rows)) : int(end * len(rows))]
            )

    write_batch(0, 0.5)
    job(spark, str(data_dir), store.root)
    write_batch(0.5, 0.99)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(HadoopPath, "create_empty_file", commit_and_crash)
        job(spark, str(data_dir), store.root)
    write_batch(0.99, 1)
    return job(spark, str(data_dir), store.root)


@pytest.mark.parametrize("job", JOBS, ids=name_of)
def test_incremental_result_matches_reference_sql(
    spark, tmp_path, odd_dir, store, monkeypatch, job
):
    result = run_incrementally_with_crash(job, spark, tmp_path, store, monkeypatch)
    assert_matches_sql(result, SQL_BY_JOB[job], odd_dir)


def test_refreshed_recommendations_use_full_rating_history(
    spark, tmp_path, odd_dir, store, monkeypatch
):
    job = upkeep.stream_refresh_recommendations
    result = run_incrementally_with_crash(job, spark, tmp_path, store, monkeypatch)

    log = brute_force.read_rating_triples(odd_dir)
    movie_factors = brute_force.read_saved_vectors(odd_dir, "movie_factors")
    catalog_factors = brute_force.filter_vectors(
        movie_factors, brute_force.read_catalog_ids(odd_dir)
    )
    assert_rows(
        result,
        brute_force.top_k_recommendations(
            brute_force.refit(log, movie_factors), catalog_factors, log
        ),
    )


def test_recommendations_are_cleared_when_user_has_rated_all_movies(
    spark, tmp_path, store
):
    data_dir = write_tables(
        tmp_path,
        movies=[(1, "One", None), (2, "Two", None)],
        movie_factors=[(1, [1.0] * 10), (2, [0.5] * 10)],
        rating_events=make_events((10, 1, 4), (11, 2, 4)),
    )
    first = upkeep.stream_refresh_recommendations(spark, data_dir, store.root)
    add_input_file(tmp_path, "rating_events", make_events((10, 2, 1)))
    second = upkeep.stream_refresh_recommendations(spark, data_dir, store.root)

    assert_rows(first.select("user_id", "movie_id"), [(10, 2), (11, 1)])
    assert_rows(second.select("user_id", "movie_id"), [(11, 1)])


def test_file_is_ingested_regardless_of_age(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, rating_lines=make_lines("1::1::5"))
    ingest.ingest_rating_stream(spark, data_dir, store.root)
    os.utime(
        add_input_file(tmp_path, "rating_lines", make_lines("2::2::4")),
        (86_400, 86_400),
    )
    assert ingest.ingest_rating_stream(spark, data_dir, store.root).count() == 2


def test_stream_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_lines"):
        ingest.ingest_rating_stream(spark, str(tmp_path))


def test_lookups_are_served_during_rebuild(spark, tmp_path, store, monkeypatch):
    seed_tables = {
        "movies": [(1, "One", None), (2, "Two", None)],
        "stored_ratings": [(10, 1, 5)],
        "stored_recommendations": [(10, 2, 4, 7, MIDNIGHT)],
    }
    bootstrap_store(
        store,
        *read_inputs(
            spark, write_tables(tmp_path / "old", **seed_tables), *seed_tables
        ),
    )
    inbox = tmp_path / "inbox"
    original_fit = als.fit_pairs

    def send_traffic_and_fit(*args):
        add_input_file(
            inbox, "lookup_requests", [(1, 10, MIDNIGHT), (2, None, MIDNIGHT)]
        )
        add_input_file(inbox, "rating_lines", make_lines("12::1::3"))
        service.catch_up()
        return original_fit(*args)

    monkeypatch.setattr(als, "fit_pairs", send_traffic_and_fit)
    with Service(
        store, str(inbox), AlsSettings(iterations=1), "200 milliseconds"
    ) as service:
        add_input_file(inbox, "catalog_uploads", uploads("3::Three"))
        add_input_file(inbox, "rating_lines", make_lines("11::3::4"))
        service.catch_up()
        assert service.rebuild()["ratings"] == 2
        add_input_file(
            inbox,
            "lookup_requests",
            [(1, 10, MIDNIGHT), (3, 10, MIDNIGHT), (4, 12, MIDNIGHT)],
        )
        service.catch_up()

    assert_rows(
        read_answered_requests(store).drop("message"),
        [
            (1, 10, "ok", 7, ["One"], ["Two"]),
            (2, None, "bad_request", None, None, None),
            (3, 10, "ok", 8, ["One"], ["Three"]),
            (4, 12, "no_ratings", None, None, None),
        ],
    )
    assert store.rating_log.read().count() == 3
    assert not spark.streams.active


def test_service_rebuilds_only_after_new_input(tmp_path, store, monkeypatch):
    rebuilt, stop = Event(), Event()
    monkeypatch.setattr(Service, "rebuild", lambda _: rebuilt.set())
    with Service(
        store, str(tmp_path / "inbox"), poll_every="200 milliseconds"
    ) as service:
        service_thread = Thread(target=service.run, args=(0.1, stop))
        service_thread.start()
        try:
            assert rebuilt.wait(60)
            rebuilt.clear()
            assert not rebuilt.wait(1)
            add_input_file(tmp_path / "inbox", "rating_lines", make_lines("1::1::5"))
            assert rebuilt.wait(60)
        finally:
            stop.set()
            service_thread.join()
        service.catch_up()


def test_service_stops_on_stream_failure(tmp_path, store):
    # Overwrite the input with a synthetic file that is not valid Parquet.
    add_input_file(tmp_path / "inbox", "rating_lines", []).write_text("not a table")
    stop = Event()
    timeout_timer = Timer(120, stop.set)
    timeout_timer.start()
    try:
        with Service(store, str(tmp_path / "inbox")) as service:
            with pytest.raises(StreamingQueryException):
                service.run(3600, stop)
    finally:
        timeout_timer.cancel()
