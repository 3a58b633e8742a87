"""Tests for streaming ingestion of text file directories. The malformed records are synthetic."""

import gzip
from pathlib import Path
from threading import current_thread, main_thread

import pytest
from py4j.java_gateway import GatewayClient
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from reelrank.models.settings import AlsSettings
from reelrank.sources.folders import HadoopPath
from reelrank.streaming.service import Service
from reelrank.streaming.text_intake import read_ingested_records, ingest_new_text_files
from tests.compare import assert_rows


def write_inbox_files(inbox: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / "_incoming").write_bytes(text.encode())
        (inbox / "_incoming").rename(inbox / name)


def test_files_are_ingested_exactly_once_despite_crash(tmp_path, store, monkeypatch):
    inbox = tmp_path / "in box"
    commit = HadoopPath.create_empty_file
    ratings = "\ufeff1::1::5\r1::2::4 x"

    def commit_and_crash(marker):
        commit(marker)
        raise RuntimeError("power cut")

    write_inbox_files(
        inbox, {"ratings/a": ratings, "feeds/10.txt": "2::Newer", "feeds/3": ""}
    )
    ingest_new_text_files(store, str(inbox))
    write_inbox_files(
        inbox,
        {"ratings/b": ratings, "feeds/9": "2::Older\n3::Three", "feeds/notes": "2::No"},
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(HadoopPath, "create_empty_file", commit_and_crash)
        ingest_new_text_files(store, str(inbox))
    write_inbox_files(
        inbox, {"ratings/c": "2::3::1\n", "feeds/-1.txt": "\ufeff3::Marked"}
    )
    ingest_new_text_files(store, str(inbox))

    expected_per_file = [
        ("\ufeff1::1::5", "bad_id", None),
        ("1::2::4", None, "Newer"),
        ("x", "missing_field", None),
    ]
    records = read_ingested_records(store).select("record", "reason", "title")
    assert_rows(
        records, [*expected_per_file, *expected_per_file, ("2::3::1", None, "Three")]
    )
    upload_statuses = store.uploads.read().select("upload_id", "status")
    assert_rows(
        upload_statuses, [(10, "ok"), (3, "empty"), (9, "ok"), (-1, "malformed")]
    )


def test_service_ingests_text_files_and_can_keep_old_recommendations(tmp_path, store):
    inbox = tmp_path / "inbox"
    options = {"text_files": True, "keep_old": True}
    with Service(
        store, str(inbox), AlsSettings(1), "200 milliseconds", **options
    ) as service:
        write_inbox_files(
            inbox, {"feeds/1": "1::One\n2::Two", "ratings/a": "10::1::5 11::2::4"}
        )
        service.catch_up()
        service.rebuild()
        write_inbox_files(inbox, {"ratings/b": "10::2::3"})
        service.catch_up()
        service.rebuild()
    recommendations = store.recommendations.read().select(
        "user_id", "movie_id", "run_id"
    )
    assert_rows(recommendations, [(10, 2, 1), (11, 1, 2)])


def test_many_small_feeds_use_fewer_tasks_than_files(spark, tmp_path, store):
    def count_launched_tasks() -> int:
        probe = spark.sparkContext.parallelize([0], 1)
        return probe.map(lambda _: TaskContext.get().taskAttemptId()).first()

    write_inbox_files(tmp_path, {f"feeds/{n}": f"{n}::Title {n}" for n in range(600)})
    tasks_before = count_launched_tasks()
    ingest_new_text_files(store, str(tmp_path))
    assert count_launched_tasks() - tasks_before < 600
    titles = store.catalog.read().select("movie_id", "title")
    assert_rows(titles, [(n, f"Title {n}") for n in range(600)])
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_listing_empty_files_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    write_inbox_files(
        tmp_path, {str(n): "x" for n in range(1000)} | {"a, b": "", "inner/c": ""}
    )
    calls = []
    original_send = GatewayClient.send_command

    def record_and_send(client, command, *args, **kwargs):
        if current_thread() is main_thread():
            calls.append(command)
        return original_send(client, command, *args, **kwargs)

    monkeypatch.setattr(GatewayClient, "send_command", record_and_send)
    assert HadoopPath(spark, str(tmp_path)).empty_files() == ["a, b"]
    assert 0 < len(calls) < 200


def test_compressed_and_plain_feeds_are_both_ingested(tmp_path, store):
    inbox = tmp_path / "in box"
    write_inbox_files(inbox, {"feeds/1.txt": "1::Plain é"})
    (inbox / "feeds/2.[a] b.gz").write_bytes(gzip.compress("2::Packed é".encode()))
    ingest_new_text_files(store, str(inbox))
    titles = store.catalog.read().select("movie_id", "title")
    assert_rows(titles, [(1, "Plain é"), (2, "Packed é")])
