"""Tests for rating ingestion. The malformed lines are synthetic."""

import gzip
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from reelrank.errors import MalformedLinesError
from reelrank.plans import ingest
from reelrank.plans.ingest_sql import EXTENDED_LOG
from reelrank.sources.inputs import read_input
from reelrank.workflows.ratings import ingest_files, ingest_lines, load_files
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import MIDNIGHT, ONE_MICROSECOND, make_lines, read_rows, write_tables

REJECTED = (None, None, None, None)
PARSE_CASES = {
    "1::2::5::1000": (1, 2, 5, datetime(1970, 1, 1, 0, 16, 40), None),
    "1::2::5": (1, 2, 5, None, None),
    "1::2::5::junk": (1, 2, 5, None, None),
    "1::2::5::17000000000": (1, 2, 5, None, None),
    "+1::002::-9::0::extra": (1, 2, -9, datetime(1970, 1, 1), None),
    "1::2::3.5": (*REJECTED, "bad_rating"),
    "1::2:: 5": (*REJECTED, "bad_rating"),
    "1::2::5\n": (*REJECTED, "bad_rating"),
    "1::2::": (*REJECTED, "bad_rating"),
    "x::2::x": (*REJECTED, "bad_id"),
    "1:::2::5": (*REJECTED, "bad_id"),
    "2147483648::2::5": (*REJECTED, "bad_id"),
    "x::2": (*REJECTED, "missing_field"),
    None: (*REJECTED, "missing_field"),
}


@pytest.mark.parametrize("ansi", [True, False])
def test_lines_parse_strictly(spark, tmp_path, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    parsed_df = ingest.parse_ratings(
        spark, write_tables(tmp_path, rating_lines=make_lines(*PARSE_CASES))
    )
    assert_rows(
        parsed_df, [(n, *fields) for n, fields in enumerate(PARSE_CASES.values())]
    )


def test_only_unambiguous_lines_are_recovered(spark, tmp_path):
    lines = [
        "1,2,3",
        " 1::2:: 4.0\n",
        "1::2::5",
        "1::2::3.5",
        "1::2::3,5",
        "1.000::2::3",
        "1,2;3",
    ]
    data_dir = write_tables(tmp_path, rating_lines=make_lines(*lines))
    assert_rows(
        ingest.recover_rejected_lines(spark, data_dir),
        [(0, 1, 2, 3, None, "missing_field"), (1, 1, 2, 4, None, "bad_id")],
    )


def test_each_line_is_logged_or_quarantined_exactly_once(spark, odd_dir, store):
    for _ in range(2):
        ingest_lines(store, read_input(spark, odd_dir, "rating_lines"), "batch")

    lines_by_id = dict(read_rows(odd_dir, "rating_lines", "line_id", "line"))
    logged_ids = [
        line_id
        for (line_id,) in collect_rows(store.rating_log.read().select("line_id"))
    ]
    rejected_rows = store.rejected_ratings.read().collect()
    assert sorted(logged_ids + [row.line_id for row in rejected_rows]) == sorted(
        lines_by_id
    )
    assert all(
        row.reason and row.line == lines_by_id[row.line_id] for row in rejected_rows
    )


def test_strict_ingest_writes_nothing_on_malformed_line(spark, odd_dir, store):
    with pytest.raises(MalformedLinesError, match=r"\d+ with bad_id"):
        ingest_lines(
            store, read_input(spark, odd_dir, "rating_lines"), "batch", strict=True
        )
    assert not Path(store.root).exists()


def test_only_days_passing_validation_are_published(spark, tmp_path, store):
    day = timedelta(days=1)
    line_rows = [
        (1, MIDNIGHT - ONE_MICROSECOND, "1::1::1"),
        (2, MIDNIGHT, "2::2::2"),
        (3, MIDNIGHT + day - ONE_MICROSECOND, "broken"),
        (4, MIDNIGHT + day, "4::4::4"),
    ]
    ingest.validate_rating_lines(
        spark, write_tables(tmp_path, rating_lines=line_rows), store.root
    )
    assert_rows(store.rating_log.read().select("line_id"), [(1,), (4,)])


def test_batch_append_is_idempotent(spark, odd_dir, store):
    original_files = ingest.append_rating_log(spark, odd_dir, store.root).inputFiles()
    rerun_df = ingest.append_rating_log(spark, odd_dir, store.root)
    assert sorted(rerun_df.inputFiles()) == sorted(original_files)
    assert_matches_sql(rerun_df, EXTENDED_LOG, odd_dir)


def test_load_files_appends_raw_records_unchanged(tmp_path, store):
    input_dir = tmp_path / "first load"
    gzip_path = tmp_path / "second.dat.gz"
    input_dir.mkdir()
    (input_dir / "a.dat").write_bytes(
        "\ufeff1::2::3\r\n \t\n1::2::3 a\xa0b\tc\r\ufeffd".encode()
    )
    (input_dir / "b.dat").write_bytes(b"1::2::3\n")
    (input_dir / "c.dat").write_bytes(b"")
    gzip_path.write_bytes(gzip.compress(b"e\x0cf\n"))

    load_files(store, [str(input_dir)], "first")
    load_files(store, [str(gzip_path)], "second")

    records = [
        "\ufeff1::2::3",
        "1::2::3",
        "a\xa0b",
        "c",
        "\ufeffd",
        "1::2::3",
        "e\x0cf",
    ]
    assert_rows(store.raw_log.read(), [(record,) for record in records])


def test_byte_order_mark_is_preserved_once_across_file_splits(
    tmp_path, store, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 200})
    records = ["\ufeff0", *map(str, range(1, 300))]
    (tmp_path / "long.dat").write_bytes("\n".join(records).encode())
    assert_rows(load_files(store, [str(tmp_path / "long.dat")], "long"), zip(records))


def test_ingest_files_writes_parsed_rows_to_rating_log(tmp_path, store):
    (tmp_path / "ratings.dat").write_text("1::2::5 3::4::1\nbroken\n")
    with pytest.raises(MalformedLinesError):
        ingest_files(store, [str(tmp_path / "ratings.dat")], "load", strict=True)
    assert not Path(store.root).exists()

    ingest_files(store, [str(tmp_path / "ratings.dat")], "load")
    logged_df = store.rating_log.read().select("user_id", "movie_id", "rating")
    assert_rows(logged_df, [(1, 2, 5), (3, 4, 1)])
    assert_rows(store.rejected_ratings.read().select("line"), [("broken",)])
