"""Tests for catalog feed ingestion. The malformed feeds are synthetic."""

import pytest

from reelrank.operators.catalog import BadLinePolicy
from reelrank.plans import catalog
from reelrank.sources.inputs import read_input
from reelrank.workflows.catalog import apply_feed_files, apply_uploads
from tests.compare import assert_rows
from tests.tables import uploads, write_tables

PARSE_CASES = {
    "7::Night Train: Part II, The (1990)::Drama": (
        7,
        "Night Train: Part II, The (1990)",
        None,
    ),
    "7::A::B": (7, "A", None),
    "7:::A": (7, ":A", None),
    "\r\n\t7:: A\t\n": (7, " A", None),
    "::A": (None, None, "bad_id"),
    "7 ::A": (None, None, "bad_id"),
    "  ": (None, None, "bad_id"),
    "7::::Drama": (None, None, "missing_title"),
    "7": (None, None, "missing_title"),
}


def read_titles(store):
    return store.catalog.read().select("movie_id", "title")


def test_lines_parse_after_trimming(spark, tmp_path):
    parsed_df = catalog.parse_catalog(
        spark, write_tables(tmp_path, catalog_uploads=uploads(*PARSE_CASES))
    )
    assert_rows(
        parsed_df, [(n, 1, *fields) for n, fields in enumerate(PARSE_CASES.values(), 1)]
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (BadLinePolicy.STOP, [(1, "New"), (2, "Before")]),
        (BadLinePolicy.SKIP, [(1, "New"), (2, "Before"), (3, "After")]),
        (BadLinePolicy.REFUSE, [(1, "New")]),
    ],
)
def test_uploads_follow_bad_line_policy(spark, tmp_path, store, policy, expected):
    feeds = uploads("1::Old\n1::New", "2::Before\n \n3::After", None)
    data_dir = write_tables(tmp_path, catalog_uploads=feeds)
    apply_uploads(
        store, read_input(spark, data_dir, "catalog_uploads"), "feeds", policy
    )

    assert_rows(read_titles(store), expected)
    expected_uploads = [
        (1, "ok", 2, 0, None),
        (2, "malformed", 3, 1, 2),
        (3, "empty", 0, 0, None),
    ]
    assert_rows(store.uploads.read().drop("file_no"), expected_uploads)
    assert_rows(store.rejected_titles.read().drop("file_no"), [(2, 2, "", "bad_id")])


def test_feed_files_apply_in_argument_order_after_earlier_uploads(tmp_path, store):
    feeds = {
        "z.dat": "1::Zed\n2::Été\n",
        "a b.dat": "1::Ay\r\n",
        "0.dat": "",
        "late.dat": "2::L",
    }
    for name, text in feeds.items():
        (tmp_path / name).write_bytes(text.encode())
    *early_paths, late_path = (str(tmp_path / name) for name in feeds)

    result_df = apply_feed_files(store, early_paths, "early").select(
        "file_no", "status"
    )
    assert_rows(result_df, [(1, "ok"), (2, "ok"), (3, "empty")])
    assert_rows(read_titles(store), [(1, "Ay"), (2, "Été")])

    for _ in range(2):
        assert_rows(
            apply_feed_files(store, [late_path], "late").select("file_no"), [(4,)]
        )
    assert_rows(read_titles(store), [(1, "Ay"), (2, "L")])


def test_file_listed_twice_is_applied_twice(tmp_path, store):
    feed_dir = tmp_path / "feeds"
    feed_dir.mkdir()
    (feed_dir / "a.dat").write_text("1::First")
    (feed_dir / "b [1].dat").write_text("1::Second")
    result_df = apply_feed_files(
        store, [str(feed_dir), str(feed_dir / "a.dat")], "files"
    )
    assert_rows(result_df.select("file_no", "lines"), [(1, 1), (2, 1), (3, 1)])
    assert_rows(read_titles(store), [(1, "First")])
