from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelrank.models.settings import AlsSettings
from reelrank.plans.training import train_explicit
from reelrank.plans.upkeep import purge_inactive_users
from reelrank.sources.folders import HadoopPath
from reelrank.workflows.build import load_model
from tests.compare import assert_rows
from tests.tables import MIDNIGHT, ONE_MICROSECOND, write_tables

CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
BEFORE_CUTOFF = CUTOFF - ONE_MICROSECOND

# User 1 is active in rating_events and user 7 in rating_lines; users 2 and 3 are inactive.
TABLES = {
    "rating_events": [(1, 1, 5, None, CUTOFF), (7, 1, 5, None, BEFORE_CUTOFF)]
    + [(2, 1, 5, MIDNIGHT, BEFORE_CUTOFF)] * 2,
    "rating_lines": [
        (1, CUTOFF, "+007::1::5"),
        (2, CUTOFF, "2::1::4.5"),
        (3, BEFORE_CUTOFF, "3::1::5"),
    ],
    "stored_ratings": [(7, 1, 5), (2, 1, 5)],
    "stored_recommendations": [(3, 1, 4, 1, BEFORE_CUTOFF)],
    "user_factors": [(1, [0.5] * 10), (2, [0.5] * 10)],
    "lookup_requests": [(1, 3, MIDNIGHT), (2, None, MIDNIGHT)],
}


def test_restarted_purge_removes_inactive_users_from_all_files(
    spark, tmp_path, store, monkeypatch
):
    data_dir = write_tables(tmp_path, **TABLES)
    commit = HadoopPath.create_empty_file
    allowed_commits = [1, 2]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            HadoopPath,
            "create_empty_file",
            lambda marker: allowed_commits.pop() and commit(marker),
        )
        purge_inactive_users(spark, data_dir, store.root)

    assert_rows(
        purge_inactive_users(spark, data_dir, store.root),
        [
            *(("rating_events", *row) for row in [(1, 0, 1), (7, 0, 1), (2, 2, 0)]),
            *(("stored_ratings", *row) for row in [(7, 0, 1), (2, 1, 0)]),
            *(("user_factors", *row) for row in [(1, 0, 1), (2, 1, 0)]),
            ("stored_recommendations", 3, 1, 0),
            ("lookup_requests", 3, 1, 0),
        ],
    )
    arrow_tables = map(pq.read_table, Path(store.root).rglob("*.parquet"))
    assert {
        user for table in arrow_tables for user in table["user_id"].to_pylist()
    } == {1, 7, None}


def test_purge_on_existing_store_purges_model_and_warns(spark, tmp_path, store, caplog):
    data_dir = write_tables(tmp_path, **TABLES)
    train_explicit(spark, data_dir, store.root, AlsSettings(iterations=1))
    purge_inactive_users(spark, data_dir, store.root)
    model = load_model(store).by_side().select("side", "id")
    assert_rows(model, [("user", 1), ("user", 7), ("movie", 1)])
    assert f"delete folders 1 to 1 of {store.user_factors.path}" in caplog.text
