"""Data retention: purging inactive users."""

import logging
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from reelrank.functions.frames import aggregate, run_concurrently, union_all
from reelrank.functions.skew import join_skewed
from reelrank.models.evaluation import split_by_arrival
from reelrank.sources.folders import materialize
from reelrank.sources.inputs import compute_content_fingerprint
from reelrank.sources.table import Table
from reelrank.workflows.build import load_model
from reelrank.workflows.store import Store

logger = logging.getLogger(__name__)


def get_user_data_tables(store: Store) -> dict[str, Table]:
    """Return the tables to purge, keyed by the name of the input table that seeds each one."""
    return {
        "rating_events": store.rating_log,
        "stored_ratings": store.ratings,
        "stored_recommendations": store.recommendations,
        "user_factors": store.user_factors,
        "lookup_requests": store.access_log,
    }


def purge_inactive(
    store: Store,
    seed_tables: Mapping[str, DataFrame],
    incoming_events: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Purge users with no logged or incoming rating received at or after the cutoff.

    Returns ``removed`` and ``kept`` row counts per ``table_name`` and user. Rows with a null user
    id are retained. Each table is updated in one commit, and a retry purges the remaining tables.

    A table that was never written is initialized from ``seed_tables``. Its first version is already
    purged, so removed rows never reach the store. Earlier versions of a table are no longer served
    to readers, but files from other runs are never deleted, so a warning lists them for cleanup.
    """
    ratings = union_all(
        seed_tables["rating_events"], store.rating_log.read(), incoming_events
    )
    recent_ratings = split_by_arrival(ratings, cutoff)[1]
    active_users = materialize(
        recent_ratings.selectExpr("user_id", "true AS is_active").distinct(), "active"
    )
    purge_id = f"purge-{compute_content_fingerprint(active_users)}"

    def purge_table(name: str, table: Table) -> DataFrame:
        label = table.label_for(purge_id)
        version = table.version(before=label)
        source_df = before_df = (
            table.read(before=label) if version else seed_tables[name]
        )
        if table is store.user_factors:
            # Write movie factors under the same label so the purged model becomes the current one.
            with suppress(FileNotFoundError):
                model = load_model(store)
                store.movie_factors.replace(model.movies, label)
                source_df = model.users
        flagged_df = join_skewed(source_df, active_users, ["user_id"], "left")
        after_df = table.replace(
            flagged_df.filter("is_active OR user_id IS NULL"), label, version
        )
        if version:
            logger.warning(
                "To finish erasing, delete folders 1 to %d of %s.", version, table.path
            )
        combined_df = union_all(
            before_df.select("user_id"), after_df.selectExpr("user_id", "true AS stays")
        )
        return aggregate(
            combined_df.dropna(subset="user_id").selectExpr(
                f"'{name}' AS table_name", "*"
            ),
            ["table_name", "user_id"],
            removed="count_if(stays IS NULL) - count(stays)",
            kept="count(stays)",
        )

    tasks = (
        partial(purge_table, *entry) for entry in get_user_data_tables(store).items()
    )
    return union_all(*run_concurrently(store.spark, *tasks))
