"""Catalog feed ingestion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelrank.functions.frames import cached, exclude_existing, run_concurrently
from reelrank.operators.catalog import (
    BadLinePolicy,
    applicable_lines,
    feed_lines,
    latest_titles,
    upload_statuses,
)
from reelrank.sources.table import Table
from reelrank.sources.text_files import read_catalog_feeds
from reelrank.workflows.store import Store


def apply_uploads(
    store: Store,
    uploads: DataFrame,
    label: str,
    policy: BadLinePolicy = BadLinePolicy.STOP,
) -> DataFrame:
    """Upsert the uploads' titles, quarantine bad lines, and record and return new upload statuses.

    The catalog tracks the source line of each title, so it is safe to replay an upload under any
    label or to apply uploads out of order. Nothing is ever deleted.
    """
    return _upsert_catalog(store, uploads, label, policy, renumbered={})


def apply_feed_files(
    store: Store,
    paths: Sequence[str],
    label: str,
    policy: BadLinePolicy = BadLinePolicy.STOP,
) -> DataFrame:
    """Like ``apply_uploads``, for UTF-8 text files. They apply in order, after recorded uploads."""
    previous_uploads = store.uploads.read(before=label)
    last_upload_id, last_file_no = previous_uploads.selectExpr(
        "max(upload_id)", "coalesce(max(file_no), 0)"
    ).first()
    renumbered = {
        "upload_id": lit(last_upload_id).cast("bigint"),
        "file_no": col("upload_id"),
    }
    uploads = read_catalog_feeds(store.spark, paths, first_id=last_file_no + 1)
    return _upsert_catalog(store, uploads, label, policy, renumbered)


def _upsert_catalog(
    store: Store,
    uploads: DataFrame,
    label: str,
    policy: BadLinePolicy,
    renumbered: Mapping[str, Column],
) -> DataFrame:
    def append_new_upload_rows(table: Table, df: DataFrame) -> DataFrame:
        df = df.withColumns(renumbered)
        new_df = (
            exclude_existing(table.read(), df, "upload_id") if table.version() else df
        )
        return table.append(new_df, label)

    with cached(feed_lines(uploads)) as lines:
        statuses = upload_statuses(lines)
        rejected_lines = lines.filter("reason IS NOT NULL")
        titles = applicable_lines(lines, statuses, policy).withColumns(renumbered)
        return run_concurrently(
            store.spark,
            lambda: append_new_upload_rows(store.uploads, statuses),
            lambda: append_new_upload_rows(
                store.rejected_titles, rejected_lines.drop("movie_id", "title")
            ),
            lambda: store.catalog.update(
                lambda existing_df: latest_titles(existing_df, titles), label
            ),
        )[0]
