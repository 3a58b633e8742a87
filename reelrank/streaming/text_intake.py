"""Streaming ingestion of ratings and catalog feeds from text files in an inbox directory.

Ratings files go in ``ratings`` and can have any name. Feeds go in ``feeds`` and are named by upload
id, e.g. ``17.txt``; they take effect in upload id order, regardless of arrival order.
A file must be fully written before it gets its final name, and each file name is ingested once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.frames import cached, run_concurrently, union_all
from reelrank.operators.catalog import with_titles
from reelrank.sources.text_files import (
    many_small_files,
    extract_uploads,
    extract_rating_records,
    stream_feed_files,
    stream_rating_files,
)
from reelrank.streaming.runner import BatchHandler, catch_up
from reelrank.workflows.catalog import apply_uploads
from reelrank.workflows.ratings import ingest_records
from reelrank.workflows.store import Store


def create_text_streams(
    spark: SparkSession, inbox_dir: str
) -> dict[str, tuple[DataFrame, BatchHandler]]:
    """Return the source and batch handler of the ratings and feed streams, keyed by stream name."""

    def process_ratings_batch(store: Store, lines: DataFrame, label: str) -> None:
        with cached(extract_rating_records(lines)) as records:
            ingest_records(store, records, label)

    def process_feeds_batch(store: Store, files: DataFrame, label: str) -> None:
        apply_uploads(store, extract_uploads(files, inbox_dir), label)

    return {
        "rating_files": (stream_rating_files(spark, inbox_dir), process_ratings_batch),
        "feed_files": (stream_feed_files(spark, inbox_dir), process_feeds_batch),
    }


def ingest_new_text_files(store: Store, inbox_dir: str) -> None:
    """Ingest the files that have arrived since the last call, then stop."""
    streams = create_text_streams(store.spark, inbox_dir).items()
    tasks = (partial(catch_up, store, name, *stream) for name, stream in streams)
    with many_small_files(store.spark):
        run_concurrently(store.spark, *tasks)


def read_ingested_records(store: Store) -> DataFrame:
    """Return every ``record`` ingested from a file.

    Valid records have their parsed fields and current ``title``; rejected ones have a ``reason``.
    """
    valid_df = with_titles(
        store.rating_log.read().filter("record IS NOT NULL"), store.catalog.read()
    )
    rejected_df = store.rejected_ratings.read().filter("line_id IS NULL")
    return union_all(valid_df, rejected_df.withColumnRenamed("line", "record")).select(
        "record", "user_id", "movie_id", "rating", "rated_at", "reason", "title"
    )
