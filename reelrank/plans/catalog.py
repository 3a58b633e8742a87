"""Jobs that validate catalog feeds and apply them to the catalog."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.catalog import (
    BadLinePolicy,
    coverage_gaps,
    feed_lines,
    find_duplicate_titles,
    parse_feeds,
    title_changes,
    upload_statuses,
)
from reelrank.sources.inputs import (
    compute_content_fingerprint,
    read_input,
    read_inputs,
    stream_input,
)
from reelrank.sources.table import new_label
from reelrank.streaming.runner import catch_up
from reelrank.workflows.catalog import apply_feed_files, apply_uploads
from reelrank.workflows.store import Store


def parse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feeds into numbered lines, each with a movie id and title or a rejection reason."""
    return parse_feeds(read_input(spark, data_dir, "catalog_uploads")).drop("line")


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload and report its first invalid line without modifying the catalog."""
    return upload_statuses(feed_lines(read_input(spark, data_dir, "catalog_uploads")))


def upload_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed_files: Sequence[str] = (),
) -> DataFrame:
    """Apply each upload up to its first invalid line, and return the resulting catalog.

    The UTF-8 text files in ``feed_files`` are applied the same way, as the latest uploads.
    """
    movies, uploads = read_inputs(spark, data_dir, "movies", "catalog_uploads")
    store = Store(spark, store_dir)
    store.catalog.seed(movies)
    apply_uploads(store, uploads, new_label("uploads"), BadLinePolicy.STOP)
    if feed_files:
        apply_feed_files(store, feed_files, new_label("files"), BadLinePolicy.STOP)
    return store.catalog.read().select("movie_id", "title")


def upsert_catalog_lenient(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all valid lines, skipping invalid ones, and return the change type for each movie."""
    movies, uploads = read_inputs(spark, data_dir, "movies", "catalog_uploads")
    store = Store(spark, store_dir)
    store.catalog.seed(movies)
    label = store.catalog.label_for(compute_content_fingerprint(uploads))
    apply_uploads(store, uploads, label, BadLinePolicy.SKIP)
    before = store.catalog.read(before=label)
    after = store.catalog.written(label)
    return title_changes(before, after.drop("file_no", "line_no"))


def stream_upsert_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream uploads into the catalog, rejecting an entire upload if any line is invalid."""
    store = Store(spark, store_dir)
    store.catalog.seed(read_input(spark, data_dir, "movies"))
    uploads = stream_input(spark, data_dir, "catalog_uploads")
    catch_up(
        store,
        "catalog_uploads",
        uploads,
        partial(apply_uploads, policy=BadLinePolicy.REFUSE),
    )
    return store.catalog.read().drop("file_no", "line_no")


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies that cannot be recommended because they lack a catalog entry, ratings or factors."""
    return coverage_gaps(
        *read_inputs(spark, data_dir, "rating_events", "movies", "movie_factors")
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies with duplicate titles, which split ratings across ids and make reports ambiguous."""
    return find_duplicate_titles(
        *read_inputs(spark, data_dir, "movies", "rating_events")
    )
