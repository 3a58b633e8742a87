"""Jobs that derive the ratings table and training data from the rating log."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.ratings import (
    find_rating_mismatches,
    collect_rated_movies,
    build_rating_history,
    select_timestamped_ratings,
    with_training_values,
)
from reelrank.sources.inputs import read_input, read_inputs, stream_input
from reelrank.streaming.runner import catch_up
from reelrank.streaming.upkeep import upsert_events
from reelrank.workflows.ratings import merge_ratings
from reelrank.workflows.store import Store


def upsert_ratings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest logged rating per user-movie pair, leaving other pairs unchanged."""
    store = Store(spark, store_dir)
    store.ratings.seed(read_input(spark, data_dir, "stored_ratings"))
    merge_ratings(
        store, select_timestamped_ratings(read_input(spark, data_dir, "rating_events"))
    )
    return store.ratings.read().drop("event_time")


def stream_upsert_ratings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert streamed events into the ratings table. Late events never overwrite newer ones."""
    store = Store(spark, store_dir)
    catch_up(
        store, "ratings", stream_input(spark, data_dir, "rating_events"), upsert_events
    )
    return store.ratings.read()


def reconcile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ratings table against the log for missing, extra, outdated or conflicting rows."""
    return find_rating_mismatches(
        *read_inputs(spark, data_dir, "rating_events", "stored_ratings")
    )


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user-movie pair's rating history with validity intervals (SCD Type 2)."""
    return build_rating_history(read_input(spark, data_dir, "rating_events"))


def rated_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated movies, which must be excluded from their recommendations."""
    return collect_rated_movies(read_input(spark, data_dir, "rating_events"))


def training_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's training values for explicit and implicit feedback."""
    return with_training_values(read_input(spark, data_dir, "rating_events"))
