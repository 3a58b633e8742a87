"""Jobs that ingest raw rating lines into the typed rating log."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.rating_lines import (
    parse_lines,
    recover_events,
    get_rejected_lines,
)
from reelrank.sources.inputs import read_input, read_inputs, stream_input
from reelrank.streaming.runner import catch_up
from reelrank.workflows.ratings import ingest_lines, publish_valid_deliveries
from reelrank.workflows.store import Store


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line and return its typed fields or its rejection reason."""
    return parse_lines(read_input(spark, data_dir, "rating_lines")).drop(
        "received_at", "line"
    )


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover ratings from lines that were rejected only for formatting errors."""
    events = recover_events(
        get_rejected_lines(read_input(spark, data_dir, "rating_lines"))
    )
    return events.select(
        "line_id", "user_id", "movie_id", "rating", "rated_at", "rejected_as"
    )


def validate_rating_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write days with no parse errors to the rating log and return daily validation results."""
    lines = read_input(spark, data_dir, "rating_lines")
    return publish_valid_deliveries(Store(spark, store_dir), lines)


def append_rating_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines that are not yet in the rating log and return the full log."""
    events, lines = read_inputs(spark, data_dir, "rating_events", "rating_lines")
    store = Store(spark, store_dir)
    store.rating_log.seed(events)
    ingest_lines(store, lines)
    return store.rating_log.read().drop("line_id", "record")


def ingest_rating_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream raw lines into the rating log, quarantine invalid lines, and return the log."""
    store = Store(spark, store_dir)
    catch_up(
        store,
        "rating_lines",
        stream_input(spark, data_dir, "rating_lines"),
        ingest_lines,
    )
    return store.rating_log.read().drop("record")
