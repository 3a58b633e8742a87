"""Run a micro-batch handler over a stream with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.folders import short_lived_scratch
from reelrank.workflows.store import Store

# Applies one micro-batch to the store, writing under the given label.
BatchHandler = Callable[[Store, DataFrame, str], object]


def start(
    store: Store,
    name: str,
    source: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name`` with a trigger ``interval`` such as ``"10 seconds"``.

    Without ``interval``, the query processes all available data and stops. After a restart, Spark
    replays an unfinished batch with the same batch id, and tables skip already committed writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            handler(store, batch_df, f"{name}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", store.checkpoint_folder(name))
        .trigger(**trigger)
        .start()
    )


def catch_up(store: Store, name: str, source: DataFrame, handler: BatchHandler) -> None:
    """Process the stream's backlog and block until it completes."""
    start(store, name, source, handler).awaitTermination()
