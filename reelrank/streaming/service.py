"""Long-running service for streaming ingestion, lookups and periodic rebuilds."""

import logging
from contextlib import ExitStack
from threading import Event
from time import monotonic

from pyspark.sql import Row
from pyspark.sql.streaming import StreamingQuery

from reelrank.errors import NoRatingsError
from reelrank.models.settings import AlsSettings
from reelrank.sources.inputs import stream_input
from reelrank.sources.text_files import many_small_files
from reelrank.streaming import runner
from reelrank.streaming.lookups import answer_lookups
from reelrank.streaming.text_intake import create_text_streams
from reelrank.workflows.build import build
from reelrank.workflows.catalog import apply_uploads
from reelrank.workflows.ratings import ingest_lines
from reelrank.workflows.store import Store

logger = logging.getLogger(__name__)

HEALTH_CHECK_SECONDS = 1

HANDLERS = {
    "rating_lines": ingest_lines,
    "catalog_uploads": apply_uploads,
    "lookup_requests": answer_lookups,
}


class Service:
    """Ingests ratings and catalog feeds and serves lookups while recommendations are rebuilt.

    As a context manager, runs three streaming queries over the input tables in ``inbox_dir``.
    Rebuilds do not block them: each table has a single writer, a rebuild reads snapshots of the
    log and catalog taken at its start, and a lookup sees the recommendations as of exactly one run.

    With ``text_files``, ratings and feeds are read from text files (see ``text_intake``) instead
    of tables. With ``keep_old``, a rebuild upserts its recommendations and deletes nothing.
    """

    def __init__(
        self,
        store: Store,
        inbox_dir: str,
        settings: AlsSettings = AlsSettings(),
        poll_every: str = "10 seconds",
        *,
        text_files: bool = False,
        keep_old: bool = False,
    ):
        self.store, self.inbox_dir = store, inbox_dir
        self.settings = settings
        self.poll_every = poll_every
        self.text_files = text_files
        self.keep_old = keep_old
        self._streams: list[StreamingQuery] = []
        self._session_settings = ExitStack()

    def __enter__(self) -> "Service":
        spark = self.store.spark
        inbox_dir = self.inbox_dir
        streams = create_text_streams(spark, inbox_dir) if self.text_files else {}
        for name in ["lookup_requests"] if self.text_files else HANDLERS:
            streams[name] = (
                stream_input(spark, inbox_dir, name, must_exist=False),
                HANDLERS[name],
            )
        try:
            if self.text_files:
                self._session_settings.enter_context(many_small_files(spark))
            for name, (source_df, handler) in streams.items():
                query = runner.start(
                    self.store, name, source_df, handler, self.poll_every
                )
                self._streams.append(query)
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_exc_info) -> None:
        with self._session_settings:
            while self._streams:
                self._streams.pop().stop()

    def catch_up(self) -> None:
        """Block until all available data in the inbox has been processed."""
        for query in self._streams:
            query.processAllAvailable()

    def rebuild(self) -> Row | None:
        """Rebuild the recommendations. Return the run's counts, or None if there are no ratings."""
        events = self.store.rating_log.read()
        movies = self.store.catalog.read()
        try:
            return build(
                self.store, events, movies, self.settings, keep_old=self.keep_old
            )
        except NoRatingsError:
            logger.warning("Skipping a rebuild: no ratings have arrived yet.")
            return None

    def run(self, rebuild_interval_seconds: float, stop_event: Event) -> None:
        """Periodically rebuild if the log or catalog has changed, until ``stop_event`` is set.

        Streaming query failures are raised without waiting for the next rebuild.
        """
        last_versions = None
        next_rebuild_at = monotonic() + rebuild_interval_seconds
        while not stop_event.wait(min(HEALTH_CHECK_SECONDS, rebuild_interval_seconds)):
            for query in self._streams:
                if error := query.exception():
                    raise error
            if monotonic() < next_rebuild_at:
                continue
            input_versions = (
                self.store.rating_log.version(),
                self.store.catalog.version(),
            )
            if input_versions != last_versions:
                self.rebuild()
            last_versions = input_versions
            next_rebuild_at = monotonic() + rebuild_interval_seconds
