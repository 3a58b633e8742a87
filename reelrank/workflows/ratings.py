"""Ratings ingestion."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from reelrank.errors import MalformedLinesError
from reelrank.functions.frames import (
    PAIR_KEYS,
    exclude_existing,
    run_concurrently,
    union_all,
)
from reelrank.functions.skew import Skew
from reelrank.operators.rating_lines import (
    REJECTION_REASONS,
    validate_deliveries,
    get_rejected_lines,
    get_valid_events,
    with_delivery_day,
)
from reelrank.operators.ratings import latest_ratings
from reelrank.sources.table import Table, new_label, replace_by_key
from reelrank.sources.text_files import read_rating_records
from reelrank.workflows.store import Store

# Template for the sequential labels assigned to unlabelled loads.
LOAD_LABEL_TEMPLATE = "_load-{}"

DELIVERIES_SCHEMA = (
    f"day DATE, lines BIGINT, {', '.join(f'{reason} BIGINT' for reason in REJECTION_REASONS)}, "
    "first_bad_line_id BIGINT, accepted BOOLEAN"
)


def load_files(store: Store, paths: Sequence[str], label: str) -> DataFrame:
    """Append records from ratings files to the raw log without validation, and return them."""
    return store.raw_log.append(read_rating_records(store.spark, paths), label)


def ingest_files(
    store: Store, paths: Sequence[str], label: str, strict: bool = False
) -> None:
    """Load ratings files into the raw log and ingest their records with the current timestamp."""
    if strict:
        _require_valid(read_rating_records(store.spark, paths).toDF("line"))
    ingest_records(store, load_files(store, paths, label), label)


def ingest_records(store: Store, records: DataFrame, label: str) -> None:
    """Ingest records from ratings files as lines, with ``received_at`` set to the current time."""
    lines = records.selectExpr(
        "record", "record AS line", "current_timestamp() AS received_at"
    )
    ingest_lines(store, lines, label)


def ingest_lines(
    store: Store, lines: DataFrame, label: str | None = None, strict: bool = False
) -> None:
    """Append valid lines to the rating log and quarantine invalid lines with a rejection reason.

    By passing a ``label``, the caller guarantees that no other labelled batch contains these lines,
    as with streaming micro-batches. Unlabelled lines may overlap any part of the stream and are
    deduplicated against the store.

    Raises:
        MalformedLinesError: If ``strict`` is set and any line is invalid. Nothing is written.
    """
    if strict:
        _require_valid(lines)
    run_concurrently(
        store.spark,
        lambda: _append_idempotent(store.rating_log, get_valid_events(lines), label),
        lambda: _append_idempotent(
            store.rejected_ratings, get_rejected_lines(lines), label
        ),
    )


def publish_valid_deliveries(store: Store, lines: DataFrame) -> DataFrame:
    """Append new events from days with no malformed lines, and return each day's status."""
    deliveries = store.table(
        "deliveries", DELIVERIES_SCHEMA, merge=replace_by_key("day")
    )
    statuses = deliveries.append(validate_deliveries(lines), new_label("verdicts"))
    accepted_lines = with_delivery_day(lines).join(
        statuses.filter("accepted"), "day", "semi"
    )
    _append_idempotent(
        store.rating_log, get_valid_events(accepted_lines.drop("day")), label=None
    )
    return statuses


def merge_ratings(store: Store, ratings: DataFrame) -> None:
    """Upsert timestamped ``ratings``, rewriting the table with the latest rating for each pair.

    The merge is idempotent, so it needs no label.
    """
    pair_skew = Skew.of(union_all(store.ratings.read(), ratings), PAIR_KEYS)
    store.ratings.update(
        lambda existing_df: latest_ratings(
            pair_skew.gather(union_all(existing_df, ratings))
        ),
        size=pair_skew.size,
    )


def _append_idempotent(table: Table, df: DataFrame, label: str | None) -> None:
    """Append rows, skipping those whose ``line_id`` was already ingested.

    An unlabelled load is deduplicated against the whole table, and a labelled batch only against
    earlier unlabelled loads.
    """
    load_labels = list(takewhile(table.has, map(LOAD_LABEL_TEMPLATE.format, count())))
    if label is None:
        new_df = (
            exclude_existing(table.read(), df, "line_id") if table.version() else df
        )
        if not (load_labels and new_df.isEmpty()):
            table.append(new_df, LOAD_LABEL_TEMPLATE.format(len(load_labels)))
    elif load_labels and "line_id" in df.columns:
        table.append(
            exclude_existing(_read_loaded_rows(table, load_labels), df, "line_id"),
            label,
        )
    else:
        table.append(df, label)


def _read_loaded_rows(table: Table, load_labels: list[str]) -> DataFrame:
    """Read the given loads, or the whole table if they were rewritten and their files removed."""
    try:
        return table.written(*load_labels)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return table.read()


def _require_valid(lines: DataFrame) -> None:
    if rejection_counts := sorted(
        get_rejected_lines(lines).groupBy("reason").count().collect()
    ):
        summary = ", ".join(
            f"{count} with {reason}" for reason, count in rejection_counts
        )
        raise MalformedLinesError(f"Some rating lines do not parse: {summary}.")
