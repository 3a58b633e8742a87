"""Streaming handlers that serve lookup requests and track the resulting conversions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelrank.functions.frames import exclude_existing, run_concurrently, union_all
from reelrank.functions.pruning import (
    user_pruning_predicate,
    covering_spans,
    span_predicate,
)
from reelrank.functions.skew import join_skewed, estimate_size
from reelrank.operators.activity import conversions, attribution_hours, with_hour
from reelrank.operators.reports import (
    DOCUMENT_SCHEMA,
    get_requested_users,
    build_user_reports,
    with_status,
)
from reelrank.sources.schemas import INPUT_SCHEMAS
from reelrank.sources.table import Table, replace_by_key
from reelrank.workflows.store import Store


def get_statuses_table(store: Store) -> Table:
    return store.table(
        "lookup_statuses",
        "request_id BIGINT, user_id BIGINT, status STRING, rated BIGINT, recommended BIGINT",
        merge=union_all,
    )


@dataclass(frozen=True)
class StatusChecker:
    """Records, once per request, whether it can be served.

    Attributes:
        lengths: Output of ``compute_list_lengths`` for all users, stored range-partitioned by user.
    """

    lengths: DataFrame

    def __call__(self, store: Store, requests: DataFrame, label: str) -> None:
        statuses = get_statuses_table(store)
        pruned_lengths = self.lengths.filter(user_pruning_predicate(requests))
        statuses.append(
            with_status(_filter_new_requests(statuses, requests), pruned_lengths), label
        )


def answer_lookups(store: Store, requests: DataFrame, label: str) -> None:
    """Serve new requests from a snapshot of the store's tables at the start of the batch.

    Each batch stores one response per user, regardless of how many requests that user has.
    """
    lookups, responses = _get_answer_tables(store)
    batch_expr = f"'{label}' AS batch"
    new_requests = lookups.append(
        _filter_new_requests(lookups, requests).selectExpr("*", batch_expr), label
    )
    user_filter = user_pruning_predicate(new_requests)
    pruned_dfs = (
        table.read().filter(user_filter)
        for table in (store.ratings, store.recommendations)
    )
    reports = build_user_reports(
        *pruned_dfs,
        store.catalog.read(),
        get_requested_users(new_requests),
        with_run=True,
    )
    responses.append(reports.selectExpr("*", batch_expr), label)


def read_answered_requests(store: Store) -> DataFrame:
    """Return each answered request with its response and the ``run_id`` of its recommendations."""
    requests, responses = (table.read() for table in _get_answer_tables(store))
    response_size = estimate_size(
        responses, "array_size(rated) + array_size(recommended)"
    )
    size = response_size + estimate_size(requests)
    joined_df = join_skewed(
        requests, responses, ["batch", "user_id"], "left", size=size
    )
    return joined_df.filter("user_id IS NULL OR status IS NOT NULL").selectExpr(
        "request_id",
        "user_id",
        "coalesce(status, 'bad_request') AS status",
        "message",
        "run_id",
        "rated",
        "recommended",
    )


def get_conversions_table(store: Store) -> Table:
    return store.table(
        "lookup_conversions",
        "request_id BIGINT, user_id BIGINT, ratings_after BIGINT, recommended_after BIGINT",
        merge=replace_by_key("request_id"),
    )


@dataclass(frozen=True)
class ConversionTracker:
    """Counts the ratings that follow each lookup, given the union of both streams.

    Either side may arrive first, so both are persisted. Each batch computes counts for its own
    lookups and for earlier ones that its ratings may be attributed to, reading only the affected
    hours and users. For best performance, store ``recommendations`` range-partitioned by user.
    """

    recommendations: DataFrame

    def __call__(self, store: Store, batch_df: DataFrame, label: str) -> None:
        lookups, ratings = (
            store.table(
                name, f"hour BIGINT, {columns}", merge=union_all, sort_by=["hour"]
            )
            for name, columns in (
                ("hourly_lookups", INPUT_SCHEMAS["lookup_requests"]),
                (
                    "hourly_ratings",
                    "user_id BIGINT, movie_id BIGINT, received_at TIMESTAMP",
                ),
            )
        )
        lookups_df = with_hour(
            batch_df.dropna(subset=["request_id", "user_id"]), "requested_at"
        )
        ratings_df = with_hour(batch_df.filter("request_id IS NULL"), "received_at")
        new_lookups, new_ratings = run_concurrently(
            store.spark,
            lambda: lookups.append(lookups_df, label),
            lambda: ratings.append(ratings_df, label),
        )

        new_events = union_all(new_lookups, new_ratings)
        hour_spans, user_filter = run_concurrently(
            store.spark,
            lambda: covering_spans(new_events, "hour"),
            lambda: user_pruning_predicate(new_events),
        )
        scan_filter = f"({span_predicate('hour', hour_spans, before=1, after=1)}) AND ({user_filter})"
        prior_lookups = lookups.read(before=label).filter(scan_filter)
        affected_lookups = join_skewed(
            prior_lookups, attribution_hours(new_ratings), ["user_id", "hour"], "semi"
        )
        counts = conversions(
            union_all(new_lookups, affected_lookups),
            ratings.read().filter(scan_filter),
            self.recommendations.filter(user_filter),
        )
        get_conversions_table(store).append(counts, label)


def _filter_new_requests(table: Table, requests: DataFrame) -> DataFrame:
    """Return deduplicated requests that are not yet in the table.

    Assumes that rows with the same request id are identical.
    """
    existing_df = table.read()
    columns = [name for name in requests.columns if name in existing_df.columns]
    return exclude_existing(
        existing_df, requests.select(columns), "request_id"
    ).distinct()


def _get_answer_tables(store: Store) -> tuple[Table, Table]:
    lookups = store.table(
        "lookups", f"batch STRING, {INPUT_SCHEMAS['lookup_requests']}", merge=union_all
    )
    responses = store.table(
        "lookup_responses",
        "batch STRING, user_id BIGINT, status STRING, message STRING, run_id BIGINT, "
        + DOCUMENT_SCHEMA,
    )
    return lookups, responses
