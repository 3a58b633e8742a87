"""Rating stream metrics: daily volume, charts, sessions and model drift."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelrank.functions.expressions import EVENT_TIME, LIKED, MICROS_PER_HOUR, utc_day
from reelrank.functions.frames import PAIR_KEYS, aggregate, by_side, union_all
from reelrank.functions.pruning import Spans, covering_spans, span_predicate
from reelrank.operators.activity import (
    CHART_DAYS,
    join_sessions,
    sessionize,
    weekly_charts,
)
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.recommend import DEFAULT_TOP_K, with_scores
from reelrank.sources.table import Table, sum_by_key, replace_by_key
from reelrank.workflows.store import Store

IS_LATE = f"unix_micros(received_at) - unix_micros(rated_at) > {MICROS_PER_HOUR}L"

DRIFT_AGGREGATIONS = {
    "events": "count(*)",
    "unknown_user": "count_if(unknown = 'user')",
    "unknown_movie": "count_if(unknown = 'movie')",
    "scored": "count(score)",
    "squared_error": "sum(pow(score - rating, 2))",
}


def get_daily_counts_table(store: Store) -> Table:
    return store.table(
        "daily_counts",
        "day DATE, ratings BIGINT, users BIGINT, rated_movies BIGINT, late BIGINT",
        merge=replace_by_key("day"),
    )


def count_days(store: Store, events: DataFrame, label: str) -> None:
    """Recompute the daily counts for each UTC event date in the batch.

    Each day's active users and movies are kept as state, as exact distinct counts require them.
    """
    key_cols = ["day", "side", "id"]
    activity_table = store.table(
        "daily_activity",
        "day DATE, side STRING, id BIGINT, events BIGINT, late BIGINT",
        merge=sum_by_key(*key_cols),
        sort_by=["day"],
    )
    dated_df = events.selectExpr(
        *PAIR_KEYS, f"{utc_day(EVENT_TIME)} AS day", f"{IS_LATE} AS is_late"
    )
    by_side_df = by_side(dated_df, "day", "is_late")
    new_activity = activity_table.append(
        aggregate(by_side_df, key_cols, events="count(*)", late="count_if(is_late)"),
        label,
    )
    counts = aggregate(
        activity_table.read().filter(
            _date_span_predicate("day", _get_day_spans(new_activity))
        ),
        ["day"],
        ratings="sum(IF(side = 'user', events, 0))",
        users="count_if(side = 'user')",
        rated_movies="count_if(side = 'movie')",
        late="sum(IF(side = 'user', late, 0))",
    )
    get_daily_counts_table(store).append(counts, label)


def get_charts_table(store: Store) -> Table:
    return store.table(
        "charts",
        "window_start DATE, rank INT, movie_id BIGINT, title STRING, likes BIGINT",
        merge=replace_by_key("window_start"),
    )


@dataclass(frozen=True)
class ChartUpdater:
    """Recomputes the top-k chart for every window that contains a like from the batch."""

    movies: DataFrame
    k: int = DEFAULT_TOP_K

    def __call__(self, store: Store, events: DataFrame, label: str) -> None:
        likes_table = store.table(
            "daily_likes",
            "day DATE, user_id BIGINT, movie_id BIGINT",
            merge=union_all,
            sort_by=["day"],
        )
        batch_likes = events.filter(LIKED).selectExpr(
            f"{utc_day(EVENT_TIME)} AS day", *PAIR_KEYS
        )
        new_likes = likes_table.append(batch_likes.distinct(), label)
        spans = _get_day_spans(new_likes)
        padding_days = CHART_DAYS - 1
        window_likes = likes_table.read().filter(
            _date_span_predicate("day", spans, before=padding_days, after=padding_days)
        )
        charts = weekly_charts(window_likes, self.movies, self.k)
        get_charts_table(store).append(
            charts.filter(
                _date_span_predicate("window_start", spans, before=padding_days)
            ),
            label,
        )


def track_sessions(store: Store, events: DataFrame, label: str) -> None:
    """Append the batch's sessions. The table merges them with overlapping or adjacent ones."""
    _get_sessions_table(store).append(sessionize(events), label)


def read_sessions(store: Store) -> DataFrame:
    sessions = _get_sessions_table(store).read()
    return sessions.selectExpr(
        "* EXCEPT (movie_ids)", "CAST(size(movie_ids) AS BIGINT) AS movies"
    )


@dataclass(frozen=True)
class DriftMonitor:
    """Accumulates each batch's prediction errors and model coverage gaps by arrival date."""

    model: FactorModel

    def __call__(self, store: Store, events: DataFrame, label: str) -> None:
        dated_df = events.selectExpr(
            *PAIR_KEYS, "rating", f"{utc_day('received_at')} AS day"
        )
        daily_totals = aggregate(
            with_scores(dated_df, self.model), ["day"], **DRIFT_AGGREGATIONS
        )
        _get_drift_table(store).append(daily_totals, label)


def read_drift_metrics(store: Store) -> DataFrame:
    daily_totals = _get_drift_table(store).read()
    return daily_totals.selectExpr(
        "* EXCEPT (squared_error)", "sqrt(try_divide(squared_error, scored)) AS rmse"
    )


def _get_sessions_table(store: Store) -> Table:
    return store.table(
        "sessions",
        "user_id BIGINT, first_time TIMESTAMP, last_time TIMESTAMP, events BIGINT, "
        "movie_ids ARRAY<BIGINT>",
        merge=join_sessions,
    )


def _get_drift_table(store: Store) -> Table:
    return store.table(
        "model_drift",
        "day DATE, events BIGINT, unknown_user BIGINT, unknown_movie BIGINT, scored BIGINT, "
        "squared_error DOUBLE",
        merge=sum_by_key("day"),
    )


def _get_day_spans(df: DataFrame) -> Spans:
    return covering_spans(df, "unix_date(day)")


def _date_span_predicate(
    column: str, spans: Spans, before: int = 0, after: int = 0
) -> str:
    return span_predicate(
        column, spans, before, after, literal="date_from_unix_date({})"
    )
