"""Training models and building the recommendations."""

import logging

from pyspark.sql import DataFrame, Row

from reelrank.errors import NoRatingsError
from reelrank.functions.expressions import EVENT_TIME
from reelrank.functions.frames import (
    PAIR_KEYS,
    run_concurrently,
    repartition_by_key,
    union_all,
)
from reelrank.functions.skew import estimate_size
from reelrank.models import als
from reelrank.models.settings import AlsSettings
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.profiles import compute_input_counts
from reelrank.operators.recommend import DEFAULT_TOP_K, recommend_top_k
from reelrank.operators.stored_lists import to_run_rows, upsert_recommendations
from reelrank.sources.folders import materialize, short_lived_scratch
from reelrank.sources.table import new_label
from reelrank.workflows.ratings import merge_ratings
from reelrank.workflows.store import Store

logger = logging.getLogger(__name__)

LATEST_RATING_EXPR = f"max(struct({EVENT_TIME} AS event_time, rating))"


def build(
    store: Store,
    events: DataFrame,
    movies: DataFrame,
    settings: AlsSettings = AlsSettings(),
    label: str | None = None,
    *,
    keep_old: bool = False,
    k: int = DEFAULT_TOP_K,
) -> Row:
    """Train on ``events``, store each user's top-k unrated ``movies`` and return the run's counts.

    Events are aggregated once. The recommendations are committed last, after the run is recorded,
    the model is saved and the ratings table is updated. ``label`` is the idempotency key: the build
    is skipped only if it matches the latest commit to the recommendations table. Without a label,
    the last run is resumed if it never committed its recommendations; otherwise a new run starts.
    With ``keep_old``, rows from earlier runs are retained unless the same user-movie pair is
    recommended again.

    Raises:
        NoRatingsError: If there are no events, in which case no run is recorded.
    """
    label = (
        store.recommendations.label_for(label)
        if label
        else _get_or_create_run_label(store)
    )
    if store.recommendations.has(label):
        return store.runs.written(label).first()

    with short_lived_scratch():
        pairs = als.pair_table(events, settings, latest=LATEST_RATING_EXPR)
        require_ratings(pairs)
        run, _, model = run_concurrently(
            store.spark,
            lambda: _record_run(store, pairs, movies, label),
            lambda: merge_ratings(store, pairs.select(*PAIR_KEYS, "latest.*")),
            lambda: als.fit_pairs(pairs, [settings]),
        )
        rated_pairs = repartition_by_key(pairs, "user_id", size=estimate_size(pairs))
        recommendations = to_run_rows(
            recommend_top_k(model, movies, rated_pairs, k), run["run_id"]
        )
        publish_model(store, model, recommendations, label, keep_old)
    return run


def publish_model(
    store: Store, model: FactorModel, rows: DataFrame, label: str, keep_old: bool
) -> None:
    """Publish a model and its recommendations atomically.

    Both become visible when the recommendations are committed.
    """
    _, rows = run_concurrently(
        store.spark,
        lambda: save_model(store, model, label),
        lambda: materialize(rows, "lists"),
    )
    publish_lists(store, rows, label, keep_old)


def publish_lists(
    store: Store, rows: DataFrame, label: str, keep_old: bool
) -> DataFrame:
    """Atomically commit a run's materialized rows and return the table snapshot as of that run."""
    size = estimate_size(rows)
    if keep_old:
        size += estimate_size(store.recommendations.read())
        return store.recommendations.update(
            lambda existing_df: upsert_recommendations(existing_df, rows), label, size
        )
    return store.recommendations.replace(rows, label, size=size)


def next_run_id(store: Store) -> int:
    """Return the highest run id in the runs and recommendations tables plus one, or 1 if none."""
    runs = union_all(store.runs.read(), store.recommendations.read())
    return runs.selectExpr("coalesce(max(run_id), 0) + 1").first()[0]


def save_model(
    store: Store, model: FactorModel, recommendations_label: str = ""
) -> FactorModel:
    """Write both factor tables under one label, and return the model as read back from them.

    If ``recommendations_label`` is given, the model becomes visible only after the recommendations
    with that label are committed.
    """
    label = f"{new_label('model')}.{recommendations_label}".rstrip(".")
    user_factors, movie_factors = run_concurrently(
        store.spark,
        lambda: store.user_factors.replace(model.users, label),
        lambda: store.movie_factors.replace(model.movies, label),
    )
    return FactorModel(user_factors, movie_factors, model.rank)


def load_model(store: Store) -> FactorModel:
    """Load the latest fully committed model, ignoring incomplete saves and builds."""
    for label in store.user_factors.labels():
        recommendations_label = label.partition(".")[2]
        if store.movie_factors.has(label) and (
            not recommendations_label
            or store.recommendations.has(recommendations_label)
        ):
            user_factors = store.user_factors.written(label)
            movie_factors = store.movie_factors.written(label)
            rank = movie_factors.selectExpr("coalesce(max(size(features)), 0)").first()[
                0
            ]
            return FactorModel(user_factors, movie_factors, rank)
    raise FileNotFoundError(f"No model has been saved in {store.root}.")


def require_ratings(ratings: DataFrame) -> None:
    if ratings.isEmpty():
        raise NoRatingsError()


def _record_run(store: Store, pairs: DataFrame, movies: DataFrame, label: str) -> Row:
    """Record the run's id and input counts. A retry with the same label keeps the original row."""
    counts = compute_input_counts(pairs, movies).selectExpr(
        f"{next_run_id(store)}L AS run_id", "*"
    )
    run = store.runs.append(counts, label).first()
    logger.info(
        "Run %d has %d ratings by %d users of %d movies; the catalog has %d.", *run
    )
    return run


def _get_or_create_run_label(store: Store) -> str:
    last_label = next(store.runs.labels(), None)
    return (
        last_label
        if last_label and not store.recommendations.has(last_label)
        else new_label("run")
    )
