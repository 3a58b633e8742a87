"""Maintenance jobs that keep the stored tables up to date between builds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.frames import PAIR_KEYS, run_concurrently
from reelrank.models.settings import AlsSettings
from reelrank.operators.rating_lines import get_valid_events
from reelrank.operators.recommend import recommend_top_k
from reelrank.operators.stored_lists import (
    to_run_rows,
    compute_change_set,
    with_pruning_verdicts,
)
from reelrank.plans.common import ACTIVE_FROM, load_saved_model
from reelrank.sources.folders import materialize, short_lived_scratch
from reelrank.sources.inputs import (
    compute_content_fingerprint,
    read_input,
    read_inputs,
    stream_input,
)
from reelrank.sources.schemas import SAVED_MODEL_RANK
from reelrank.streaming.runner import catch_up
from reelrank.streaming.upkeep import (
    RecommendationRefresher,
    get_refreshed_recommendations_table,
    retire_rated,
)
from reelrank.workflows.build import next_run_id, publish_lists
from reelrank.workflows.retention import get_user_data_tables, purge_inactive
from reelrank.workflows.store import Store


def upsert_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the saved model's recommendations as a new run, without deleting stored rows."""
    _, merged_df = _publish_saved_model(
        Store(spark, store_dir), data_dir, keep_old=True
    )
    return merged_df.select(*PAIR_KEYS, "rating", "run_id")


def replace_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace the stored recommendations with the saved model's and return the change set."""
    return compute_change_set(
        *_publish_saved_model(Store(spark, store_dir), data_dir, keep_old=False)
    )


def prune_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete stale recommendations and return the pruning verdict for every row."""
    stored, events, movies = read_inputs(
        spark, data_dir, "stored_recommendations", "rating_events", "movies"
    )
    store = Store(spark, store_dir)
    audit = store.table(
        "pruning_verdicts", f"{store.recommendations.schema}, verdict STRING"
    )

    def audit_and_prune(df: DataFrame) -> DataFrame:
        return audit.replace(with_pruning_verdicts(df, events, movies)).filter(
            "verdict = 'keep'"
        )

    store.recommendations.seed(stored)
    store.recommendations.update(audit_and_prune)
    return audit.read().select(*PAIR_KEYS, "run_id", "verdict")


def purge_inactive_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = ACTIVE_FROM,
) -> DataFrame:
    """Delete users with no rating since the cutoff; report removed and kept counts per table."""
    store = Store(spark, store_dir)
    input_dfs = {
        name: read_input(spark, data_dir, name) for name in get_user_data_tables(store)
    }
    incoming_events = get_valid_events(read_input(spark, data_dir, "rating_lines"))
    return purge_inactive(store, input_dfs, incoming_events, cutoff)


def stream_retire_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream raw rating lines and delete each recommendation once its user rates the movie."""
    store = Store(spark, store_dir)
    store.recommendations.seed(read_input(spark, data_dir, "stored_recommendations"))
    catch_up(
        store,
        "retirements",
        stream_input(spark, data_dir, "rating_lines"),
        retire_rated,
    )
    return store.recommendations.read().select(*PAIR_KEYS, "rating", "run_id")


def stream_refresh_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream rating events, refitting active users to the saved movie factors for new lists."""
    factors, movies = read_inputs(spark, data_dir, "movie_factors", "movies")
    refresher = RecommendationRefresher(
        factors, movies, AlsSettings(rank=SAVED_MODEL_RANK)
    )
    store = Store(spark, store_dir)
    catch_up(
        store, "refresh", stream_input(spark, data_dir, "rating_events"), refresher
    )
    return get_refreshed_recommendations_table(store).read()


def _publish_saved_model(
    store: Store, data_dir: str, keep_old: bool
) -> tuple[DataFrame, ...]:
    """Publish the saved model's recommendations and return the table before and after the run.

    This is idempotent: a retried job completes the same run.
    """
    spark = store.spark
    movies, events = read_inputs(spark, data_dir, "movies", "rating_events")
    model = load_saved_model(spark, data_dir)
    rated = events.select(PAIR_KEYS)

    def begin_run() -> int:
        store.recommendations.seed(
            read_input(spark, data_dir, "stored_recommendations")
        )
        return next_run_id(store)

    sources = model.users, model.movies, movies.select("movie_id"), rated
    run_id, fingerprint = run_concurrently(
        spark,
        begin_run,
        lambda: compute_content_fingerprint(*sources, options=keep_old),
    )
    label = store.recommendations.label_for(fingerprint)
    if not store.recommendations.has(label):
        with short_lived_scratch():
            top_k = materialize(
                to_run_rows(recommend_top_k(model, movies, rated), run_id), "lists"
            )
            publish_lists(store, top_k, label, keep_old)
    return store.recommendations.read(before=label), store.recommendations.written(
        label
    )
