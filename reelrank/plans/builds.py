"""The main jobs: train a model and store each user's top-ranked unrated movies."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.functions.frames import PAIR_KEYS, run_concurrently
from reelrank.models.settings import AlsSettings
from reelrank.operators.reports import build_user_reports
from reelrank.plans.common import HOLDOUT_FROM, load_saved_model
from reelrank.sources.inputs import (
    compute_content_fingerprint,
    read_input,
    read_inputs,
    stream_input,
)
from reelrank.sources.table import new_label
from reelrank.streaming.runner import catch_up
from reelrank.workflows.build import build
from reelrank.workflows.catalog import apply_uploads
from reelrank.workflows.promotion import promote
from reelrank.workflows.ratings import ingest_lines
from reelrank.workflows.store import Store


def build_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
    strict: bool = False,
) -> DataFrame:
    """Compute each user's top 20 unrated movies from raw rating lines and the catalog.

    Invalid lines are quarantined. With ``strict``, they fail the job before anything is written.
    """
    lines, movies = read_inputs(spark, data_dir, "rating_lines", "movies")
    store = Store(spark, store_dir)
    ingest_lines(store, lines, strict=strict)
    _build_from_log(store, movies, settings)
    return store.recommendations.read().select(
        "user_id", "rank", "movie_id", "score", "rating"
    )


def build_recommendations_implicit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
    strict: bool = False,
) -> DataFrame:
    """Build recommendations with implicit ALS, treating ratings as confidence in a like or dislike."""
    implicit_settings = replace(settings, implicit=True)
    return build_recommendations(spark, data_dir, store_dir, implicit_settings, strict)


def rebuild_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Retrain on the updated log and upsert the results into the stored tables without deleting rows."""
    events, movies, ratings, recommendations = read_inputs(
        spark,
        data_dir,
        "rating_events",
        "movies",
        "stored_ratings",
        "stored_recommendations",
    )
    store = Store(spark, store_dir)
    run_concurrently(
        spark,
        lambda: store.ratings.seed(ratings),
        lambda: store.recommendations.seed(recommendations),
    )
    run_fingerprint = compute_content_fingerprint(
        events, movies.select("movie_id"), options=settings
    )
    build(store, events, movies, settings, run_fingerprint, keep_old=True)
    return store.recommendations.read().select(*PAIR_KEYS, "rating", "run_id", "score")


def feeds_to_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Run the full pipeline from an empty store: catalog feeds, rating stream, build and user reports."""
    store = Store(spark, store_dir)
    uploads = read_input(spark, data_dir, "catalog_uploads")
    apply_uploads(store, uploads, new_label("uploads"))
    catch_up(
        store,
        "rating_lines",
        stream_input(spark, data_dir, "rating_lines"),
        ingest_lines,
    )
    catalog = store.catalog.read()
    _build_from_log(store, catalog, settings)
    return build_user_reports(
        store.ratings.read(), store.recommendations.read(), catalog
    ).selectExpr(
        "user_id",
        "status",
        "rated",
        "coalesce(array_size(recommended), 0) AS recommended_count",
        "recommended_ids",
        "recommended",
    )


def promote_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = HOLDOUT_FROM,
    settings: AlsSettings = AlsSettings(reg_lambda=0.1),
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain, and promote the new model only if it outperforms the saved one on holdout ratings."""
    events, movies = read_inputs(spark, data_dir, "rating_events", "movies")
    store = Store(spark, store_dir)
    saved_model = load_saved_model(spark, data_dir, model_dir)
    decision = promote(store, events, movies, saved_model, cutoff, settings)
    decision_schema = store.promotions.read().drop("run_id").schema
    decision_columns = (
        lit(decision[f.name]).cast(f.dataType).alias(f.name) for f in decision_schema
    )
    return store.recommendations.read().select(
        "user_id", "rank", "movie_id", "score", *decision_columns
    )


def _build_from_log(store: Store, movies: DataFrame, settings: AlsSettings) -> None:
    """Build from the stored rating log, fingerprinting it by version since only commits change it."""
    run_fingerprint = compute_content_fingerprint(
        movies.select("movie_id"), options=(store.rating_log.version(), settings)
    )
    build(store, store.rating_log.read(), movies, settings, run_fingerprint)
