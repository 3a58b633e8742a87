"""Streaming jobs that monitor the rating log."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.common import load_saved_model
from reelrank.sources.inputs import read_input, stream_input
from reelrank.streaming import monitors
from reelrank.streaming.runner import catch_up
from reelrank.workflows.store import Store


def stream_daily_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain exact daily counts of ratings, users, movies and late-arriving events."""
    store = Store(spark, store_dir)
    catch_up(
        store,
        "days",
        stream_input(spark, data_dir, "rating_events"),
        monitors.count_days,
    )
    return monitors.get_daily_counts_table(store).read()


def stream_trending_movies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of the most liked movies for each seven-day sliding window."""
    chart_updater = monitors.ChartUpdater(read_input(spark, data_dir, "movies"))
    store = Store(spark, store_dir)
    catch_up(
        store, "charts", stream_input(spark, data_dir, "rating_events"), chart_updater
    )
    return monitors.get_charts_table(store).read()


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's ratings, ending a session after a gap of more than 30 minutes."""
    events = stream_input(spark, data_dir, "rating_events")
    store = Store(spark, store_dir)
    catch_up(store, "sessions", events, monitors.track_sessions)
    return monitors.read_sessions(store)


def stream_model_drift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the saved model's daily error and coverage to indicate when it needs retraining."""
    drift_monitor = monitors.DriftMonitor(load_saved_model(spark, data_dir))
    store = Store(spark, store_dir)
    catch_up(
        store, "drift", stream_input(spark, data_dir, "rating_events"), drift_monitor
    )
    return monitors.read_drift_metrics(store)
