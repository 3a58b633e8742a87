"""Bootstrapping a store from the tables of an existing installation."""

from pyspark.sql import DataFrame

from reelrank.functions.frames import run_concurrently
from reelrank.workflows.store import Store


def bootstrap_store(
    store: Store, movies: DataFrame, ratings: DataFrame, recommendations: DataFrame
) -> None:
    """Seed a new store so it can serve lookups immediately. Non-empty tables are skipped.

    The ratings also seed the rating log as events without a timestamp, so later builds train on
    them and any new rating for the same user-movie pair takes precedence.
    """
    run_concurrently(
        store.spark,
        lambda: store.catalog.seed(movies),
        lambda: store.ratings.seed(ratings),
        lambda: store.rating_log.seed(ratings),
        lambda: store.recommendations.seed(recommendations),
    )
