"""Jobs that profile the rating log before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.frames import union_all
from reelrank.operators.components import rating_components
from reelrank.operators.profiles import (
    build_activity_profiles,
    compute_candidate_pool_sizes,
    compute_input_counts,
)
from reelrank.operators.recommend import DEFAULT_TOP_K
from reelrank.operators.sketches import (
    SKETCHES_SCHEMA,
    estimate_activity_quantiles,
    estimate_counts,
    find_heavy_hitters,
    monthly_sketches,
)
from reelrank.sources.inputs import read_input, read_inputs
from reelrank.workflows.store import Store


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, users, rated movies and catalog movies."""
    return compute_input_counts(
        *read_inputs(spark, data_dir, "rating_events", "movies")
    )


def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user and movie to reveal sparse data, bulk raters and anomalous ratings."""
    return build_activity_profiles(read_input(spark, data_dir, "rating_events"))


def unrated_candidates(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute each user's unrated candidate count and resulting recommendation list length."""
    return compute_candidate_pool_sizes(
        *read_inputs(spark, data_dir, "rating_events", "movies"), k
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Scores across components are arbitrary."""
    return rating_components(read_input(spark, data_dir, "rating_events"))


def approx_rating_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate monthly and overall distinct counts."""
    table = Store(spark, store_dir).table("monthly_sketches", SKETCHES_SCHEMA)
    sketches = table.replace(
        monthly_sketches(read_input(spark, data_dir, "rating_events"))
    )
    overall_counts = estimate_counts(sketches).selectExpr("'all' AS period", "*")
    return union_all(estimate_counts(sketches, ["period"]), overall_counts)


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of user activity, movie popularity and arrival delay."""
    return estimate_activity_quantiles(
        read_input(spark, data_dir, "rating_events"), percentiles
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find users and movies that account for a large share of all events, in a single pass."""
    return find_heavy_hitters(read_input(spark, data_dir, "rating_events"), share)
