"""Maintain the stored recommendations table, which has one row per user and movie."""

from pyspark.sql import DataFrame

from reelrank.functions.frames import PAIR_KEYS, aggregate
from reelrank.functions.skew import join_skewed
from reelrank.operators.recommend import with_predicted_rating


def to_run_rows(recommendations: DataFrame, run_id: int) -> DataFrame:
    """Add an integer ``rating``, ``run_id`` and ``written_at`` to scored recommendations for storage."""
    return with_predicted_rating(recommendations).selectExpr(
        "*", f"{run_id}L AS run_id", "current_timestamp() AS written_at"
    )


def upsert_recommendations(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``stored`` by user-movie key, keeping unmatched stored rows."""
    value_columns = [name for name in stored.columns if name not in PAIR_KEYS]
    struct_expr = f"struct({', '.join(value_columns)})"
    joined = stored.selectExpr(*PAIR_KEYS, f"{struct_expr} AS old").join(
        updates.selectExpr(*PAIR_KEYS, f"{struct_expr} AS new"), PAIR_KEYS, "full"
    )
    return joined.selectExpr(*PAIR_KEYS, "coalesce(new, old) AS kept").select(
        *PAIR_KEYS, "kept.*"
    )


def compute_change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the rating inserts, updates and deletes that turn ``before`` into ``after``."""
    old = before.selectExpr(*PAIR_KEYS, "rating AS old_rating")
    new = after.selectExpr(*PAIR_KEYS, "rating AS new_rating")
    changed = old.join(new, PAIR_KEYS, "full").filter(
        "old_rating IS DISTINCT FROM new_rating"
    )
    return changed.selectExpr(
        *PAIR_KEYS,
        """CASE WHEN old_rating IS NULL THEN 'insert'
                WHEN new_rating IS NULL THEN 'delete' ELSE 'update' END AS action""",
        "old_rating",
        "new_rating",
    )


def with_pruning_verdicts(
    stored: DataFrame, events: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add each row's ``verdict``: 'keep', or the first matching reason to drop it.

    A row is superseded only by a later run for the same user, so users missing from the latest run
    keep their most recent recommendations.
    """
    latest_runs = aggregate(stored, ["user_id"], latest_run="max(run_id)")
    rated_pairs = (
        events.select(PAIR_KEYS).distinct().selectExpr("*", "true AS is_rated")
    )
    catalog_ids = movies.selectExpr("movie_id", "true AS is_listed")
    enriched = join_skewed(stored, latest_runs, ["user_id"])
    enriched = join_skewed(enriched, catalog_ids, ["movie_id"], "left", like=stored)
    return enriched.join(rated_pairs, PAIR_KEYS, "left").selectExpr(
        *stored.columns,
        """CASE WHEN is_rated THEN 'already_rated'
                WHEN is_listed IS NULL THEN 'not_in_catalog'
                WHEN run_id < latest_run THEN 'superseded' ELSE 'keep' END AS verdict""",
    )
