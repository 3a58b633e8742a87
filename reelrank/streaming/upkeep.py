"""Incremental updates to the keyed tables between builds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelrank.functions.frames import PAIR_KEYS, union_all
from reelrank.functions.pruning import user_pruning_predicate
from reelrank.functions.skew import Skew, join_skewed
from reelrank.models.least_squares import pair_terms, refit
from reelrank.models.settings import AlsSettings
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.rating_lines import get_valid_events
from reelrank.operators.ratings import latest_ratings, select_timestamped_ratings
from reelrank.operators.recommend import DEFAULT_TOP_K, recommend_top_k
from reelrank.sources.folders import materialize
from reelrank.sources.table import Table, sum_by_key, replace_by_key
from reelrank.workflows.store import Store

# Floating-point sums vary slightly with batch boundaries, so scores are rounded for comparison.
SCORE_DECIMALS = 9


def upsert_events(store: Store, events: DataFrame, label: str) -> None:
    """Upsert a batch into the ratings table. An older rating never overwrites a newer one."""
    store.ratings.append(latest_ratings(select_timestamped_ratings(events)), label)


def retire_rated(store: Store, lines: DataFrame, label: str) -> None:
    """Delete the recommendations for the user-movie pairs rated in valid lines.

    Tombstones are written only for pairs that have a stored recommendation.
    """
    rated_pairs = materialize(
        get_valid_events(lines).select(PAIR_KEYS).distinct(), "rated"
    )
    existing_df = store.recommendations.read().filter(
        user_pruning_predicate(rated_pairs)
    )
    store.recommendations.append(
        existing_df.select(PAIR_KEYS).join(rated_pairs, PAIR_KEYS, "semi"), label
    )


def get_refreshed_recommendations_table(store: Store) -> Table:
    """Return the table maintained by ``RecommendationRefresher``.

    A row with only a ``user_id`` is a tombstone that clears that user's earlier recommendations.
    """
    return store.table(
        "fresh_lists",
        "user_id BIGINT, rank INT, movie_id BIGINT, score DOUBLE",
        merge=replace_by_key("user_id"),
        visible="movie_id IS NOT NULL",
    )


@dataclass(frozen=True)
class RecommendationRefresher:
    """Refits each batch's users on their full rating history and replaces their recommendations."""

    movie_factors: DataFrame
    movies: DataFrame
    settings: AlsSettings = AlsSettings()
    k: int = DEFAULT_TOP_K

    def __call__(self, store: Store, events: DataFrame, label: str) -> None:
        terms = pair_terms(events, self.settings)
        schema = terms.schema.toNullable().toDDL()
        history = store.table(
            "rated_pairs", schema, merge=sum_by_key(*PAIR_KEYS), sort_by=PAIR_KEYS
        )
        # Co-locate each user's pairs so downstream sums are aggregated map-side before the shuffle.
        new_pairs = history.append(Skew.of(events, ["user_id"]).gather(terms), label)
        batch_users = new_pairs.select("user_id").distinct()
        previous_pairs = history.read(before=label).filter(
            user_pruning_predicate(new_pairs)
        )
        pairs = union_all(
            new_pairs, join_skewed(previous_pairs, batch_users, ["user_id"], "semi")
        )

        pairs_with_factors = join_skewed(pairs, self.movie_factors, ["movie_id"])
        user_factors = refit(
            pairs_with_factors, "user_id", self.movie_factors, self.settings
        )
        model = FactorModel(user_factors, self.movie_factors, self.settings.rank)
        recommendations = recommend_top_k(
            model, self.movies, pairs, self.k, SCORE_DECIMALS
        )
        get_refreshed_recommendations_table(store).append(
            union_all(recommendations, batch_users), label
        )
