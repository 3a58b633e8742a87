"""Baseline model that predicts a rating as the global mean plus user and movie biases."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reelrank.errors import InputError
from reelrank.functions.frames import PAIR_KEYS, aggregate
from reelrank.functions.skew import join_skewed
from reelrank.models.user_blocks import Block, alternate_in_blocks
from reelrank.operators.factor_model import FactorModel
from reelrank.sources.folders import IterativeMaterializer, materialize


def fit_biases(
    events: DataFrame, iterations: int = 10, damping: float = 1.0
) -> DataFrame:
    """Return the ``events`` count and fitted ``bias`` per user and movie, with the ``global_mean``.

    Biases are initialized to zero. Each iteration updates movie biases and then user biases,
    setting each to its sum of residuals divided by (event count + ``damping``).
    """
    if iterations < 1:
        raise InputError(f"iterations must be at least 1, not {iterations}.")
    global_mean = events.selectExpr("coalesce(avg(rating), 0)").first()[0]
    agg_exprs = {
        "events": "count(*)",
        "excess": f"sum(rating) - count(*) * {global_mean!r}D",
    }
    pairs = aggregate(events, PAIR_KEYS, **agg_exprs)
    # User biases start at zero, so the first movie update needs only per-movie aggregates.
    movies = aggregate(events, ["movie_id"], **agg_exprs).selectExpr(
        "*", _features(damping)
    )
    fitted = alternate_in_blocks(pairs, movies, _Biases(damping), iterations - 1)
    fitted = fitted or _alternate_by_joins(pairs, movies, damping, iterations - 1)
    biases = FactorModel(*fitted, rank=2).by_side()
    return biases.selectExpr(
        "side",
        "id",
        "CAST(features[1] AS BIGINT) AS events",
        "features[0] AS bias",
        f"{global_mean!r}D AS global_mean",
    )


def _features(damping: float) -> str:
    """Build the SQL expression for the ``features`` array: [bias, event count]."""
    return f"array(excess / (events + {damping!r}D), events) AS features"


def _alternate_by_joins(
    pairs: DataFrame, movies: DataFrame, damping: float, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit the biases using joins and aggregations; scales to any number of movies."""
    pairs = materialize(pairs, "pairs")
    materializers = {key: IterativeMaterializer(key) for key in PAIR_KEYS}

    def update_biases(key: str, fixed_biases: DataFrame) -> DataFrame:
        sums = aggregate(
            join_skewed(pairs, fixed_biases, fixed_biases.columns[:1]),
            [key],
            excess="sum(excess - events * features[0])",
            events="sum(events)",
        )
        return materializers[key].advance(sums.selectExpr(key, _features(damping)))

    movies = movies.select("movie_id", "features")
    users = update_biases("user_id", movies)
    for _ in range(iterations):
        movies = update_biases("movie_id", users)
        users = update_biases("user_id", movies)
    return users, movies


@dataclass(frozen=True)
class _Biases:
    damping: float
    sums_per_movie = 2

    def fit_users(self, block: Block, movies: np.ndarray) -> np.ndarray:
        return self._damped(
            self._sums(block, block.user_of(), movies[block.movie_of, 0])
        )

    def movie_sums(
        self, block: Block, users: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sums = self._sums(block, block.movie_of, users[block.user_of(), 0])
        return sums[block.movies], np.zeros(self.sums_per_movie)

    def fit_movies(self, sums: np.ndarray) -> np.ndarray:
        return self._damped(sums)

    def _damped(self, sums: np.ndarray) -> np.ndarray:
        residual_sums, counts = sums.T
        return np.column_stack([residual_sums / (counts + self.damping), counts])

    @staticmethod
    def _sums(
        block: Block, group_ids: np.ndarray, fixed_biases: np.ndarray
    ) -> np.ndarray:
        counts = block.terms["events"]
        residuals = block.terms["excess"] - counts * fixed_biases
        return np.column_stack(
            [np.bincount(group_ids, residuals), np.bincount(group_ids, counts)]
        )
