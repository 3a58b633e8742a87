"""Matrix factorization by alternating least squares.

Uses the same equations as ``pyspark.ml.recommendation.ALS``. That estimator is not used because it
supports only 32-bit ids, cannot warm-start from saved factors, and loads all events for a user or
movie into one task, which a hot key such as a shared guest account would overload.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from reelrank.functions.arrays import lengths_to_offsets
from reelrank.functions.frames import PAIR_KEYS, aggregate
from reelrank.functions.skew import Skew
from reelrank.models.least_squares import (
    TERMS,
    equation_width,
    hot_ids,
    pack,
    pair_terms,
    refit,
    solve,
    term_names,
    unpack,
    with_partner_features,
)
from reelrank.models.settings import AlsSettings
from reelrank.models.user_blocks import Block, alternate_in_blocks
from reelrank.operators.factor_model import FactorModel
from reelrank.sources.folders import IterativeMaterializer, materialize

# Pairs per batch; small enough to fit in the CPU cache.
PAIRS_PER_STEP = 1 << 14


def fit(
    events: DataFrame,
    settings: AlsSettings = AlsSettings(),
    first_users: DataFrame | None = None,
) -> FactorModel:
    """Fit factors for every user and movie in ``events``; each iteration updates users last.

    Factors are initialized randomly from ``settings.seed``, or warm-started from the ``features``
    in ``first_users``, with zeros for missing users. Duplicate events are each counted, and empty
    input produces an empty model.
    """
    return fit_grid(events, [settings], first_users)


def fit_grid(
    events: DataFrame, grid: Sequence[AlsSettings], first_users: DataFrame | None = None
) -> FactorModel:
    """Fit one model per entry in ``grid``, sharing passes over the event log.

    The models' features are concatenated at the index ranges given by ``positions``. All models
    must use the same number of iterations; the first model's block counts apply to all.
    """
    return fit_pairs(pair_table(events, *grid), grid, first_users)


def pair_table(events: DataFrame, *grid: AlsSettings, **extra_aggs: str) -> DataFrame:
    """Aggregate events into the ``pair_terms`` needed for training and materialize the result."""
    events_by_pair = Skew.of(events, PAIR_KEYS).gather(events)
    return materialize(pair_terms(events_by_pair, *grid, **extra_aggs), "pairs")


def fit_pairs(
    pairs: DataFrame, grid: Sequence[AlsSettings], first_users: DataFrame | None = None
) -> FactorModel:
    """Fit the same models as ``fit_grid`` from a precomputed ``pair_table``."""
    base_settings = grid[0]
    if any(settings.iterations != base_settings.iterations for settings in grid):
        raise ValueError("Models fitted together need the same number of iterations.")
    movies = aggregate(pairs, ["movie_id"], events="sum(events)").selectExpr(
        "*", f"concat({', '.join(map(_random_features, grid))}) AS features"
    )
    pairs = pairs.select(*PAIR_KEYS, *term_names(grid))
    solver = _LeastSquares(grid)
    block_counts = (base_settings.user_blocks, base_settings.movie_blocks)
    factors = alternate_in_blocks(
        pairs, movies, solver, base_settings.iterations, first_users, *block_counts
    )
    if factors is None:
        movies, skew_by_key = materialize(movies, "movies"), hot_ids(pairs)
        models = [
            _alternate_by_joins(
                pairs, skew_by_key, movies, first_users, settings, feature_range
            )
            for settings, feature_range in zip(grid, positions(grid))
        ]
        factors = [reduce(_concat_features, side) for side in zip(*models)]
    return FactorModel(*factors, rank=positions(grid)[-1].stop)


def positions(grid: Sequence[AlsSettings]) -> list[range]:
    """Return each model's index range in the concatenated features from ``fit_grid``."""
    ends = accumulate(settings.rank for settings in grid)
    return [range(end - settings.rank, end) for settings, end in zip(grid, ends)]


def _random_features(settings: AlsSettings) -> str:
    """Build a SQL expression for a uniform random vector with approximately unit norm.

    Values are derived from a hash so that task retries are deterministic.
    """
    scale = (3 / settings.rank) ** 0.5 / 2**63
    noise = f"xxhash64(movie_id, i, {settings.seed}L) * {scale!r}D"
    return f"transform(sequence(1, {settings.rank}), i -> {noise})"


def _alternate_by_joins(
    pairs: DataFrame,
    skew_by_key: Mapping[str, Skew],
    initial_movies: DataFrame,
    first_users: DataFrame | None,
    settings: AlsSettings,
    own: range,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS with a join and an aggregation per half step; scales to any number of movies."""
    materializers = {key: IterativeMaterializer(key) for key in PAIR_KEYS}

    def update_factors(key: str, fixed_factors: DataFrame) -> DataFrame:
        updated = refit(
            with_partner_features(pairs, key, fixed_factors, skew_by_key),
            key,
            fixed_factors,
            settings,
        )
        return materializers[key].advance(updated.select(key, "features"))

    features_expr = f"slice(features, {own.start + 1}, {len(own)})"
    if first_users is None:
        users = update_factors(
            "user_id",
            initial_movies.selectExpr("movie_id", f"{features_expr} AS features"),
        )
    else:
        observed_users = (
            pairs.select("user_id").distinct().join(first_users, "user_id", "left")
        )
        features_or_zeros = (
            f"coalesce({features_expr}, array_repeat(0D, {len(own)})) AS features"
        )
        users = materializers["user_id"].advance(
            observed_users.selectExpr("user_id", features_or_zeros)
        )
    for _ in range(settings.iterations):
        movies = update_factors("movie_id", users)
        users = update_factors("user_id", movies)
    return users, movies


def _concat_features(left: DataFrame, right: DataFrame) -> DataFrame:
    key = left.columns[0]
    return left.join(right.toDF(key, "more"), key).selectExpr(
        key, "features || more AS features"
    )


class _LeastSquares:
    """Block-level NumPy implementation of ``least_squares.refit`` for a grid of models."""

    def __init__(self, grid: Sequence[AlsSettings]):
        self.grid = grid
        self.sum_offsets = lengths_to_offsets(
            [equation_width(settings.rank) for settings in grid]
        )
        self.sums_per_movie = int(self.sum_offsets[-1])

    def fit_users(self, block: Block, movies: np.ndarray) -> np.ndarray:
        users = np.empty((len(block.user_ids), movies.shape[1]))
        for settings, feature_range in zip(self.grid, positions(self.grid)):
            factors = movies.take(feature_range, axis=1)
            terms = [block.terms[name] for name in TERMS[settings.mode]]
            base_gram = _base_gram_matrix(factors, settings)
            equations = _normal_equations(
                block.user_sizes, block.movie_of, terms, factors
            )
            for indices, matrices, *rest in equations:
                users[indices, feature_range.start : feature_range.stop] = solve(
                    matrices + base_gram, *rest, settings
                )
        return users

    def movie_sums(
        self, block: Block, users: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        user_indices = block.user_of()[block.by_movie]
        terms_by_movie = {
            name: values[block.by_movie] for name, values in block.terms.items()
        }
        all_sums, shared_sums = [], []
        for settings, feature_range in zip(self.grid, positions(self.grid)):
            factors = users.take(feature_range, axis=1)
            terms = [terms_by_movie[name] for name in TERMS[settings.mode]]
            sums = np.empty((len(block.movies), equation_width(settings.rank)))
            for indices, *parts in _normal_equations(
                block.movie_sizes, user_indices, terms, factors
            ):
                sums[indices] = pack(*parts)
            all_sums.append(sums)
            shared_sums.append(
                pack(
                    _base_gram_matrix(factors, settings),
                    np.zeros((1, settings.rank)),
                    [0],
                )
            )
        return np.hstack(all_sums), np.hstack(shared_sums)[0]

    def fit_movies(self, sums: np.ndarray) -> np.ndarray:
        sums_by_model = zip(self.grid, np.hsplit(sums, self.sum_offsets[1:-1]))
        return np.hstack(
            [
                solve(*unpack(model_sums, settings.rank), settings)
                for settings, model_sums in sums_by_model
            ]
        )


def _base_gram_matrix(factors: np.ndarray, settings: AlsSettings) -> np.ndarray:
    """Return the Gram matrix added to every normal equation of the opposite side.

    The result has shape (1, rank, rank) and is zero for explicit feedback.
    """
    return (factors.T @ factors)[None] * settings.implicit


def _normal_equations(
    sizes: np.ndarray,
    factor_indices: np.ndarray,
    terms: list[np.ndarray],
    factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (group indices, matrices, right-hand sides, penalties).

    Each group is a contiguous run of pairs. Groups are padded by up to 25% to a few common
    lengths, so that many can be aggregated in one batched matrix multiplication.
    """
    weights, targets, penalties = terms
    starts = lengths_to_offsets(sizes)[:-1]
    penalties = np.add.reduceat(penalties, starts)
    pad_multiples = 1 << np.maximum(np.log2(sizes).astype(np.int64) - 2, 0)
    padded_lengths = -(-sizes // pad_multiples) * pad_multiples
    for length in np.unique(padded_lengths):
        groups = np.flatnonzero(padded_lengths == length)
        batch_size = max(1, PAIRS_PER_STEP // (length + factors.shape[1]))
        for batch in np.split(groups, range(batch_size, len(groups), batch_size)):
            is_valid = np.arange(length) < sizes[batch, None]
            pair_indices = starts[batch, None] + np.arange(length) * is_valid
            y = factors.take(factor_indices[pair_indices], axis=0)
            weighted = y * (weights[pair_indices] * is_valid)[..., None]
            rhs = (targets[pair_indices] * is_valid)[:, None] @ y
            yield batch, weighted.mT @ y, rhs[:, 0], penalties[batch]
