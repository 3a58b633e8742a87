"""Compute factors for cold-start users and movies without retraining the model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.functions.arrays import flatten, to_matrix, to_vectors
from reelrank.functions.frames import (
    PAIR_KEYS,
    aggregate,
    collect_if_small,
    run_concurrently,
)
from reelrank.functions.skew import join_skewed
from reelrank.limits import BROADCAST_VECTORS, SUM_BYTES
from reelrank.models.least_squares import (
    hot_ids,
    pair_terms,
    refit,
    with_partner_features,
)
from reelrank.models.settings import AlsSettings
from reelrank.operators.catalog import movie_genres
from reelrank.operators.factor_model import FactorModel
from reelrank.sources.folders import IterativeMaterializer, materialize

# Conjugate gradient convergence tolerance, relative to each residual's initial norm.
TOLERANCE = 1e-10


def fold_in(
    events: DataFrame, model: FactorModel, reg_lambda: float = 1.0
) -> FactorModel:
    """Fit explicit-mode factors for new users and movies against the model's existing factors.

    The result contains only the new IDs. Both tables include the number of ``events`` used per vector.
    """
    settings = AlsSettings(rank=model.rank, reg_lambda=reg_lambda)

    def fit_new_ids(
        key: str, known_factors: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        cold_ratings = join_skewed(
            events.select(*PAIR_KEYS, "rating"),
            known_factors.select(key),
            [key],
            "anti",
        )
        pairs = materialize(pair_terms(cold_ratings, settings), "pairs")
        fitted = refit(
            with_partner_features(pairs, key, fixed_factors, hot_ids(pairs)),
            key,
            fixed_factors,
            settings,
        )
        return materialize(fitted.withColumnRenamed("penalty", "events"), "newcomers")

    users, movies = run_concurrently(
        events.sparkSession,
        lambda: fit_new_ids("user_id", model.users, model.movies),
        lambda: fit_new_ids("movie_id", model.movies, model.users),
    )
    return FactorModel(users, movies, model.rank)


def features_from_genres(
    movies: DataFrame, movie_factors: DataFrame, rank: int, reg_lambda: float = 1.0
) -> DataFrame:
    """Predict ``features`` from genres for catalog movies that have no factors.

    Fits a ridge regression of the known factors on an intercept and one indicator per genre. The
    intercept is regularized like any other term and uses the empty string as its name. Movies with
    the same genre combination are pre-aggregated.
    """
    terms = movie_genres(movies).selectExpr(
        "movie_id", "sort_array(genres || array('')) AS terms"
    )
    feature_sums = ", ".join(f"sum(features[{i}])" for i in range(rank))
    known_movies = terms.join(movie_factors, "movie_id")
    genre_groups = aggregate(
        known_movies, ["terms"], movies="count(*)", total=f"array({feature_sums})"
    )
    weights = _ridge_directly(genre_groups, reg_lambda)
    if weights is None:
        weights = _ridge_by_conjugate_gradients(
            materialize(genre_groups, "mixes"), rank, reg_lambda
        )

    cold_movies = terms.join(movie_factors, "movie_id", "anti")
    weighted = cold_movies.selectExpr("movie_id", "explode(terms) AS term").join(
        weights, "term", "left"
    )
    # Sum in term order so that movies with the same genres get exactly the same features.
    sorted_weights = (
        "array_compact(sort_array(collect_list(struct(term, weight))).weight)"
    )
    add_vectors = "(total, weight) -> zip_with(total, weight, (a, b) -> a + b)"
    return aggregate(
        weighted,
        ["movie_id"],
        features=f"aggregate({sorted_weights}, array_repeat(0D, {rank}), {add_vectors})",
    )


def _ridge_directly(genre_groups: DataFrame, reg_lambda: float) -> DataFrame | None:
    """Solve the normal equations on the driver, or return None if there are too many groups or terms."""
    spark = genre_groups.sparkSession
    local_groups = collect_if_small(genre_groups, BROADCAST_VECTORS.of(spark))
    if local_groups is None:
        return None
    if not local_groups.num_rows:
        return genre_groups.selectExpr("'' AS term", "total AS weight")
    names, lengths = flatten(local_groups["terms"])
    terms, term_indices = np.unique(names, return_inverse=True)
    if 8 * len(terms) ** 2 > SUM_BYTES.of(spark):
        return None

    totals = to_matrix(local_groups["total"])
    matrix = reg_lambda * np.eye(len(terms))
    targets = np.zeros((len(terms), totals.shape[1]))
    for indices, movie_count, total in zip(
        np.split(term_indices, lengths.cumsum()), local_groups["movies"], totals
    ):
        matrix[np.ix_(indices, indices)] += movie_count.as_py()
        targets[indices] += total
    weights = to_vectors(np.linalg.solve(matrix, targets))
    return spark.createDataFrame(pa.table({"term": terms, "weight": weights}))


def _ridge_by_conjugate_gradients(
    genre_groups: DataFrame, rank: int, reg_lambda: float
) -> DataFrame:
    """Solve the normal equations with distributed, matrix-free conjugate gradient.

    The state has one row per term and feature ``position``. Each iteration computes the matrix-vector
    product with joins, summing the search direction by genre group and then those sums by term.
    """
    inputs = genre_groups.selectExpr(
        "xxhash64(terms) AS mix", "movies", "total", "explode(terms) AS term"
    )
    keys = ["term", "position"]
    materializer = IterativeMaterializer("ridge")

    def sum_by_position(df: DataFrame, expr: str) -> np.ndarray:
        sums = dict(aggregate(df, ["position"], total=f"sum({expr})").collect())
        return np.array([sums[position] for position in range(rank)])

    def build_ratio_expr(numerator: np.ndarray, denominator: np.ndarray) -> str:
        values = np.divide(
            numerator, denominator, out=np.zeros(rank), where=denominator > 0
        )
        return (
            f"array({', '.join(f'{value!r}D' for value in values.tolist())})[position]"
        )

    targets = inputs.selectExpr("term", "posexplode(total) AS (position, value)")
    state = aggregate(
        targets, keys, weight="0D", residual="sum(value)", direction="sum(value)"
    )
    sq_norm = initial_sq_norm = sum_by_position(state, "residual * residual")
    while (sq_norm > TOLERANCE**2 * initial_sq_norm).any():
        outputs = aggregate(
            inputs.join(state, "term"), ["mix", "position"], out="sum(direction)"
        )
        sums = aggregate(
            inputs.join(outputs, "mix"), keys, unpenalized="sum(movies * out)"
        )
        product = f"unpenalized + {reg_lambda!r}D * direction AS product"
        state = materializer.advance(state.join(sums, keys).selectExpr("*", product))
        step_size = build_ratio_expr(
            sq_norm, sum_by_position(state, "direction * product")
        )
        state = state.selectExpr(
            *keys,
            f"weight + {step_size} * direction AS weight",
            f"residual - {step_size} * product AS residual",
            "direction",
        )
        prev_sq_norm = sq_norm
        sq_norm = sum_by_position(state, "residual * residual")
        next_direction = f"residual + {build_ratio_expr(sq_norm, prev_sq_norm)} * direction AS direction"
        state = state.selectExpr(*keys, "weight", "residual", next_direction)
    return aggregate(
        state,
        ["term"],
        weight="sort_array(collect_list(struct(position, weight))).weight",
    )
