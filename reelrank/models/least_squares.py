"""The ALS half-step: solve for one side's factors while holding the other side fixed.

A vector x solves ``(G + sum(weight * yy') + lambda * sum(penalty) * I) x = sum(target * y)``, where
the sums run over its user-movie pairs and y is the fixed side's vector. Explicit training has no G
(Zhou et al., 2008). In implicit training G is the Gram matrix, the sum of yy' over all fixed
factors, which accounts for unrated pairs (Hu, Koren and Volinsky, 2008).

All terms are additive, so repeated events are pre-aggregated per pair before any shuffle, and a hot
user or movie is partially aggregated across many tasks. An ``equation`` packs the normal equations
into one row: the matrix's upper triangle, the right-hand side, and the penalty.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from reelrank.functions.arrays import to_matrix, to_vectors
from reelrank.functions.expressions import IMPLICIT_VALUE, LIKED
from reelrank.functions.frames import PAIR_KEYS, aggregate
from reelrank.functions.skew import Skew
from reelrank.models.settings import AlsSettings

# Aggregate expressions over each user-movie pair's events.
TOTALS = {
    "events": "count(*)",
    "rating_sum": "sum(rating)",
    "confidence": f"sum(abs({IMPLICIT_VALUE}))",
    "preference": f"sum(IF({LIKED}, 1 + {IMPLICIT_VALUE}, 0))",
    "likes": f"count_if({LIKED})",
}

# The (weight, target, penalty) columns for each training mode.
TERMS = {
    "explicit": ("events", "rating_sum", "events"),
    "implicit": ("confidence", "preference", "likes"),
}

# Spark skips whole-stage code generation for aggregations with more aggregates than this.
MAX_SUMS_PER_AGGREGATION = 95


def pair_terms(events: DataFrame, *grid: AlsSettings, **extra_aggs: str) -> DataFrame:
    """Aggregate to one row per pair with its ``events`` count, each mode's terms, and ``extra_aggs``."""
    names = ["events", *term_names(grid)]
    return aggregate(
        events,
        PAIR_KEYS,
        **{name: f"double({TOTALS[name]})" for name in names},
        **extra_aggs,
    )


def term_names(grid: Sequence[AlsSettings]) -> list[str]:
    return list(
        dict.fromkeys(name for settings in grid for name in TERMS[settings.mode])
    )


def hot_ids(pairs: DataFrame) -> dict[str, Skew]:
    """Detect skewed user and movie keys once, for reuse in every half-step over these pairs."""
    return {key: Skew.of(pairs, [key]) for key in PAIR_KEYS}


def with_partner_features(
    pairs: DataFrame,
    own_id: str,
    fixed_factors: DataFrame,
    skew_by_key: Mapping[str, Skew],
) -> DataFrame:
    """Join the fixed side's ``features`` to each pair and co-locate the pairs by ``own_id``.

    An equation is several times larger than a vector, so it is cheaper to shuffle before aggregating.
    """
    (join_key,) = set(PAIR_KEYS) - {own_id}
    return skew_by_key[own_id].gather(
        skew_by_key[join_key].join(pairs, fixed_factors.select(join_key, "features"))
    )


def refit(
    paired: DataFrame, own_id: str, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve for each ID's ``features`` from its pairs' terms and the fixed side's features.

    ``fixed_factors`` must contain the entire fixed side. The output ``penalty`` is the number of
    ratings that scale a vector's regularization; in explicit mode, all ratings used to fit it.
    """
    rank = settings.rank
    sum_equations = (
        _sum_at_once
        if equation_width(rank) <= MAX_SUMS_PER_AGGREGATION
        else _sum_row_by_row
    )
    packed_gram = np.zeros(equation_width(rank))
    if settings.implicit:
        gram_df = sum_equations(
            fixed_factors.selectExpr("0 AS id", "features"), "id", ("1", "0", "0"), rank
        )
        packed_gram += sum(np.array(row["equation"]) for row in gram_df.collect())

    @arrow_udf("array<double>")
    def solve_equations(equations: pa.Array) -> pa.Array:
        return to_vectors(
            solve(*unpack(to_matrix(equations) + packed_gram, rank), settings)
        )

    return sum_equations(paired, own_id, TERMS[settings.mode], rank).select(
        own_id,
        expr("CAST(penalty AS BIGINT) AS penalty"),
        solve_equations("equation").alias("features"),
    )


def _sum_at_once(
    paired: DataFrame, own_id: str, terms: Sequence[str], rank: int
) -> DataFrame:
    weight, target, penalty = terms
    elements = (f"CAST(features[{i}] AS DOUBLE) AS y{i}" for i in range(rank))
    sums = [
        *(f"sum({weight} * y{i} * y{j})" for i, j in zip(*np.triu_indices(rank))),
        *(f"sum({target} * y{i})" for i in range(rank)),
        f"sum({penalty})",
    ]
    unpacked = paired.selectExpr("*", *elements)
    return aggregate(
        unpacked, [own_id], equation=f"array({', '.join(sums)})", penalty=sums[-1]
    )


def _sum_row_by_row(
    paired: DataFrame, own_id: str, terms: Sequence[str], rank: int
) -> DataFrame:
    """Group by matrix row so that the number of aggregates grows only linearly with the rank."""
    weight, target, penalty = terms
    sums = ", ".join(f"sum({weight} * y * features[{j}])" for j in range(rank))
    matrix_rows = aggregate(
        paired.selectExpr("*", "posexplode(CAST(features AS ARRAY<DOUBLE>)) AS (i, y)"),
        [own_id, "i"],
        upper=f"slice(array({sums}), i + 1, {rank})",
        target=f"sum({target} * y)",
        penalty=f"sum({penalty})",
    )
    sorted_rows = "sort_array(collect_list(struct(i, upper, target)))"
    return aggregate(
        matrix_rows, [own_id], rows=sorted_rows, penalty="max(penalty)"
    ).selectExpr(
        own_id,
        "flatten(rows.upper) || rows.target || array(penalty) AS equation",
        "penalty",
    )


def equation_width(rank: int) -> int:
    return rank * (rank + 1) // 2 + rank + 1


def pack(
    matrices: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    rows, columns = np.triu_indices(targets.shape[1])
    return np.column_stack([matrices[:, rows, columns], targets, penalties])


def unpack(
    equations: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, columns = np.triu_indices(rank)
    indices = np.empty((rank, rank), np.intp)
    indices[rows, columns] = indices[columns, rows] = np.arange(len(rows))
    return (
        equations.take(indices, axis=1),
        equations[:, len(rows) : -1],
        equations[:, -1],
    )


def solve(
    matrices: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray,
    settings: AlsSettings,
) -> np.ndarray:
    """Solve a batch of normal equations, using the minimum-norm solution for singular systems."""
    # A zero penalty implies a zero right-hand side, so the solution is zero for any ridge term.
    ridges = settings.reg_lambda * np.maximum(penalties, 1)
    matrices = matrices + ridges[:, None, None] * np.eye(settings.rank)
    if settings.reg_lambda > 0:
        # With very large factors the ridge term can be lost to rounding, leaving a singular matrix.
        with suppress(np.linalg.LinAlgError):
            return np.linalg.solve(matrices, targets[..., None])[..., 0]
    return (np.linalg.pinv(matrices, 1e-12, hermitian=True) @ targets[..., None])[
        ..., 0
    ]
