"""Brute-force reference implementations of the models, computed one event at a time."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from tests.tables import read_rows

Vectors = dict[int, np.ndarray]


def read_rating_triples(data_dir: str) -> list[tuple[int, int, int]]:
    return read_rows(data_dir, "rating_events", "user_id", "movie_id", "rating")


def swap_user_and_movie(ratings: list[tuple]) -> list[tuple]:
    return [(movie, user, rating) for user, movie, rating in ratings]


def read_saved_vectors(data_dir: str, table: str) -> Vectors:
    return {id_: np.array(features) for id_, features in read_rows(data_dir, table)}


def read_catalog_ids(data_dir: str) -> set[int]:
    return {movie for (movie,) in read_rows(data_dir, "movies", "movie_id")}


def vectors_by_side(factors_df: DataFrame) -> tuple[Vectors, Vectors]:
    rows = factors_df.select("side", "id", "features").collect()
    assert len(rows) == len({(side, id_) for side, id_, _ in rows})
    return tuple(
        {id_: np.array(features) for side, id_, features in rows if side == target_side}
        for target_side in ("user", "movie")
    )


def refit(
    ratings: list[tuple], fixed_factors: Vectors, reg_lambda=1.0, implicit=False
) -> Vectors:
    """Solve for each entity's least-squares vector from (entity id, fixed id, rating) triples."""
    observations_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            observations_by_id[entity_id].append((fixed_factors[fixed_id], rating))
    gram_matrix = sum(np.outer(y, y) for y in fixed_factors.values())
    fitted = {}
    for entity_id, observations in observations_by_id.items():
        ridge = reg_lambda * np.eye(len(gram_matrix))
        if not implicit:
            matrix = sum(np.outer(y, y) + ridge for y, _ in observations)
            fitted[entity_id] = np.linalg.solve(
                matrix, sum(rating * y for y, rating in observations)
            )
        elif positives := [
            (y, rating - 2.5) for y, rating in observations if rating > 2.5
        ]:
            matrix = gram_matrix + sum(
                abs(rating - 2.5) * np.outer(y, y) for y, rating in observations
            )
            rhs = sum((1 + weight) * y for y, weight in positives)
            fitted[entity_id] = np.linalg.solve(matrix + len(positives) * ridge, rhs)
        else:
            fitted[entity_id] = np.zeros(len(ridge))
    return fitted


def top_k_recommendations(
    user_factors: Vectors, movie_factors: Vectors, ratings: list[tuple], k=20
) -> list[tuple]:
    """Return (user, rank, movie, score) for each user's top-k unrated movies."""
    rated_pairs = {row[:2] for row in ratings}
    rows = []
    for user, x in user_factors.items():
        scores = {
            movie: float(x @ y)
            for movie, y in movie_factors.items()
            if (user, movie) not in rated_pairs
        }
        top_movies = sorted(
            scores, key=lambda movie: (-round(scores[movie], 9), movie)
        )[:k]
        rows += [
            (user, rank, movie, scores[movie])
            for rank, movie in enumerate(top_movies, 1)
        ]
    return rows


def filter_vectors(vectors: Vectors, ids: set[int]) -> Vectors:
    return {id_: vector for id_, vector in vectors.items() if id_ in ids}


def assert_vectors(actual: Vectors, expected: Vectors, tolerance: float = 1e-7) -> None:
    assert actual.keys() == expected.keys()
    for id_, vector in expected.items():
        assert np.linalg.norm(actual[id_] - vector) <= tolerance * max(
            np.linalg.norm(vector), 1e-3
        )
