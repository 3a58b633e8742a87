"""Check job output against hand-computed results on a small synthetic dataset."""

from datetime import datetime, timedelta
from math import log2, sqrt

import pytest

from reelrank.plans import catalog, neighbours, profiling, quality, ratings, scoring
from tests.compare import assert_rows
from tests.statements import name_of
from tests.tables import MIDNIGHT, write_tables


def day(offset: int) -> datetime:
    """Return the naive UTC datetime `offset` days from the holdout cutoff."""
    return MIDNIGHT.replace(tzinfo=None) + timedelta(days=offset)


def vector(x: float, y: float) -> list[float]:
    return [x, y] + [0.0] * 8


# Predicted scores for movies 1, 2 and 3 are 1.5, 4.5 and 0 for user 1, and 0, 4 and 2 for user 2.
TABLES = {
    "movies": [
        (1, "A", "Drama"),
        (2, "B", " drama|Comedy"),
        (3, "C", "Comedy"),
        (4, " A", None),
    ],
    "movie_factors": [(1, vector(1, 0)), (2, vector(3, 4)), (3, vector(0, 2))],
    "user_factors": [(1, vector(1.5, 0)), (2, vector(0, 1))],
    "rating_events": [
        (1, 1, 2, day(-5), day(-1)),
        (1, 1, 4, None, day(-3)),
        (2, 3, 4, None, day(1)),
        (3, 9, 7, None, day(2)),
    ],
    "stored_ratings": [(1, 1, 2), (2, 3, 5), (2, 1, 3)],
    "stored_recommendations": [
        (1, 2, 4, 1, day(0)),
        (2, 2, 4, 2, day(0)),
        (2, 3, 2, 2, day(0)),
    ],
    "lookup_requests": [(1, 1, day(0)), (2, 8, day(0)), (3, None, day(0))],
}

EXPECTED_ROWS_BY_JOB = {
    ratings.rating_history: [
        (1, 1, 1, 2, day(-5), day(-3)),
        (1, 1, 2, 4, day(-3), None),
        (2, 3, 1, 4, day(1), None),
        (3, 9, 1, 7, day(2), None),
    ],
    ratings.reconcile_ratings: [
        (1, 1, 4, 2, "outdated"),
        (2, 3, 4, 5, "conflict"),
        (2, 1, None, 3, "not_logged"),
        (3, 9, 7, None, "not_stored"),
    ],
    profiling.rating_profiles: [
        (*entity, *profile)
        for entities, profile in [
            ([("user", 1), ("movie", 1)], (2, 1, 0, 3.0, 1.0, day(-3), day(-1))),
            ([("user", 2), ("movie", 3)], (1, 1, 0, 4.0, 0.0, day(1), day(1))),
            ([("user", 3), ("movie", 9)], (1, 1, 1, 7.0, 0.0, day(2), day(2))),
        ]
        for entity in entities
    ],
    profiling.unrated_candidates: [(1, 3, 1, 1), (2, 3, 1, 1), (3, 4, 2, 2)],
    catalog.catalog_gaps: [
        (2, "never_rated", "B", 0, 0),
        (4, "never_rated", " A", 0, 0),
        (9, "not_in_catalog", None, 1, 1),
    ],
    catalog.duplicate_titles: [(1, "A", 2, 2, 1), (4, " A", 0, 2, 1)],
    scoring.recommend_with_fallback: [
        (1, 1, 2, "model", 4.5),
        (1, 2, 3, "model", 0.0),
        (8, 1, 1, "popular", 1.0),
        (8, 2, 3, "popular", 1.0),
        (8, 3, 2, "popular", 0.0),
        (8, 4, 4, "popular", 0.0),
    ],
    scoring.recommend_by_genre: [
        (1, "drama", 1, 2, 4.5),
        (1, "comedy", 1, 2, 4.5),
        (1, "comedy", 2, 3, 0.0),
        (2, "drama", 1, 2, 4.0),
        (2, "drama", 2, 1, 0.0),
        (2, "comedy", 1, 2, 4.0),
    ],
    scoring.movie_audiences: [
        (1, 1, 2, 0.0),
        (2, 1, 1, 4.5),
        (2, 2, 2, 4.0),
        (3, 1, 1, 0.0),
    ],
    neighbours.similar_movies: [
        (1, 1, 2, "B", 0.6),
        (1, 2, 3, "C", 0.0),
        (2, 1, 3, "C", 0.8),
        (2, 2, 1, "A", 0.6),
        (3, 1, 2, "B", 0.8),
        (3, 2, 1, "A", 0.0),
    ],
    neighbours.explain_recommendations: [
        (1, 2, None, None, None),
        (2, 2, 3, "C", 0.8),
        (2, 3, 1, "A", 0.0),
    ],
    quality.prediction_error: [
        ("2", 1, 1, 1.5, 0.5, 0.5, 1.0),
        ("4", 2, 2, 1.75, 2.25, sqrt(10.25 / 2), sqrt(13 / 2)),
        ("7", 1, 0, None, None, None, None),
        ("all", 4, 3, 5 / 3, 5 / 3, sqrt(10.5 / 3), sqrt(14 / 3)),
    ],
    quality.ranking_quality: [(2, 1, 1, 0.05, 1.0, 1 / log2(3))],
    quality.recommendation_exposure: [
        (2, 2, 0, 1, 1.0, 2 / 3),
        (3, 1, 1, 2, 0.5, 1.0),
        (1, 0, 2, 3, 0.0, 1.0),
        (4, 0, 0, 4, 0.0, 1.0),
    ],
    quality.recommendation_uptake: [(1, 1, 0, 0, 0.0, None), (2, 2, 1, 1, 0.5, 4.0)],
    quality.genre_calibration: [(2, 2, 2, 0.25)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=name_of)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_rows(job(spark, data_dir), EXPECTED_ROWS_BY_JOB[job])
