"""Tests for connected components of the rating graph and for user segmentation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from reelrank.models.segments import MEANS_SCHEMA
from reelrank.plans.neighbours import segment_users
from reelrank.plans.profiling import rating_graph_components
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import make_events, write_tables


def find_components_bfs(ratings):
    adjacency = defaultdict(set)
    for user, movie, _ in ratings:
        adjacency["user", user].add(("movie", movie))
        adjacency["movie", movie].add(("user", user))
    unvisited = set(adjacency)
    while unvisited:
        component, frontier = set(), {next(iter(unvisited))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(adjacency.get, frontier)) - component
        unvisited -= component
        users = [id_ for side, id_ in component if side == "user"]
        yield from (
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        )


@pytest.fixture(scope="module")
def chains_dir(tmp_path_factory):
    """Write a shuffled chain of 150 users, an ascending chain of 40 and an isolated edge."""
    ids = random.Random(0).sample(range(151), 151)
    edges = [*zip(ids, ids[1:]), *((n, n + 1) for n in range(200, 240))]
    ratings = [(a, movie, 3) for a, b in edges for movie in (a, b)] + [(500, 600, 1)]
    return write_tables(
        tmp_path_factory.mktemp("chains"), rating_events=make_events(*ratings)
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "chains_dir", "empty_dir"])
def test_connected_components_match_bfs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = find_components_bfs(brute_force.read_rating_triples(data_dir))
    assert_rows(rating_graph_components(spark, data_dir), expected)


def test_contracts_graph_too_large_for_one_task(spark, chains_dir, tight_limits):
    expected = find_components_bfs(brute_force.read_rating_triples(chains_dir))
    assert_rows(rating_graph_components(spark, chains_dir), expected)


def run_and_verify_segmentation(spark, data_dir, store, num_segments):
    """Segment users, verify the stored centroids and return user vectors and squared distances."""
    user_factors = brute_force.read_saved_vectors(data_dir, "user_factors")
    users, segments, distances = zip(
        *collect_rows(segment_users(spark, data_dir, store.root))
    )
    vectors, segments = np.array([user_factors[user] for user in users]), np.array(
        segments
    )
    assert sorted(users) == sorted(user_factors) and set(segments) == set(
        range(num_segments)
    )

    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(num_segments)]
    )
    stored_centroids_df = (
        store.table("segment_means", MEANS_SCHEMA).read().select("segment", "features")
    )
    assert_rows(stored_centroids_df, enumerate(centroids.tolist()))
    centroid_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), segments]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.9
    return vectors, distances


def test_segments_meet_minimum_explained_variance(spark, medium_dir, store):
    vectors, distances = run_and_verify_segmentation(spark, medium_dir, store, 8)
    assert sum(distances) < 0.55 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(("rare", "count"), [(0, 1), (4, 5), (9, 8)])
def test_duplicate_vectors_produce_no_empty_segments(
    spark, tmp_path, store, rare, count
):
    vectors = [[0.0] * 10] * 300 + [[100.0**-n] * 10 for n in range(rare)]
    data_dir = write_tables(tmp_path, user_factors=list(enumerate(vectors)))
    run_and_verify_segmentation(spark, data_dir, store, count)


def test_empty_input_produces_no_segments(spark, empty_dir):
    assert_rows(segment_users(spark, empty_dir), [])
