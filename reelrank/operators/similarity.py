"""Cosine similarity search over factor vectors for similar movies, similar users and explanations."""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from reelrank.functions.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    to_matrix,
    to_vectors,
)
from reelrank.functions.expressions import LIKED, hash_bucket
from reelrank.functions.frames import PAIR_KEYS, aggregate, top_per_group, union_all
from reelrank.functions.search import SCORES_PER_STEP, Exclusions, ExactSearch
from reelrank.functions.skew import join_skewed, repartition_across_cores
from reelrank.limits import BROADCAST_VECTORS, TILE_SIZE
from reelrank.operators.catalog import in_catalog, with_titles
from reelrank.operators.matching import top_matches
from reelrank.operators.vectors import normalize_factors, sample_vectors
from reelrank.sources.folders import materialize

# Cosine similarities are compared at this precision so that parallel vectors tie.
COSINE_DECIMALS = 9

# Number of recommended movies compared with a user's liked movies per matrix multiplication.
LIST_CHUNK_SIZE = 32

EXPLANATIONS_SCHEMA = (
    "user_id LONG, movie_id LONG, because_movie_id LONG, similarity DOUBLE"
)


def find_similar_movies(
    movie_factors: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Find each catalog movie's ``k`` most similar other catalog movies, with their titles."""
    vectors = normalize_factors(in_catalog(movie_factors, movies), "movie_id")
    matches = top_matches(
        repartition_across_cores(vectors, "movie_id").toDF("query_id", "vector"),
        vectors.toDF("target_id", "vector"),
        k,
        exclude_self=True,
        decimals=COSINE_DECIMALS,
    ).toDF("movie_id", "rank", "similar_movie_id", "similarity")
    return with_titles(matches, movies, "similar_movie_id", "similar_title").select(
        "movie_id", "rank", "similar_movie_id", "similar_title", "similarity"
    )


def find_similar_users_approx(
    user_factors: DataFrame, k: int, cells_per_user: int = 12
) -> DataFrame:
    """Find each user's ``k`` approximate nearest neighbours, with exact cosine similarities.

    Uses an inverted file (IVF) index with sqrt(n) of the n users sampled as centroids. Each user
    is indexed in the nearest ``cells_per_user`` cells and probes only the nearest one, so the cost
    is O(n * sqrt(n)). The default gives about 90% recall on uniformly distributed 10-dimensional
    vectors, and higher recall on clustered ones.
    """
    spark = user_factors.sparkSession
    users = normalize_factors(user_factors, "user_id")
    cell_count = max(
        k + 1, min(isqrt(user_factors.count()), BROADCAST_VECTORS.of(spark))
    )
    sampled_ids, centroids = sample_vectors(users, "user_id", "vector", cell_count)
    centroids = np.unique(centroids, axis=0)
    broadcast_centroids = spark.sparkContext.broadcast(centroids)

    @arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        nearest = ExactSearch(broadcast_centroids.value, cells_per_user)(
            to_matrix(vectors), Exclusions()
        )
        return to_vectors(nearest.columns.astype(np.int32).reshape(len(vectors), -1))

    indexed_users = repartition_across_cores(users, "user_id").withColumn(
        "cells", find_nearest_cells("vector")
    )
    indexed_users = materialize(indexed_users, "cells")
    # Replicate k + 1 users to every cell so that even sparse cells return k neighbours.
    is_replicated = (
        col("user_id").isin(sampled_ids[: k + 1].tolist()).alias("is_everywhere")
    )
    # Ties go to the lower id, so only the first k + 1 users with identical vectors can be returned.
    hashed_users = indexed_users.select(
        "*", is_replicated, xxhash64("vector").alias("vector_hash")
    )
    candidates = top_per_group(
        hashed_users, ["vector_hash", "is_everywhere"], "user_id", k + 1
    )
    candidates = materialize(candidates, "cells")
    cells_expr = f"CAST(IF(is_everywhere, sequence(0, {len(centroids) - 1}), cells) AS ARRAY<STRING>)"
    matches = top_matches(
        indexed_users.selectExpr(
            "user_id AS query_id", "vector", "CAST(cells[0] AS STRING) AS shelf"
        ),
        candidates.selectExpr(
            "user_id AS target_id", "vector", f"explode({cells_expr}) AS shelf"
        ),
        k,
        exclude_self=True,
        many_targets=True,
    )
    return matches.drop("shelf").toDF(
        "user_id", "rank", "similar_user_id", "similarity"
    )


def with_explanations(
    recommendations: DataFrame,
    ratings: DataFrame,
    movie_factors: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Explain each recommendation with the most similar other catalog movie that the user liked.

    The explanation is null if there is no such movie or the recommended movie's vector is missing
    or zero. A user's recommended and liked lists are collected into one row, each bounded by the
    size of the factor table. When that table is large, the lists are split into hash buckets and
    the best match across all bucket pairs is selected.
    """
    vectors = normalize_factors(movie_factors, "movie_id")
    bucket_count = 1 + movie_factors.count() // TILE_SIZE.of(movies.sparkSession)
    bucket_expr = hash_bucket(bucket_count, "movie_id")
    all_buckets_expr = f"explode(sequence(0, {bucket_count - 1}))"
    recommended = recommendations.selectExpr(
        *PAIR_KEYS,
        "false AS is_liked",
        f"{bucket_expr} AS recommended_slice",
        f"{all_buckets_expr} AS liked_slice",
    )
    liked = in_catalog(ratings.filter(LIKED), movies).selectExpr(
        *PAIR_KEYS,
        "true AS is_liked",
        f"{bucket_expr} AS liked_slice",
        f"{all_buckets_expr} AS recommended_slice",
    )
    tile_keys = ["user_id", "recommended_slice", "liked_slice"]
    # Only ids are shuffled, provided the vectors are small enough for a broadcast join afterwards.
    entries = union_all(recommended, liked)
    entries = join_skewed(
        entries.repartition(*tile_keys), vectors, ["movie_id"], like=entries
    )
    movie_lists = aggregate(
        entries,
        tile_keys,
        recommended="collect_list(IF(is_liked, NULL, struct(movie_id, vector)))",
        liked="collect_list(IF(is_liked, struct(movie_id, vector), NULL))",
    )
    explanations = movie_lists.filter("size(recommended) > 0").mapInArrow(
        _find_most_similar_liked, EXPLANATIONS_SCHEMA
    )
    if bucket_count > 1:
        order_by = (
            f"rint(similarity * 1e{COSINE_DECIMALS}D) DESC NULLS LAST, because_movie_id"
        )
        explanations = top_per_group(explanations, PAIR_KEYS, order_by, 1)
    all_explanations = union_all(
        explanations,
        recommendations.select(PAIR_KEYS).join(vectors, "movie_id", "anti"),
    )
    return with_titles(
        all_explanations, movies, "because_movie_id", "because_title"
    ).select(*PAIR_KEYS, "because_movie_id", "because_title", "similarity")


def _find_most_similar_liked(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        movie_ids, vectors, offsets = _flatten_and_sort_lists(batch["recommended"])
        liked_ids, liked_vectors, liked_offsets = _flatten_and_sort_lists(
            batch["liked"]
        )
        nearest_ids = np.zeros_like(movie_ids)
        similarities = np.full(len(movie_ids), -np.inf)
        for recommended_idx, liked_idx in _iter_padded_indices(offsets, liked_offsets):
            cosines = vectors[recommended_idx] @ liked_vectors[liked_idx].mT
            cosines[
                movie_ids[recommended_idx][:, :, None] == liked_ids[liked_idx][:, None]
            ] = -np.inf
            nearest_idx = cosines.round(COSINE_DECIMALS).argmax(axis=2)
            nearest_ids[recommended_idx] = np.take_along_axis(
                liked_ids[liked_idx], nearest_idx, axis=1
            )
            similarities[recommended_idx] = np.take_along_axis(
                cosines, nearest_idx[..., None], axis=2
            )[..., 0]
        is_unmatched = np.isinf(similarities)
        yield pa.record_batch(
            {
                "user_id": np.repeat(batch["user_id"].to_numpy(), np.diff(offsets)),
                "movie_id": movie_ids,
                "because_movie_id": pa.array(nearest_ids, mask=is_unmatched),
                "similarity": pa.array(similarities, mask=is_unmatched),
            }
        )


def _iter_padded_indices(
    offsets: np.ndarray, liked_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield recommended and liked movie indices, with one row per chunk of a user's recommendations.

    Lists are padded to a few common lengths by repeating their last entry, so that many users
    share one batched matrix multiplication.
    """
    liked_counts = np.diff(liked_offsets)
    chunk_counts = -(-np.diff(offsets) // LIST_CHUNK_SIZE) * (liked_counts > 0)
    chunk_users = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_starts = offsets[chunk_users] + LIST_CHUNK_SIZE * positions_in_runs(
        chunk_counts
    )
    padded_lengths = 1 << np.ceil(np.log2(liked_counts[chunk_users])).astype(np.int64)
    for length in np.unique(padded_lengths):
        chunk_idx = np.flatnonzero(padded_lengths == length)
        batch_size = max(1, SCORES_PER_STEP // (LIST_CHUNK_SIZE * length))
        for batch_chunks in np.split(
            chunk_idx[:, None], range(batch_size, len(chunk_idx), batch_size)
        ):
            user_idx = chunk_users[batch_chunks]
            yield (
                np.minimum(
                    chunk_starts[batch_chunks] + np.arange(LIST_CHUNK_SIZE),
                    offsets[user_idx + 1] - 1,
                ),
                np.minimum(
                    liked_offsets[user_idx] + np.arange(length),
                    liked_offsets[user_idx + 1] - 1,
                ),
            )


def _flatten_and_sort_lists(
    movie_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the lists into ids, vectors and list offsets, sorting each list by movie id."""
    entries = movie_lists.flatten()
    lengths = movie_lists.value_lengths().to_numpy()
    ids = entries.field("movie_id").to_numpy()
    order = np.lexsort((ids, np.repeat(np.arange(len(lengths)), lengths)))
    return (
        ids[order],
        to_matrix(entries.field("vector"))[order],
        lengths_to_offsets(lengths),
    )
