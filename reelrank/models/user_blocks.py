"""Alternating user and movie updates over pairs that are partitioned by user only once.

There are far fewer movies than users. As long as the movie features are small enough to broadcast,
an iteration shuffles neither ratings nor user features: each task refits its users from the
broadcast and emits only partial sums per movie. A user has at most one pair per movie, so the same
size limit also bounds the partition skew that a single user can cause.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.arrays import locate, to_matrix, to_vectors
from reelrank.functions.frames import PAIR_KEYS, collect_if_small, union_all
from reelrank.limits import BLOCK_EVENTS, SUM_BYTES
from reelrank.sources.folders import materialize

# Below this many events per block, task startup overhead outweighs the extra parallelism.
MIN_BLOCK_EVENTS = 100_000

# Arrays are stored in binary columns, which transfer to Python much faster than array columns.
# These are the dtypes of a block's arrays; any array not listed holds doubles.
LAYOUT = {
    "user_ids": np.int64,
    "user_sizes": np.int32,
    "movies": np.int32,
    "movie_sizes": np.int32,
    "movie_of": np.int32,
    "by_movie": np.int32,
}
SHARD_SCHEMA = "shard LONG, movies BINARY, sums BINARY, common BINARY"


@dataclass(frozen=True)
class Block:
    """A partition of users with all their user-movie pairs, sorted by user.

    Attributes:
        user_ids: IDs of the users in this block.
        user_sizes: Number of pairs per user.
        movies: Global indices of the movies in this block.
        movie_sizes: Number of pairs per movie in this block.
        movie_of: Global movie index of each pair.
        by_movie: Indices that sort the pairs by movie.
        first_users: Flattened initial user features, if provided.
        terms: Per-pair values, keyed by column name.
    """

    user_ids: np.ndarray
    user_sizes: np.ndarray
    movies: np.ndarray
    movie_sizes: np.ndarray
    movie_of: np.ndarray
    by_movie: np.ndarray
    first_users: np.ndarray | None
    terms: dict[str, np.ndarray]

    def user_of(self) -> np.ndarray:
        """Return each pair's index into ``user_ids``."""
        return np.repeat(np.arange(len(self.user_ids)), self.user_sizes)


class UpdateRule(Protocol):
    """The user and movie update steps of an alternating algorithm."""

    sums_per_movie: int

    def fit_users(self, block: Block, movies: np.ndarray) -> np.ndarray:
        """Compute the block's user features from the features of all movies."""

    def movie_sums(
        self, block: Block, users: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of partial sums per movie in the block, and a row shared by all movies."""

    def fit_movies(self, sums: np.ndarray) -> np.ndarray:
        """Compute features for a batch of movies from their sums across all blocks."""


# Returns the user features for a block.
UserFeaturesFn = Callable[[Block], np.ndarray]


def alternate_in_blocks(
    pairs: DataFrame,
    movies: DataFrame,
    rule: UpdateRule,
    iterations: int,
    initial_users: DataFrame | None = None,
    user_blocks: int | None = None,
    movie_blocks: int | None = None,
) -> tuple[DataFrame, DataFrame] | None:
    """Alternately refit movies and then users, and return the user and movie ``features``.

    Returns None if there are too many movies for this method. The blocks are cached with their
    short lineage intact, so losing an executor only requires recomputing that executor's blocks.

    Args:
        pairs: One row per user-movie pair, with the numeric terms that the rule needs.
        movies: Every ``movie_id`` in ``pairs``, with its ``events`` count and initial ``features``.
        rule: Update rule applied in each iteration.
        iterations: Number of iterations.
        initial_users: Initial user ``features``; missing users start at zero. If omitted, users
            are initialized by fitting them to the movie features.
        user_blocks: Minimum number of user partitions; by default, based on the event count.
        movie_blocks: Number of shards for aggregating movie sums; by default, based on their size.
    """
    spark = pairs.sparkSession
    max_movies = SUM_BYTES.of(spark) // (8 * rule.sums_per_movie)
    local_movies = collect_if_small(movies, max_movies)
    if local_movies is None:
        return None
    if not local_movies.num_rows:
        empty_factors = movies.select("movie_id", "features")
        return empty_factors.toDF("user_id", "features"), empty_factors

    local_movies = local_movies.sort_by("movie_id")
    movie_ids = local_movies["movie_id"].to_numpy()
    features = to_matrix(local_movies["features"])
    user_blocks = block_count(
        spark, local_movies["events"].to_numpy().sum(), user_blocks
    )
    if movie_blocks is None and user_blocks * len(movie_ids) > max_movies // 4:
        movie_blocks = spark.sparkContext.defaultParallelism

    blocks = _to_blocks(
        pairs, initial_users, movie_ids, features.shape[1], user_blocks
    ).persist()
    try:
        for iteration in range(iterations):
            with _broadcast_user_solver(spark, rule, features) as users_of:
                if iteration == 0 and initial_users is not None:
                    users_of = _initial_user_features
                features = _next_movies(
                    blocks, users_of, rule, len(movie_ids), movie_blocks
                )
        with _broadcast_user_solver(spark, rule, features) as users_of:
            users = materialize(_user_table(blocks, users_of), "users")
    finally:
        blocks.unpersist()
    movie_factors = pa.table({"movie_id": movie_ids, "features": to_vectors(features)})
    return users, spark.createDataFrame(movie_factors)


def block_count(spark: SparkSession, events: int, wanted: int | None) -> int:
    """Return ``wanted`` or a count balanced across cores, increased if blocks would be too large."""
    cores = spark.sparkContext.defaultParallelism
    min_blocks = ceil(events / BLOCK_EVENTS.of(spark))
    balanced_blocks = min(
        cores * ceil(min_blocks / cores), ceil(events / MIN_BLOCK_EVENTS)
    )
    return max(min_blocks, wanted or balanced_blocks)


@contextmanager
def _broadcast_user_solver(
    spark: SparkSession, rule: UpdateRule, movies: np.ndarray
) -> Iterator[UserFeaturesFn]:
    broadcast_movies = spark.sparkContext.broadcast(movies)
    try:
        yield lambda block: rule.fit_users(block, broadcast_movies.value)
    finally:
        broadcast_movies.destroy()


def _initial_user_features(block: Block) -> np.ndarray:
    return block.first_users.reshape(len(block.user_ids), -1)


def _to_blocks(
    pairs: DataFrame,
    initial_users: DataFrame | None,
    movie_ids: np.ndarray,
    num_features: int,
    count: int,
) -> DataFrame:
    """Partition pairs by user and serialize each block as one row, with a binary column per array."""
    terms = [name for name in pairs.columns if name not in PAIR_KEYS]
    names = [*LAYOUT, *terms]
    if initial_users is not None:
        # These rows have a null movie_id. Empty arrays convert to Arrow much faster than null ones.
        initial_rows = initial_users.select("user_id", "features")
        pairs = union_all(pairs.selectExpr("*", "array() AS features"), initial_rows)
        names.append("first_users")

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            arrays = _block_arrays(
                pa.Table.from_batches(batches), movie_ids, terms, num_features
            )
            if len(arrays["user_ids"]):
                typed_arrays = (
                    np.asarray(arrays[name], LAYOUT.get(name, float)) for name in names
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in typed_arrays], names=names
                )

    schema = ", ".join(f"{name} BINARY" for name in names)
    return pairs.repartition(count, "user_id").mapInArrow(serialize_partition, schema)


def _block_arrays(
    rows: pa.Table, movie_ids: np.ndarray, terms: list[str], num_features: int
) -> dict[str, np.ndarray]:
    pairs = rows.select([*PAIR_KEYS, *terms]).drop_null()
    user_ids, user_indices = np.unique(pairs["user_id"].to_numpy(), return_inverse=True)
    movie_indices = np.searchsorted(movie_ids, pairs["movie_id"].to_numpy())
    # The sort key is unique, so a recomputed block produces exactly the same sums.
    sort_order = np.argsort(user_indices * len(movie_ids) + movie_indices)
    user_indices = user_indices[sort_order]
    movie_indices = movie_indices[sort_order]
    movie_sizes = np.bincount(movie_indices)
    arrays = {
        "user_ids": user_ids,
        "user_sizes": np.bincount(user_indices),
        "movies": np.flatnonzero(movie_sizes),
        "movie_sizes": movie_sizes[movie_sizes > 0],
        "movie_of": movie_indices,
        "by_movie": np.argsort(movie_indices * len(user_ids) + user_indices),
        **{name: pairs[name].to_numpy()[sort_order] for name in terms},
    }
    if "features" in rows.column_names and len(user_ids):
        initial_rows = rows.filter(rows["movie_id"].is_null())
        has_pairs, indices = locate(user_ids, initial_rows["user_id"].to_numpy())
        arrays["first_users"] = np.zeros((len(user_ids), num_features))
        arrays["first_users"][indices] = to_matrix(initial_rows["features"]).reshape(
            -1, num_features
        )[has_pairs]
    return arrays


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in zip(*batch.columns):
            arrays = {
                name: np.frombuffer(value.as_buffer(), LAYOUT.get(name, float))
                for name, value in zip(batch.column_names, row)
            }
            layout = [arrays.pop(name) for name in LAYOUT]
            yield Block(*layout, arrays.pop("first_users", None), terms=arrays)


def _user_table(blocks: DataFrame, users_of: UserFeaturesFn) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            features = to_vectors(users_of(block))
            yield pa.record_batch({"user_id": block.user_ids, "features": features})

    return blocks.mapInArrow(fit_partition, "user_id LONG, features ARRAY<DOUBLE>")


def _next_movies(
    blocks: DataFrame,
    users_of: UserFeaturesFn,
    rule: UpdateRule,
    movie_count: int,
    tasks: int | None,
) -> np.ndarray:
    """Refit all movies in ``tasks`` shards. If None, the sums are small enough to collect to the driver."""
    num_shards = min(tasks or 1, movie_count)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            sums, common = rule.movie_sums(block, users_of(block))
            shard_ids = block.movies % num_shards
            end_offsets = np.cumsum(np.bincount(shard_ids, minlength=num_shards))
            indices_by_shard = np.split(np.argsort(shard_ids), end_offsets[:-1])
            yield pa.record_batch(
                {
                    "shard": np.arange(num_shards),
                    "movies": [
                        block.movies[indices].tobytes() for indices in indices_by_shard
                    ],
                    "sums": [sums[indices].tobytes() for indices in indices_by_shard],
                    "common": [common.tobytes()] * num_shards,
                }
            )

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((ceil(movie_count / num_shards), rule.sums_per_movie))
        common_totals = np.zeros(rule.sums_per_movie)
        for shard, movies, sums, common in (
            row for b in batches for row in zip(*b.columns)
        ):
            local_indices = (
                np.frombuffer(movies.as_buffer(), LAYOUT["movies"]) // num_shards
            )
            totals[local_indices] += np.frombuffer(sums.as_buffer()).reshape(
                -1, rule.sums_per_movie
            )
            common_totals += np.frombuffer(common.as_buffer())
        positions = np.arange(shard.as_py(), movie_count, num_shards)
        features = to_vectors(rule.fit_movies(totals[: len(positions)] + common_totals))
        yield pa.record_batch({"position": positions, "features": features})

    partial_sums = blocks.mapInArrow(compute_partial_sums, SHARD_SCHEMA)
    if tasks is None:
        fitted = pa.Table.from_batches(fit_shard(partial_sums.toArrow().to_batches()))
    else:
        by_shard = partial_sums.groupBy("shard")
        fitted = by_shard.applyInArrow(
            fit_shard, "position LONG, features ARRAY<DOUBLE>"
        ).toArrow()
    return to_matrix(fitted.sort_by("position")["features"])
