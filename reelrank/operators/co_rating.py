"""Compute movie co-occurrence as a sparse product of the user-by-movie matrix with itself.

A self-join would produce m^2 rows for a user who rated m movies. Instead, each task computes one
*tile* of the product: a *block* of movies (rows) against one *stripe* of the catalog (columns). It
streams the histories of the block's raters into a count matrix of bounded size and emits only each
movie's top-k overlaps.

The exception is a hot movie with too many raters for one task. Its raters are split into *shards*,
whose partial counts are summed afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.functions.arrays import flatten, locate
from reelrank.functions.expressions import hash_bucket
from reelrank.functions.frames import PAIR_KEYS, aggregate, top_per_group, union_all
from reelrank.functions.skew import join_skewed
from reelrank.limits import MAX_HISTORY_LENGTH, SUM_BYTES, TASK_ROWS, TILE_SIZE
from reelrank.sources.folders import materialize

OVERLAPS_SCHEMA = "movie_id LONG, other_movie_id LONG, raters LONG, shared_users LONG"

# A tile's rating budget, as a multiple of the most raters a movie can have before it is sharded.
MOVIES_AT_THE_LIMIT = 16

# Rater histories are replicated to every block, so blocks do not shrink below this width just to
# use idle cores.
MIN_BLOCK_WIDTH = 64

# Each count takes four bytes, and a tile's matrix may use a quarter of ``SUM_BYTES``.
BYTES_PER_COUNT = 4 * 4

LONG_HISTORIES_PER_STEP = 256

# Movie ids and rater counts for a tile's rows and columns, sent once per tile.
TILE_METADATA_COLUMNS = ("own_ids", "own_raters", "other_ids", "other_raters")


def most_co_rated(events: DataFrame, k: int) -> DataFrame:
    """Return each movie's top ``k`` neighbours by Jaccard similarity of their raters.

    Ties are broken by lowest id.
    """
    group_keys = ["movie_id", "other_movie_id", "raters"]
    totals = aggregate(
        tile_overlaps(events, k), group_keys, shared_users="sum(shared_users)"
    )
    scored = totals.selectExpr("*", "shared_users / (raters - shared_users) AS jaccard")
    return top_per_group(
        scored, ["movie_id"], "jaccard DESC, other_movie_id", k
    ).select("movie_id", "rank", "other_movie_id", "shared_users", "jaccard")


def tile_overlaps(events: DataFrame, k: int) -> DataFrame:
    """Return co-occurrence counts per tile, limited to the top ``k`` pairs per movie and stripe.

    A sharded movie instead emits all partial counts from each shard. ``raters`` is the sum of both
    movies' rater counts.
    """
    spark = events.sparkSession
    layout, num_stripes, total_shards = _plan_tile_layout(events)
    shape = tuple(layout.selectExpr("max(row) + 1", "max(column) + 1").first())
    explode_stripes = f"explode(sequence(0, {num_stripes - 1})) AS stripe"

    indexed_ratings = join_skewed(events.select(PAIR_KEYS), layout, ["movie_id"])
    stripe_histories = aggregate(
        indexed_ratings, ["user_id", "stripe"], columns="collect_set(column)"
    )
    block_histories = aggregate(
        indexed_ratings, ["user_id", "block", "shards"], rows="collect_set(row)"
    )
    users = block_histories.selectExpr("*", explode_stripes).join(
        stripe_histories, ["user_id", "stripe"]
    )
    empty_metadata = (f"array() AS {name}" for name in TILE_METADATA_COLUMNS)
    users = users.selectExpr(
        "*", f"{hash_bucket('shards', 'user_id')} AS shard", *empty_metadata
    )

    def build_movie_lists(prefix: str, *keys: str) -> DataFrame:
        lists = aggregate(
            layout, keys, movies="sort_array(collect_list(struct(movie_id, raters)))"
        )
        ids = f"movies.movie_id AS {prefix}_ids"
        raters = f"movies.raters AS {prefix}_raters"
        return lists.selectExpr(*keys, ids, raters)

    blocks = build_movie_lists("own", "block", "shards").selectExpr(
        "*", explode_stripes
    )
    metadata = blocks.join(build_movie_lists("other", "stripe"), "stripe").selectExpr(
        "*",
        "explode(sequence(0, shards - 1)) AS shard",
        "array() AS rows",
        "array() AS columns",
    )
    tiles = union_all(users, metadata).selectExpr(
        f"(block + shard) * {num_stripes} + stripe AS tile",
        "shards",
        "rows",
        "columns",
        *TILE_METADATA_COLUMNS,
    )
    counter = _TileCounter(shape, k, TASK_ROWS.of(spark), MAX_HISTORY_LENGTH.of(spark))
    return tiles.repartitionById(total_shards * num_stripes, "tile").mapInArrow(
        counter.run, OVERLAPS_SCHEMA
    )


def _plan_tile_layout(events: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each movie's block and stripe position, the stripe count and the total shard count.

    All movies in a block have the same number of ``shards``. A ``block`` is identified by the
    index of its first shard.
    """
    spark = events.sparkSession
    task_rows = TASK_ROWS.of(spark)
    cores = spark.sparkContext.defaultParallelism
    shards_expr = (
        f"shiftleft(1, int(greatest(ceil(log2(raters / {task_rows})), 0))) AS shards"
    )
    rater_counts = aggregate(events, ["movie_id"], raters="count(DISTINCT user_id)")
    rater_counts = materialize(rater_counts.selectExpr("*", shards_expr), "raters")
    shard_tiers = aggregate(
        rater_counts, ["shards"], movies="count(*)", ratings="sum(raters)"
    ).collect()

    total_movies = max(sum(tier["movies"] for tier in shard_tiers), 1)
    num_stripes = ceil(total_movies / TILE_SIZE.of(spark))
    max_block_size = max(
        1, SUM_BYTES.of(spark) // BYTES_PER_COUNT * num_stripes // total_movies
    )
    block_expr, total_shards = "0", 0
    for num_shards, num_movies, num_ratings in shard_tiers:
        blocks_for_load = ceil(
            num_ratings / num_shards / (MOVIES_AT_THE_LIMIT * task_rows)
        )
        blocks_for_cores = min(
            ceil(cores / num_shards / num_stripes), num_movies // MIN_BLOCK_WIDTH
        )
        num_blocks = max(
            ceil(num_movies / max_block_size), blocks_for_load, blocks_for_cores
        )
        tier_expr = f"{total_shards} + {num_shards} * {hash_bucket(num_blocks, 'movie_id', 'shards')}"
        block_expr = f"IF(shards = {num_shards}, {tier_expr}, {block_expr})"
        total_shards = total_shards + num_blocks * num_shards

    bucketed = rater_counts.selectExpr(
        "*",
        f"{block_expr} AS block",
        f"{hash_bucket(num_stripes, 'movie_id')} AS stripe",
    )
    layout = bucketed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY block ORDER BY movie_id) - 1 AS row",
        "row_number() OVER (PARTITION BY stripe ORDER BY movie_id) - 1 AS column",
    )
    return materialize(layout, "movies"), num_stripes, max(total_shards, 1)


@dataclass(frozen=True)
class _TileCounter:
    """Co-occurrence counter for one tile.

    Each input row holds one user's ``rows`` and ``columns`` indices, except for one metadata row.
    """

    shape: tuple[int, int]
    k: int
    most_held: int
    longest_history: int

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, metadata = None, None
        for users in self._in_steps(batches):
            counts = np.zeros(self.shape, np.int32) if counts is None else counts
            lengths = pc.list_value_length(users["columns"]).to_numpy()
            _add_short_histories(counts, users.filter(lengths <= self.longest_history))
            _add_long_histories(counts, users.filter(lengths > self.longest_history))
            metadata = metadata or users.filter(lengths == 0)
        if metadata:
            yield from self._overlaps(counts, metadata)

    def _in_steps(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffer_size = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_size += len(batch["columns"].values)
            if buffer_size >= self.most_held:
                yield pa.Table.from_batches(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def _overlaps(
        self, counts: np.ndarray, metadata: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        block_movie_ids, block_raters, stripe_movie_ids, stripe_raters = (
            flatten(metadata[n])[0] for n in TILE_METADATA_COLUMNS
        )
        in_stripe, diagonal_columns = locate(stripe_movie_ids, block_movie_ids)
        counts[np.flatnonzero(in_stripe), diagonal_columns] = 0
        if metadata["shards"][0].as_py() == 1:
            for row, num_raters in zip(counts, block_raters):
                _keep_top_k(row, num_raters + stripe_raters, self.k)
        chunk_size = max(1, self.most_held // (4 * counts.shape[1]))
        for start in range(0, len(block_movie_ids), chunk_size):
            rows, columns = np.nonzero(counts[start : start + chunk_size])
            rows += start
            yield pa.record_batch(
                {
                    "movie_id": block_movie_ids[rows],
                    "other_movie_id": stripe_movie_ids[columns],
                    "raters": block_raters[rows] + stripe_raters[columns],
                    "shared_users": counts[rows, columns].astype(np.int64),
                }
            )


def _keep_top_k(counts: np.ndarray, rater_totals: np.ndarray, k: int) -> None:
    """Zero a movie's counts in place, except for the top ``k`` by Jaccard similarity.

    Ties are broken by lowest index.
    """
    nonzero = np.flatnonzero(counts)
    if len(nonzero) > k:
        shared_users = counts[nonzero]
        jaccard = shared_users / (rater_totals[nonzero] - shared_users)
        candidates = np.flatnonzero(jaccard >= np.partition(jaccard, -k)[-k])
        top_k = candidates[np.argsort(-jaccard[candidates], kind="stable")[:k]]
        counts[:] = 0
        counts[nonzero[top_k]] = shared_users[top_k]


def _add_short_histories(counts: np.ndarray, users: pa.Table) -> None:
    rows, lengths = flatten(users["rows"])
    sort_order = np.argsort(rows)
    histories = users["columns"].combine_chunks()
    raters = np.repeat(np.arange(len(lengths)), lengths)[sort_order]
    unique_rows, offsets = np.unique(rows[sort_order], return_index=True)
    for row, movie_raters in zip(unique_rows, np.split(raters, offsets[1:])):
        # A movie's raters are distinct, so their combined histories never exceed the input chunk.
        counts[row] += np.bincount(
            histories.take(movie_raters).values, minlength=counts.shape[1]
        )


def _add_long_histories(counts: np.ndarray, users: pa.Table) -> None:
    """Add co-occurrences from long histories to ``counts`` using a dense matrix product.

    This is much cheaper per overlap, and its cost does not grow with history length.
    """
    for start in range(0, len(users), LONG_HISTORIES_PER_STEP):
        chunk = users.slice(start, LONG_HISTORIES_PER_STEP)
        block_matrix, stripe_matrix = (
            np.zeros((len(chunk), size), np.float32) for size in counts.shape
        )
        for matrix, name in ((block_matrix, "rows"), (stripe_matrix, "columns")):
            indices, lengths = flatten(chunk[name])
            matrix[np.repeat(np.arange(len(chunk)), lengths), indices] = 1
        counts += (block_matrix.T @ stripe_matrix).astype(np.int32)
