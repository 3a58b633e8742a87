"""Top-k maximum inner product search between query and target vectors, without a cross join.

Recommendations, audiences and neighbours all use this search. Scores are computed inside tasks as
small matrix products, so Spark only moves vectors, exclusions and the top matches.

* A small target set is broadcast, and the queries are repartitioned according to the workload.
* Otherwise both sides are hashed into blocks of bounded size, each pair of blocks is searched as
  one tile, and a window function selects the overall top k from the per-tile results.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from reelrank.errors import InputError
from reelrank.functions.arrays import flatten, locate, to_matrix
from reelrank.functions.expressions import hash_bucket
from reelrank.functions.frames import (
    aggregate,
    collect_if_small,
    run_concurrently,
    top_per_group,
    union_all,
)
from reelrank.functions.search import Exclusions, ExactSearch, Matches
from reelrank.functions.skew import join_skewed
from reelrank.limits import BROADCAST_VECTORS, TILE_SIZE
from reelrank.sources.folders import materialize

Search = Callable[[np.ndarray, Exclusions], Matches]

# Maps each target group (``shelf``) to its target ids, in ascending order, and their vectors.
Shelves = dict[str, tuple[np.ndarray, np.ndarray]]

# Minimum targets per tile when shrinking tiles to use idle cores.
MIN_TILE_SIZE = 5_000

# Minimum number of scores that justifies a task on an idle core, and the maximum per task.
FEWEST_SCORES, MOST_SCORES = 1 << 22, 1 << 34

MATCH_SCHEMA = "query_id BIGINT, shelf STRING, rank INT, target_id BIGINT, score DOUBLE"


def top_matches(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    *,
    excluded: DataFrame | None = None,
    exclude_self: bool = False,
    decimals: int | None = None,
    search: Callable[[np.ndarray], Search] | None = None,
    many_targets: bool = False,
) -> DataFrame:
    """Rank each query's top ``k`` targets by descending score, breaking ties by lowest id.

    Args:
        queries: ``query_id`` and ``vector``.
        targets: ``target_id`` and ``vector``. An optional string column ``shelf`` splits them into
            groups that are ranked separately. If the queries also have that column, each query
            searches only its own group.
        k: Maximum number of matches per query and group.
        excluded: Pairs of ``query_id`` and ``target_id`` to exclude; duplicates are allowed.
        exclude_self: Whether to exclude the target with the same id as the query.
        decimals: Compare scores after rounding to this many decimal places.
        search: Factory that builds a search over a target matrix. Defaults to exact search.
        many_targets: Skip the broadcast attempt, for target sets that grow with the data.

    Returns:
        ``query_id``, ``shelf`` if the targets have one, ``rank``, ``target_id`` and ``score``.
    """
    if k < 1:
        raise InputError(f"A list needs at least one place, not {k}.")
    has_groups = "shelf" in targets.columns
    targets = targets.selectExpr(
        "target_id", "vector", "shelf" if has_groups else "'' AS shelf"
    )
    matcher = _Matcher(
        search or (lambda matrix: ExactSearch(matrix, k, decimals)), exclude_self
    )

    spark, local_targets = queries.sparkSession, None
    if not many_targets:
        broadcast_limit = BROADCAST_VECTORS.of(spark)
        local_targets, query_count = run_concurrently(
            spark, lambda: collect_if_small(targets, broadcast_limit), queries.count
        )
    if local_targets is not None:
        repartitioned = queries.repartition(
            _estimate_num_partitions(spark, query_count * local_targets.num_rows),
            "query_id",
        )
        matches = _match_by_broadcast(repartitioned, local_targets, excluded, matcher)
    else:
        matches, tiles_per_query = _match_by_tiles(queries, targets, excluded, matcher)
        if tiles_per_query > 1:
            score_expr = "score" if decimals is None else f"rint(score * 1e{decimals}D)"
            order_by = f"{score_expr} DESC, target_id"
            matches = top_per_group(
                matches.drop("rank"), ["query_id", "shelf"], order_by, k
            )
    matches = matches.select("query_id", "shelf", "rank", "target_id", "score")
    return matches if has_groups else matches.drop("shelf")


@dataclass(frozen=True)
class _Matcher:
    """Runs the top-k search on Arrow data within a single task."""

    new_search: Callable[[np.ndarray], Search]
    exclude_self: bool

    def match(
        self, batches: Iterable[pa.Table], target_groups: Shelves
    ) -> Iterator[pa.RecordBatch]:
        get_search = cache(lambda group: self.new_search(target_groups[group][1]))
        for batch in batches:
            has_groups = "shelf" in batch.column_names
            for group, queries in (
                _split_by_group(batch)
                if has_groups
                else zip(target_groups, repeat(batch))
            ):
                if group not in target_groups or not queries.num_rows:
                    continue
                target_ids = target_groups[group][0]
                matches = get_search(group)(
                    to_matrix(queries["vector"]), self._barred(queries, target_ids)
                )
                yield pa.record_batch(
                    {
                        "query_id": queries["query_id"].to_numpy()[matches.rows],
                        "shelf": pa.repeat(group, len(matches.rows)),
                        "rank": matches.ranks().astype(np.int32),
                        "target_id": target_ids[matches.columns],
                        "score": matches.scores,
                    }
                )

    def _barred(self, queries: pa.Table, target_ids: np.ndarray) -> Exclusions:
        excluded_ids, lengths = flatten(queries["excluded"])
        if self.exclude_self:
            excluded_ids = np.insert(
                excluded_ids, np.cumsum(lengths), queries["query_id"].to_numpy()
            )
            lengths = lengths + 1
        found, columns = locate(target_ids, excluded_ids)
        return Exclusions(np.repeat(np.arange(len(lengths)), lengths)[found], columns)


def _to_target_groups(targets: pa.Table) -> Shelves:
    return {
        group: (rows["target_id"].to_numpy(), to_matrix(rows["vector"]))
        for group, rows in _split_by_group(targets.sort_by("target_id"))
    }


def _split_by_group(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    groups = table["shelf"].combine_chunks().dictionary_encode()
    codes = groups.indices.to_numpy()
    sorted_table = table.take(np.argsort(codes, kind="stable"))
    start = 0
    for group, size in zip(groups.dictionary.to_pylist(), np.bincount(codes)):
        yield group, sorted_table.slice(start, size)
        start += size


def _with_exclusions(
    queries: DataFrame, excluded: DataFrame | None, join_keys: list[str]
) -> DataFrame:
    """Add the distinct ``excluded`` ids. Callers pass only known targets, which bounds each set."""
    if excluded is None:
        return queries.selectExpr("*", "CAST(array() AS ARRAY<BIGINT>) AS excluded")
    exclusion_sets = aggregate(excluded, join_keys, ids="collect_set(target_id)")
    # Empty arrays convert to Arrow much faster than null ones.
    joined = queries.join(exclusion_sets, join_keys, "left")
    return joined.selectExpr(*queries.columns, "coalesce(ids, array()) AS excluded")


def _estimate_num_partitions(spark: SparkSession, num_scores: int) -> int:
    """Estimate the partition count from the number of scores to compute.

    Spark would size partitions by the queries' bytes, which is a poor proxy for this workload.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(num_scores / FEWEST_SCORES)
    )
    return max(parallelism, ceil(num_scores / MOST_SCORES), 1)


def _match_by_broadcast(
    queries: DataFrame, targets: pa.Table, excluded: DataFrame | None, matcher: _Matcher
) -> DataFrame:
    spark = queries.sparkSession
    broadcast_groups = spark.sparkContext.broadcast(_to_target_groups(targets))
    if excluded is not None:
        target_ids = broadcast(spark.createDataFrame(targets.select(["target_id"])))
        excluded = excluded.join(target_ids, "target_id", "semi")

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return matcher.match(map(pa.table, batches), broadcast_groups.value)

    return _with_exclusions(queries, excluded, ["query_id"]).mapInArrow(
        match_partition, MATCH_SCHEMA
    )


def _match_by_tiles(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    matcher: _Matcher,
) -> tuple[DataFrame, int]:
    """Return each tile's top matches and the maximum number of tiles per query."""
    target_ids = targets.select("target_id")
    group_keys = {"shelf"} & set(queries.columns)
    queries, targets, max_target_blocks = (
        _with_block_counts_per_group if group_keys else _with_block_counts
    )(queries, targets)

    target_block_expr = f"{hash_bucket('target_blocks', 'target_id')} AS target_block"
    if excluded is not None:
        excluded = join_skewed(excluded, target_ids, ["target_id"], "semi")
        if group_keys:
            block_counts = queries.select("query_id", "target_blocks")
            excluded = join_skewed(excluded, block_counts, ["query_id"])
        else:
            excluded = excluded.withColumn("target_blocks", lit(max_target_blocks))
        excluded = excluded.selectExpr("*", target_block_expr)
    queries = queries.selectExpr(
        "* EXCEPT (query_blocks, target_blocks)",
        f"{hash_bucket('query_blocks', 'query_id')} AS query_block",
        "explode(sequence(0, CAST(target_blocks - 1 AS INT))) AS target_block",
    )
    # Both sides may share lineage, so re-alias the columns to keep the cogroup unambiguous.
    targets = targets.toDF(*targets.columns).selectExpr(
        "* EXCEPT (query_blocks, target_blocks)",
        "explode(sequence(0, CAST(query_blocks - 1 AS INT))) AS query_block",
        target_block_expr,
    )
    prepared_queries = _with_exclusions(queries, excluded, ["query_id", "target_block"])

    def match_tile(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        batches = list(matcher.match([tile_queries], _to_target_groups(tile_targets)))
        return pa.Table.from_batches(batches) if batches else pa.table({})

    tile_keys = ["query_block", "target_block", *group_keys]
    tiles = prepared_queries.groupBy(tile_keys).cogroup(targets.groupBy(tile_keys))
    return tiles.applyInArrow(match_tile, MATCH_SCHEMA), max_target_blocks


def _with_block_counts(
    queries: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Add ``query_blocks`` and ``target_blocks`` to both sides and also return the latter count."""
    spark = queries.sparkSession
    tile_size = TILE_SIZE.of(spark)
    query_count, target_count = run_concurrently(spark, queries.count, targets.count)
    query_blocks = max(1, ceil(query_count / tile_size))
    targets_per_core = (
        query_blocks * target_count / spark.sparkContext.defaultParallelism
    )
    target_blocks = max(
        1, ceil(target_count / min(tile_size, max(MIN_TILE_SIZE, targets_per_core)))
    )
    count_exprs = f"{query_blocks} AS query_blocks", f"{target_blocks} AS target_blocks"
    return (
        queries.selectExpr("*", *count_exprs),
        targets.selectExpr("*", *count_exprs),
        target_blocks,
    )


def _with_block_counts_per_group(
    queries: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Like ``_with_block_counts``, but per group, returning the maximum ``target_blocks``.

    Sizing groups separately keeps a large group from inflating replication for the others.
    """
    tile_size = TILE_SIZE.of(queries.sparkSession)
    combined = union_all(
        queries.select("shelf", "query_id"), targets.select("shelf", "target_id")
    )
    count_exprs = {
        f"{side}_blocks": f"ceil(count({side}_id) / {tile_size})"
        for side in ("query", "target")
    }
    block_counts = materialize(aggregate(combined, ["shelf"], **count_exprs), "shelves")
    max_target_blocks = block_counts.selectExpr(
        "greatest(max(target_blocks), 1)"
    ).first()[0]
    active_groups = block_counts.filter("query_blocks > 0 AND target_blocks > 0")
    return (
        *(join_skewed(df, active_groups, ["shelf"]) for df in (queries, targets)),
        max_target_blocks,
    )
