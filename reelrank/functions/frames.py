"""DataFrame helpers used throughout the library."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from reelrank.limits import SORTED_ROWS

PAIR_KEYS = ["user_id", "movie_id"]


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggs: str) -> DataFrame:
    """Group by ``keys`` and compute one named SQL aggregate per keyword."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with the row number in ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows
    for a hot key.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank"
    return rows.selectExpr("*", rank).filter(f"rank <= {k}")


def by_side(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each row into two: ``('user', user_id)`` and ``('movie', movie_id)``."""
    wide_df = rows.selectExpr("user_id AS user", "movie_id AS movie", *passthrough_cols)
    return wide_df.unpivot(list(passthrough_cols), ["user", "movie"], "side", "id")


def exclude_existing(existing_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` to ``existing_df`` on all columns of ``rows``; null-key rows are kept.

    Keys mostly increase over time, so a key range filter lets the scan skip most existing data.
    """
    min_key, max_key = (rows.select(agg_fn(key)).scalar() for agg_fn in (F.min, F.max))
    record = struct(*rows.columns)
    pruned_df = existing_df.filter(col(key).between(min_key, max_key)).select(
        record.alias("known")
    )
    return rows.join(pruned_df, record == col("known"), "anti")


def repartition_by_key(rows: DataFrame, *keys: str, size: int) -> DataFrame:
    """Hash-partition by ``keys``, with enough partitions for ``size`` rows.

    Spark coalesces small shuffle partitions but does not split large ones for a sort or an
    aggregate, so with the session's partition count, task memory would grow with the data.
    """
    return rows.repartition(*_partition_count(rows.sparkSession, size), *keys)


def repartition_by_range(rows: DataFrame, *keys: str, size: int) -> DataFrame:
    """Range-partition by ``keys``, sizing partitions as in ``repartition_by_key``."""
    return rows.repartitionByRange(*_partition_count(rows.sparkSession, size), *keys)


def _partition_count(spark: SparkSession, size: int) -> list[int]:
    """Return a multiple of the core count, or ``[]`` to let Spark decide if one task is enough."""
    cores = spark.sparkContext.defaultParallelism
    min_partitions = ceil(size / SORTED_ROWS.of(spark))
    return [cores * ceil(min_partitions / cores)] if min_partitions > 1 else []


def cluster_by(rows: DataFrame, *keys: str, size: int = 0) -> DataFrame:
    """Range-partition and sort by ``keys`` so that filters on them can skip most output files."""
    return repartition_by_range(rows, *keys, size=size).sortWithinPartitions(*keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block; only lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if there are more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
