"""Shared Spark utilities for corpus operators: batching, result columns and intermediate tables."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import array, arrow_udf, col, desc, explode, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.folders import Intermediate

# Bytes of text a task processes at once. The working arrays use about 20x as much memory.
CHUNK_BYTES = 1 << 20

# Bytes of text a task pre-aggregates before a shuffle; also the target group size after it.
BLOCK_BYTES = 4 << 20

# Maximum number of shards per task, which keeps shuffle partitions reasonably sized.
SHARDS_PER_TASK = 32

# Per-row overhead added to the text size, so blocks of empty texts are also bounded.
ROW_BYTES = 32

# Spark config applied while writing a step: clean up shuffle files as soon as the step ends, and
# cap Arrow batches at the amount of text a task will process.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
}

Columns = Mapping[str, object]


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, each ending at the row where ``column`` reaches ``block_bytes``."""
    buffered, remaining = [], block_bytes
    for batch in batches:
        row_sizes = (
            np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
            + ROW_BYTES
        )
        ends, start, consumed = np.cumsum(row_sizes), 0, 0
        while start < len(ends):
            stop = min(int(np.searchsorted(ends, consumed + remaining)) + 1, len(ends))
            buffered.append(batch[start:stop])
            start, consumed, remaining = (
                stop,
                ends[stop - 1],
                remaining - (ends[stop - 1] - consumed),
            )
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], block_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return an executor-side function that builds an Arrow table with the given Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_pydict(columns, arrow_schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of roughly ``block_bytes`` bytes of ``text``."""
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", block_bytes):
            yield from build_table(func(block)).to_batches()

    return df.mapInArrow(process_partition, schema)


def task_count(spark: SparkSession, num_shards: int) -> int:
    """Return the shuffle partition count, clamped to give 1 to ``SHARDS_PER_TASK`` shards each."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(num_shards, max(shuffle_partitions, ceil(num_shards / SHARDS_PER_TASK)))


def group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group by ``shard``, an ID below ``num_shards``, distributing shards evenly across tasks."""
    return df.repartitionById(task_count(df.sparkSession, num_shards), "shard").groupBy(
        "shard"
    )


def map_shards(
    df: DataFrame, num_shards: int, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group rows by ``shard`` and apply ``func`` to each group."""
    build_table = make_table_builder(schema)

    def process_shard(shard: pa.Table) -> pa.Table:
        return build_table(func(shard))

    return group_by_shard(df, num_shards).applyInArrow(process_shard, schema)


def cogroup_shards(
    left_df: DataFrame,
    right_df: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``shard`` and apply ``func`` to each pair of groups."""
    build_table = make_table_builder(schema)

    def process_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        return build_table(func(left, right))

    return (
        group_by_shard(left_df, num_shards)
        .cogroup(group_by_shard(right_df, num_shards))
        .applyInArrow(process_shard, schema)
    )


def make_text_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Wrap ``func`` in a struct-returning Arrow UDF, chunking input by its first (text) column."""
    build_table = make_table_builder(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        tables = [
            build_table(func(*(column.chunk(0) for column in chunk.columns)))
            for chunk in blocks([batch], "0", CHUNK_BYTES)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    return arrow_udf(process_batch, StructType.fromDDL(schema))


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object along with its class, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with the caller's columns."""
    return f"work_{uuid.uuid4().int % 10**12}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    # Wrapping the struct in explode evaluates it only once, even if later filters reference it.
    struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def apply_edits(
    docs: DataFrame, edits: DataFrame, edit_udf: Callable[..., Column]
) -> DataFrame:
    """Left-join ``edits`` (``doc_id``, change) and add the fields of ``edit_udf(text, change)``."""
    change_col = temp_column_name()
    # Edits grow with the corpus, so don't broadcast them. A shuffle hash join avoids sorting texts.
    joined = docs.join(
        edits.toDF("doc_id", change_col).hint("shuffle_hash"), "doc_id", "left"
    )
    return with_fields(joined, edit_udf("text", change_col)).drop(change_col)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and all rows with null IDs.

    If there are no duplicates, only the IDs are read and shuffled.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if (
        docs_with_id.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return docs
    rank_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(desc("text"))
    deduplicated = docs_with_id.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) == 1
    )
    return deduplicated.drop(rank_col).union(docs.where("doc_id IS NULL"))


def texts_with_ids(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (cast to long) and ``text`` from rows with a non-null ID."""
    return docs.where("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", "text"
    )


def shard_count(
    df: DataFrame, shard_size: int, size_expr: str = "octet_length(text)"
) -> int:
    """Return how many shards of about ``shard_size`` are needed, sizing rows by ``size_expr``."""
    total_size = df.selectExpr(f"sum(coalesce({size_expr}, 0) + {ROW_BYTES}L)").first()[
        0
    ]
    return ceil((total_size or 1) / shard_size)


def write_step(df: DataFrame, step_name: str) -> Intermediate:
    """Materialize a step's result to the shared folder, temporarily applying ``STEP_SETTINGS``."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for key, value in STEP_SETTINGS.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        return Intermediate(df, step_name)


class Scratch:
    """Context manager that writes an operator's intermediate tables and discards them on exit."""

    def __enter__(self) -> "Scratch":
        self._tables: list[Intermediate] = []
        return self

    def keep(self, df: DataFrame, step_name: str) -> DataFrame:
        self._tables.append(write_step(df, step_name))
        return self._tables[-1].rows

    def __exit__(self, *exc_info: object) -> None:
        for table in self._tables:
            table.discard()
