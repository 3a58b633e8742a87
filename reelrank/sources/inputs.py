"""Readers for the input tables in a data directory, where table ``x`` is ``x.parquet``."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelrank.functions.frames import union_all
from reelrank.sources.folders import HadoopPath
from reelrank.sources.schemas import INPUT_SCHEMAS

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a restart.
BATCH_BYTES_PER_CORE = 1 << 30

# By default Spark ignores files that arrive with a modification time more than a week old.
MAX_FILE_AGE = "36500d"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, must_exist: bool = True
) -> DataFrame:
    """Read an input table as a file stream, including files that are added later."""
    if must_exist and not HadoopPath(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return (
        create_file_stream_reader(spark)
        .schema(INPUT_SCHEMAS[name])
        .parquet(optional_path_glob(data_dir, f"{name}.parquet"))
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that processes each file once, in micro-batches sized for the cluster."""
    return spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        maxFileAge=MAX_FILE_AGE,
    )


def optional_path_glob(parent_dir: str, name: str) -> str:
    """Return a glob so that a stream accepts a directory, a file or a path not yet created."""
    return f"{parent_dir}/{{{name}}}"


def compute_content_fingerprint(*dfs: DataFrame, options: object = None) -> str:
    """Return a deterministic hash of the DataFrames' rows and ``options`` to identify a job.

    The hash is independent of row order, storage location and physical layout.
    """
    hashed_dfs = []
    for index, df in enumerate(dfs):
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_args = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
        hashed_dfs.append(df.selectExpr(f"xxhash64({index}, {hash_args}) AS row"))
    agg_exprs = "count(*)", "bit_xor(row)", "try_sum(row >> 32)"
    summary = union_all(*hashed_dfs).selectExpr(*agg_exprs).first()
    return sha256(repr((tuple(summary), options)).encode()).hexdigest()[:24]
