"""Text I/O: ratings files and catalog feeds as input, JSON documents as output."""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.frames import aggregate, union_all
from reelrank.sources.folders import HadoopPath, materialize
from reelrank.sources.inputs import create_file_stream_reader, optional_path_glob

# File extensions that Spark decompresses automatically.
COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

LINE_METADATA_COLUMNS = (
    "value",
    "_metadata.file_path AS file",
    "_metadata.file_size AS size",
    "_metadata.file_block_start AS block",
)

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
FILE_NAME_EXPR = "_metadata.file_name AS name"

# Feed files in a watched directory are named by upload id, with any extension.
UPLOAD_ID_EXPR = (
    r"try_cast(regexp_extract(name, r'^(-?[0-9]+)(\.|$)') AS BIGINT) AS upload_id"
)

# Per-file open cost in bytes, added to the file size when Spark packs files into partitions.
FILE_BYTES = 64 << 10


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for small files, without overriding explicit settings.

    By default Spark lists a batch's files with one task per file, up to 10,000 tasks, and then
    reads at most 32 files per task. With small files, task startup overhead dominates.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * cores,
        "spark.sql.files.openCostInBytes": FILE_BYTES,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield


def read_rating_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``record`` from UTF-8 ratings files. Large files are split across tasks."""
    return extract_rating_records(
        spark.read.text(list(paths), lineSep="\n").selectExpr(*LINE_METADATA_COLUMNS)
    )


def stream_rating_files(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Stream lines from the inbox's ``ratings`` directory, for ``extract_rating_records``."""
    lines = create_file_stream_reader(spark).text(
        optional_path_glob(inbox_dir, "ratings"), lineSep="\n"
    )
    return lines.selectExpr(*LINE_METADATA_COLUMNS)


def extract_rating_records(lines: DataFrame) -> DataFrame:
    """Split the lines of complete files on spaces, tabs and line breaks, one ``record`` per row.

    Spark strips a file's leading byte order mark (BOM) but keeps any other, so a record's text
    would depend on file boundaries. The BOM is restored for each uncompressed file whose size
    exceeds the total length of its lines by more than a trailing line feed.
    """
    lines = lines.selectExpr("*", "monotonically_increasing_id() AS place")
    file_stats = aggregate(
        lines,
        ["file"],
        unread="max(size) - sum(octet_length(value) + 1)",
        place="min(IF(block = 0, place, NULL))",
    )
    bom_files = file_stats.filter(
        f"unread >= 2 AND file NOT RLIKE r'{COMPRESSED_FILE_PATTERN}'"
    )
    boms = materialize(bom_files.selectExpr("place", r"'\ufeff' AS mark"), "marks")
    record_expr = r"explode(split(concat_ws('', mark, value), r'[ \t\r]+')) AS record"
    return (
        lines.join(boms, "place", "left").selectExpr(record_expr).filter("record != ''")
    )


def read_catalog_feeds(
    spark: SparkSession, paths: Sequence[str], first_id: int
) -> DataFrame:
    """Read each UTF-8 feed file as one upload (``upload_id``, ``body``).

    Ids start at ``first_id`` and follow the order of ``paths``, then file name within a directory
    or glob. Each upload also has a row with a null body, which is the only row for an empty file.
    This allows the ids to be broadcast, so the bodies are never shuffled.
    """
    files = [
        file for path in paths for file in sorted(spark.read.text(path).inputFiles())
    ]
    if len(set(files)) < len(files):
        paths = [_escape_glob(unquote(file)) for file in set(files)]
    upload_ids = pa.table(
        {"upload_id": range(first_id, first_id + len(files)), "file": files}
    )
    uploads = spark.createDataFrame(upload_ids, "upload_id BIGINT, file STRING")
    bodies = spark.read.text(list(paths), wholetext=True)
    bodies = bodies.selectExpr("input_file_name() AS file", "value AS body")
    return union_all(bodies.join(uploads, "file"), uploads).select("upload_id", "body")


def stream_feed_files(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Stream non-empty files from the inbox's ``feeds`` directory, for ``extract_uploads``."""
    # The wholetext reader would copy the Hadoop configuration for each file under a shared lock.
    files = create_file_stream_reader(spark).load(
        optional_path_glob(inbox_dir, "feeds"), "binaryFile", BINARY_FILE_SCHEMA
    )
    return files.selectExpr("path", FILE_NAME_EXPR, "CAST(content AS STRING) AS body")


def extract_uploads(files: DataFrame, inbox_dir: str) -> DataFrame:
    """Extract uploads from the given feed files and the inbox's empty feed files.

    Files that are not named by an upload id are skipped.
    """
    spark = files.sparkSession
    feeds_dir = HadoopPath(spark, f"{inbox_dir}/feeds")
    if any(
        map(
            re.compile(COMPRESSED_FILE_PATTERN, re.IGNORECASE).search, feeds_dir.names()
        )
    ):
        files = _decompress_files(files)
    if empty_files := feeds_dir.empty_files():
        files = union_all(files, spark.createDataFrame(pa.table({"name": empty_files})))
    return files.selectExpr(UPLOAD_ID_EXPR, "body").filter("upload_id IS NOT NULL")


def _decompress_files(files: DataFrame) -> DataFrame:
    """Re-read compressed files as text to decompress them, leaving other files unchanged."""
    is_compressed = f"name RLIKE r'(?i){COMPRESSED_FILE_PATTERN}'"
    paths = [
        _escape_glob(row.path)
        for row in files.filter(is_compressed).select("path").collect()
    ]
    if not paths:
        return files
    decompressed_df = files.sparkSession.read.text(paths, wholetext=True)
    plain_df = files.filter(f"NOT {is_compressed}")
    return union_all(
        plain_df, decompressed_df.selectExpr(FILE_NAME_EXPR, "value AS body")
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def write_documents(documents: DataFrame, path: str) -> None:
    """Write one line per user to a new directory: the user id, a tab and the JSON document."""
    documents.selectExpr(r"concat(user_id, '\t', document)").write.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id`` and ``document`` from the output of ``write_documents``."""
    return spark.read.text(path).selectExpr(
        r"CAST(substring_index(value, '\t', 1) AS BIGINT) AS user_id",
        r"substring_index(value, '\t', -1) AS document",
    )
