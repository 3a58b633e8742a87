"""Path utilities and scratch storage on the cluster's shared file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import get_java_class
from pyspark.sql import DataFrame, SparkSession

_ACTIVE_INTERMEDIATES: ContextVar[list["Intermediate"]] = ContextVar("short_lived")


class HadoopPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return self._names(self._entries())

    def empty_files(self) -> list[str]:
        """Return the names of this directory's zero-byte files, which yield no rows in Spark."""
        entries = self._entries()
        listing = enumerate(
            zip(self._names(entries), self._sizes(entries), strict=True)
        )
        return [
            name
            for index, (name, size) in listing
            if not size and entries[index].isFile()
        ]

    def _entries(self) -> Sequence:
        return self._files.listStatus(self._path) if self.exists() else []

    def _names(self, entries: Sequence) -> list[str]:
        if not len(entries):
            return []
        # Fetch all paths as one string, "{a,b}"; a Py4J call per entry would be far slower.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[
            1:
        ]

    def _sizes(self, entries: Sequence) -> list[int]:
        if not (count := len(entries)):
            return []
        # Run ``sizes.replaceAll(FileStatus::getLen)`` in the JVM to fetch all sizes as one string.
        java = self._jvm.java
        status_class = getattr(self._jvm, "org.apache.hadoop.fs.FileStatus")
        method = get_java_class(status_class).getMethod("getLen", None)
        get_length = java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
            get_java_class(java.util.function.UnaryOperator),
            java.lang.invoke.MethodHandles.publicLookup().unreflect(method),
        )
        objects = java.lang.reflect.Array.newInstance(
            get_java_class(java.lang.Object), count
        )
        java.lang.System.arraycopy(entries, 0, objects, 0, count)
        sizes = java.util.ArrayList(java.util.Arrays.asList(objects))
        sizes.replaceAll(get_length)
        return json.loads(sizes.toString())

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_empty_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint root."""
    return (
        f"{get_checkpoint_root(spark).rstrip('/')}/reelrank/{prefix}-{uuid.uuid4().hex}"
    )


class Intermediate(HadoopPath):
    """A DataFrame written to a new scratch directory, deleted on discard or application exit."""

    def __init__(self, rows: DataFrame, prefix: str):
        spark = rows.sparkSession
        scratch_path = new_scratch_path(spark, prefix)
        rows.write.mode("errorifexists").parquet(scratch_path)
        super().__init__(spark, scratch_path)
        self._files.deleteOnExit(self._path)
        _ACTIVE_INTERMEDIATES.get([]).append(self)
        self.rows = spark.read.schema(rows.schema).parquet(scratch_path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. The result survives executor loss."""
    return Intermediate(rows, prefix).rows


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete everything materialized in the block on exit, as long-running services require."""
    token = _ACTIVE_INTERMEDIATES.set(intermediates := [])
    try:
        yield
    finally:
        _ACTIVE_INTERMEDIATES.reset(token)
        for intermediate in intermediates:
            intermediate.discard()


class IterativeMaterializer:
    """Materializes a DataFrame on each iteration, keeping only the latest version on disk."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._newest: Intermediate | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous, self._newest = self._newest, Intermediate(rows, self._purpose)
        if previous:
            previous.discard()
        return self._newest.rows
