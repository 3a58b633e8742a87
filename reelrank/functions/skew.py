"""Detect hot keys and salt them to distribute their rows across tasks.

Adaptive query execution splits a skewed join only when no adjacent aggregate shares its
partitioning, and never splits a window. Salting works in both cases.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import DataFrame

from reelrank.functions.expressions import hash_bucket
from reelrank.functions.frames import aggregate, repartition_by_key
from reelrank.limits import HOT_KEY_ROWS

LEAST_BUCKETS, BUCKETS_PER_PARTITION = 256, 4


@dataclass(frozen=True)
class Skew:
    """The skewed hash buckets of ``keys``, grouped by the number of salt values they need.

    ``size`` is the total row count, or 0 if the input was small enough to skip counting.
    """

    keys: Sequence[str]
    buckets: int
    crowded: Mapping[int, Sequence[int]]
    size: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Skew":
        """Detect skew from per-bucket row counts, with one key scan and minimal shuffle."""
        spark = df.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(LEAST_BUCKETS, BUCKETS_PER_PARTITION * num_partitions)
        skewed_buckets = defaultdict(list)
        bucket_counts = {}
        if not is_small(df):
            bucketed_df = df.selectExpr(f"{hash_bucket(num_buckets, *keys)} AS bucket")
            bucket_counts = dict(bucketed_df.groupBy("bucket").count().collect())
            threshold = max(
                HOT_KEY_ROWS.of(spark), 2 * sum(bucket_counts.values()) / num_buckets
            )
            for bucket_id, count in bucket_counts.items():
                if count > threshold:
                    skewed_buckets[2 ** ceil(log2(count / threshold))].append(bucket_id)
        return cls(keys, num_buckets, skewed_buckets, sum(bucket_counts.values()))

    @property
    def _pieces(self) -> str:
        """SQL expression for the number of salt values used for a row's key."""
        cases = " ".join(
            f"WHEN {hash_bucket(self.buckets, *self.keys)} IN ({', '.join(map(str, bucket_ids))}) THEN {n}"
            for n, bucket_ids in self.crowded.items()
        )
        return f"CASE {cases} ELSE 1 END" if cases else "1"

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner", size: int = 0
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join, replicating hot keys' lookup rows per salt.

        If ``size`` is given, use enough partitions to sort that many rows.
        """

        def join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
            return left.join(
                repartition_by_key(right, *keys, size=size) if size else right,
                list(keys),
                how,
            )

        if not self.crowded:
            return join(df, lookup_df, *self.keys)
        replicated_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {self._pieces} - 1)) AS salt"
        )
        return join(self._salted(df), replicated_df, *self.keys, "salt").drop("salt")

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into non-skewed and skewed rows; any key in a hot key's bucket counts as skewed."""
        return df.filter(f"{self._pieces} = 1"), df.filter(f"{self._pieces} > 1")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key, salting hot keys across multiple partitions.

        Without hot keys, later aggregations that include the keys need no further shuffle.
        """
        if not self.crowded:
            return repartition_by_key(df, *self.keys, size=self.size)
        return self._in_pieces(df).drop("salt")

    def reduce(self, df: DataFrame, *extra_keys: str, **aggs: str) -> DataFrame:
        """Group by the keys and ``extra_keys``. Aggregates must also merge their partial results."""
        keys = [*self.keys, *extra_keys]
        if not self.crowded:
            return aggregate(self.gather(df), keys, **aggs)
        partial_df = aggregate(self._in_pieces(df), [*keys, "salt"], **aggs)
        return aggregate(
            repartition_by_key(partial_df, *keys, size=self.size), keys, **aggs
        )

    def _in_pieces(self, df: DataFrame) -> DataFrame:
        return repartition_by_key(self._salted(df), *self.keys, "salt", size=self.size)

    def _salted(self, df: DataFrame) -> DataFrame:
        """Add a salt that is stable across task retries but varies by partition for equal rows."""
        salt = hash_bucket(self._pieces, *df.columns, "spark_partition_id()")
        return df.selectExpr("*", f"{salt} AS salt")


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    size: int = 0,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    Pass ``like`` to detect skew on a DataFrame that is cheaper to compute and has the same hot keys.
    """
    if is_small(lookup_df):
        return df.join(lookup_df, list(keys), how)
    return Skew.of(df if like is None else like, keys).join(df, lookup_df, how, size)


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input so that compute-heavy work does not run in a single task."""
    if not is_small(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def estimate_size(df: DataFrame, weight: str = "1") -> int:
    """Return the row count or total ``weight`` for partition sizing, or 0 for small inputs."""
    return (
        0 if is_small(df) else df.selectExpr(f"coalesce(sum({weight}), 0)").first()[0]
    )


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
