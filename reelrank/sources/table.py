"""Parquet tables with atomic commits.

Each write goes to a new subdirectory and is committed once an empty marker of the same name exists
under ``_commits``. Readers therefore never see a partial write, an interrupted job leaves the
previous state intact, and nothing is ever overwritten. A table supports one writer at a time.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.functions.frames import aggregate, cluster_by, union_all
from reelrank.functions.skew import estimate_size
from reelrank.sources.folders import HadoopPath

# Merges the DataFrames of several commits, passed oldest first, into one.
MergeFunction = Callable[..., DataFrame]

# Label prefix for commits that only compact earlier commits.
COMPACTION_PREFIX = "_fold-"

# Commit markers per directory. Bounds a write's listing cost regardless of history length.
PAGE_SIZE = 32


class Commit(NamedTuple):
    """A table commit with sequence ``number``, superseding earlier commits from ``first`` on."""

    number: int
    first: int
    attempt: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.first:08d}.{self.attempt}.{self.label}"

    @classmethod
    def named(cls, name: str) -> "Commit":
        number, first, attempt, label = name.split(".", 3)
        return cls(int(number), int(first), attempt, label)


@dataclass(frozen=True)
class Table:
    """A versioned table stored at ``path`` with an explicit ``schema``.

    Each write has a ``label``, an idempotency key for its unit of work, such as a micro-batch.
    Writing with an already committed label is a no-op, so any job is safe to retry. Rows are
    conformed to the schema by column name; missing columns are filled with nulls.

    Attributes:
        merge: Merge-on-read function for appended rows, so that an append costs only as much as
            its own rows. Without it the table is an append-only log that is never compacted.
        visible: Predicate applied on read. Hidden rows act only as tombstones for earlier rows.
        sort_by: Sort columns within files, and across files when the whole table is written.
            Enables data skipping for filters on these columns.
        fold_after: Number of similarly aged commits to compact into one. Requires ``merge``.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction | None = None
    visible: str | None = None
    sort_by: Sequence[str] = ()
    fold_after: int = 8

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current snapshot, or the one ``before`` a label, ignoring later commits."""
        return self._as_of(self.version(before))

    def written(self, *labels: str) -> DataFrame:
        """Return only the rows committed under the given labels."""
        return self._scan(*filter(None, map(self._labelled, labels)))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it has no commits yet."""
        if not self.version():
            self.replace(
                df, "seed", version=0, size=estimate_size(df) if self.sort_by else 0
            )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        version: int | None = None,
        size: int = 0,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows.

        ``size`` is the size of ``df``, or an upper bound, and determines the number of sort tasks.

        Raises:
            RuntimeError: If the table is no longer at the ``version`` that ``df`` is based on.
        """
        return self._scan(
            self._write(df, label or new_label("replace"), 1, version, size)
        )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        size: int = 0,
    ) -> DataFrame:
        """Replace the table with the result of ``transform``, failing on a concurrent write."""
        version = self.version()
        return self.replace(transform(self._as_of(version)), label, version, size)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df``, which must be a valid table on its own, and return the written rows."""
        commit = self._write(df, label)
        if self.merge:
            self._fold_recent_commits()
        return self._scan(commit)

    def version(self, before: str | None = None) -> int:
        """Return the number of commits so far, or the number ``before`` a label."""
        if before and (commit := self._labelled(before)):
            return commit.number - 1
        end = 1
        while self._markers(end).exists():
            end *= 2
        last_page = bisect_left(
            range(1, end), True, key=lambda page: not self._markers(page).exists()
        )
        return last_page * PAGE_SIZE + len(self._markers(last_page).names())

    def labels(self) -> Iterator[str]:
        """Return the committed labels, newest first, excluding compactions."""
        commits = self._back_from(self.version(), lambda commit: commit.number)
        return (
            commit.label
            for commit in commits
            if not commit.label.startswith(COMPACTION_PREFIX)
        )

    def has(self, label: str) -> bool:
        return self._labelled(label) is not None

    def label_for(self, job_key: str) -> str:
        """Return the latest label if it belongs to ``job_key``, otherwise a new label for it."""
        latest = next(self.labels(), "")
        return (
            latest
            if latest.rpartition("-")[0] == job_key
            else f"{job_key}-{self.version() + 1}"
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that no new reader or restarted job needs, for a retention job."""
        cutoff_version = self.version(before=next(self.labels(), None))
        dir_names = (
            n for n in HadoopPath(self.spark, self.path).names() if n[0].isdigit()
        )
        candidates = (
            commit
            for commit in map(Commit.named, dir_names)
            if commit.number <= cutoff_version
        )
        return sorted(
            map(self._folder, set(candidates) - set(self._back_from(cutoff_version)))
        )

    def _write(
        self,
        df: DataFrame,
        label: str,
        replace_from: int | None = None,
        version: int | None = None,
        size: int = 0,
    ) -> Commit:
        if commit := self._labelled(label):
            return commit
        version = self.version() if version is None else version
        commit = Commit(
            version + 1, replace_from or version + 1, uuid.uuid4().hex[:8], label
        )
        df = df.to(StructType.fromDDL(self.schema))
        if self.sort_by and replace_from == 1:
            df = cluster_by(df, *self.sort_by, size=size)
        elif self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        df.write.parquet(self._folder(commit))
        if self.version() != version:
            raise RuntimeError(
                f"Another job wrote to {self.path} meanwhile; repeat this write."
            )
        HadoopPath(
            self.spark, f"{self.path}/_labels/{label}/{commit.name}"
        ).create_folder()
        self._marker(commit).create_empty_file()
        return commit

    def _fold_recent_commits(self) -> None:
        """Compact the most recent commits.

        To limit write amplification, a commit is rewritten only together with at least as many
        newer commits as it already covers.
        """
        recent = list(islice(self._back_from(self.version()), self.fold_after))[::-1]
        oldest, newest = recent[0], recent[-1]
        has_enough_newer_commits = (
            oldest.number - oldest.first < newest.number - oldest.number
        )
        if len(recent) == self.fold_after and has_enough_newer_commits:
            # Drop tombstones once compaction reaches the first commit, as no earlier rows remain.
            df = (
                self._as_of(newest.number)
                if oldest.first == 1
                else self._merged(recent)
            )
            self._write(
                df, f"{COMPACTION_PREFIX}{newest.number}", oldest.first, newest.number
            )

    def _labelled(self, label: str) -> Commit | None:
        """Return the committed write attempt for a label, if any."""
        if not re.fullmatch(r"[\w-][\w.-]*", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        attempts = map(
            Commit.named, HadoopPath(self.spark, f"{self.path}/_labels/{label}").names()
        )
        return next(
            (commit for commit in attempts if self._marker(commit).exists()), None
        )

    def _back_from(
        self,
        version: int,
        get_range_start: Callable[[Commit], int] = lambda commit: commit.first,
    ) -> Iterator[Commit]:
        """Yield commits from ``version``, newest first, skipping superseded ones by default."""
        load_page = cache(
            lambda page: sorted(map(Commit.named, self._markers(page).names()))
        )
        while version:
            page, offset = divmod(version - 1, PAGE_SIZE)
            yield (commit := load_page(page)[offset])
            version = get_range_start(commit) - 1

    def _markers(self, page: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{page}")

    def _marker(self, commit: Commit) -> HadoopPath:
        page = (commit.number - 1) // PAGE_SIZE
        return HadoopPath(self.spark, f"{self.path}/_commits/{page}/{commit.name}")

    def _as_of(self, version: int) -> DataFrame:
        df = self._merged(list(self._back_from(version))[::-1])
        return df.filter(self.visible) if self.visible else df

    def _merged(self, commits: list[Commit]) -> DataFrame:
        if self.merge is None or len(commits) < 2:
            return self._scan(*commits)
        commit_dfs = [self._scan(commit) for commit in commits]
        return self.merge(*commit_dfs).select(commit_dfs[0].columns)

    def _scan(self, *commits: Commit) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, commits))

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"


def new_label(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def replace_by_key(*key_cols: str) -> MergeFunction:
    """Return a merge function where a commit's rows replace all earlier rows with the same key."""

    def merge(base_df: DataFrame, *deltas: DataFrame) -> DataFrame:
        tagged_dfs = (
            df.selectExpr("*", f"{age} AS age")
            for age, df in enumerate(reversed(deltas))
        )
        changes_df = union_all(*tagged_dfs)
        # The base commit is the largest and is not shuffled as long as the changes are small.
        unchanged_df = base_df.join(changes_df, list(key_cols), "anti")
        if len(deltas) > 1:
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY age)"
            changes_df = changes_df.selectExpr("*", f"{rank_expr} AS place").filter(
                "place = 1"
            )
        return union_all(unchanged_df, changes_df)

    return merge


def sum_by_key(*key_cols: str) -> MergeFunction:
    """Return a merge function that groups by key and sums every other column across commits."""

    def merge(*commit_dfs: DataFrame) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})"
            for name in commit_dfs[0].columns
            if name not in key_cols
        }
        return aggregate(union_all(*commit_dfs), key_cols, **sum_exprs)

    return merge
