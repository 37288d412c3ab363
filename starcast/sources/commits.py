"""Parquet tables with atomic, exactly-once writes, backed by a commit log.

Each change is written to its own `commit=<n>` partition and becomes visible once an empty marker
file in `_log` records it. Write cost therefore scales with the change rather than the table, and an
interrupted write leaves the table unchanged. Nothing is deleted. Concurrent writers to the same
table are not supported.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, max_by, when
from pyspark.sql.types import StructType

from starcast.sources.filesystem import Location
from starcast.sources.outputs import publishing

logger = logging.getLogger(__name__)

COMMIT = "commit"

# Compaction thresholds for keyed tables, as the number of commits after the base commit. The lower
# one applies once their combined size reaches that of the base commit; otherwise the higher one.
_FEW_COMMITS = 8
_MANY_COMMITS = 512


class Commit(NamedTuple):
    """A commit log entry. An empty `change` marks a compaction, which contains the full table."""

    number: int
    size: int
    change: str

    @property
    def file_name(self) -> str:
        """The entry encoded as the name of an empty marker file, which is created atomically."""
        return f"{self.number}-{self.size}-{quote(self.change, safe='')}"

    @classmethod
    def from_file_name(cls, name: str) -> "Commit":
        """Parse a commit from its `file_name`."""
        number, size, change = name.split("-", 2)
        return cls(int(number), int(size), unquote(change))


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._commits: list[Commit] = []

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def changes(self) -> list[str]:
        """Return the IDs of the applied changes, oldest first."""
        return [commit.change for commit in self._log() if commit.change]

    def apply(self, df: DataFrame, change: str) -> None:
        """Append rows idempotently, skipping the write if the `change` ID is already committed."""
        if not change:
            raise ValueError("a change needs a name")
        if change in self.changes():
            logger.info("%s already holds change %s", self.path, change)
        else:
            self._commit(df, change)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self.entries().drop(COMMIT)

    def entries(self, changes: Sequence[str] | None = None) -> DataFrame:
        """Return the unmerged rows with their commit number, optionally limited to `changes`."""
        log = self._log()
        if changes is None:
            return self._scan(_get_commits_since_compaction(log))
        return self._scan([commit for commit in log if commit.change in changes])

    def _log(self) -> list[Commit]:
        """Return the cached log. It is append-only, so only a new entry count triggers a reload."""
        log_dir = Location(self.spark, f"{self.path}/_log")
        if log_dir.name_count() != len(self._commits):
            self._commits = sorted(map(Commit.from_file_name, log_dir.names()))
        return self._commits

    def _commit(self, df: DataFrame, change: str) -> None:
        log = self._log()
        commit_dir = self._folder(len(log))
        with publishing(self.spark, commit_dir) as staging_path:
            df.to(StructType.fromDDL(self.schema)).write.parquet(staging_path)
        commit = Commit(len(log), Location(self.spark, commit_dir).size(), change)
        Location(self.spark, f"{self.path}/_log/{commit.file_name}").create_empty()
        self._commits = [*log, commit]

    def _folder(self, number: int) -> str:
        return f"{self.path}/{COMMIT}={number}"

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = f"{self.schema}, {COMMIT} bigint"
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self._folder(commit.number) for commit in commits))


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Keys must be unique within each change.

    The `summed` columns are summed per key across changes. Every other column comes from the row
    with the highest `newest_by` value, which by default is the most recently committed row.

    If `clustered_by` is set, files are sorted by it so that filters on it skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        summed: Sequence[str] = (),
        newest_by: str = COMMIT,
        clustered_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.summed = summed
        self.newest_by = newest_by
        self.clustered_by = clustered_by

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    def apply(self, df: DataFrame, change: str) -> None:
        """Upsert rows unless the `change` ID is already committed, then compact if needed."""
        super().apply(df, change)
        base, *deltas = _get_commits_since_compaction(self._log())
        size_threshold_met = sum(commit.size for commit in deltas) >= base.size
        if len(deltas) >= (_FEW_COMMITS if size_threshold_met else _MANY_COMMITS):
            self._commit(self.read(), change="")

    def read(self) -> DataFrame:
        active_commits = _get_commits_since_compaction(self._log())
        entries = self._scan(active_commits)
        return self.merge(entries) if len(active_commits) > 1 else entries.drop(COMMIT)

    def merge(self, entries: DataFrame) -> DataFrame:
        """Merge `entries()`, or all entries for a subset of keys, into one row per key."""
        agg_exprs = (self._merged(name, lit(True)).alias(name) for name in self.values)
        return entries.groupBy(*self.keys).agg(*agg_exprs)

    def effect_of(
        self, change: str, judged_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the table as of `change`, with `previous_` values and an `action` for each row.

        `action` is 'inserted', 'updated' or 'unchanged' for keys in the change, otherwise 'kept'.
        A row is updated if any column in `judged_by` (by default, any value column) differs.
        """
        log = self._log()
        commit_number = {commit.change: commit.number for commit in log}[change]
        is_prior = col(COMMIT) < commit_number
        value_cols = self.values
        diff_df = (
            self._scan(_get_commits_since_compaction(log[: commit_number + 1]))
            .groupBy(*self.keys)
            .agg(
                *(self._merged(name, lit(True)).alias(name) for name in value_cols),
                *(
                    self._merged(name, is_prior).alias(f"previous_{name}")
                    for name in value_cols
                ),
                bool_or(is_prior).alias("was_stored"),
                bool_and(is_prior).alias("untouched"),
            )
        )
        equality_checks = (
            col(name).eqNullSafe(col(f"previous_{name}"))
            for name in judged_by or value_cols
        )
        action = (
            when(col("untouched"), "kept")
            .when(~col("was_stored"), "inserted")
            .when(reduce(and_, equality_checks), "unchanged")
            .otherwise("updated")
        )
        return diff_df.withColumn("action", action).drop("was_stored", "untouched")

    def _commit(self, df: DataFrame, change: str) -> None:
        if self.clustered_by:
            sort_fn = df.sortWithinPartitions if change else df.orderBy
            df = sort_fn(self.clustered_by)
        super()._commit(df, change)

    def _merged(self, col_name: str, condition: Column) -> Column:
        if col_name in self.summed:
            return F.sum(when(condition, col(col_name)))
        return max_by(col_name, when(condition, col(self.newest_by)))


def _get_commits_since_compaction(log: list[Commit]) -> list[Commit]:
    start = max((commit.number for commit in log if not commit.change), default=0)
    return log[start:]
