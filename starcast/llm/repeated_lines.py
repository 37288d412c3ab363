"""Remove boilerplate lines shared by many documents, using only built-in Spark functions.

Line counts for a corpus ingested in batches are stored as LSM-style levels of sorted runs. A run is
a Parquet table, bucketed and sorted by line hash, holding each line's document frequency over a
range of consecutive batches. All runs share the same bucketing, so they merge without a shuffle.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from starcast.llm.columns import (
    WHITESPACE,
    ascii_lower,
    fingerprint,
    let,
    null_to_empty,
)
from starcast.llm.joins import join_results
from starcast.operators.skew import unique_column_name, splittable_join
from starcast.session import get_shuffle_partitions
from starcast.sources.filesystem import Location, ManagedDirectory
from starcast.sources.scratch import temporary_snapshot

_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-[0-9a-f]+")
_COMPLETE = "_COMPLETE"


class LineCountRun(NamedTuple):
    """A sorted run of line counts for batches `first` through `last`, compacted `level` times."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


class LineCountStore:
    """A directory of line count runs. Supports only one writer at a time.

    A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. A key is
    frequent once it appears in `min_documents` rows; the empty key is never frequent. Do not change
    `min_documents` for an existing store, because frequent keys are no longer counted. When a level
    reaches `fanout` runs, they are compacted into one run at the next level. A new store uses the
    session's shuffle partition count as its bucket count.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_documents: int = 10, fanout: int = 4
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1, and fanout at least 2")
        self.spark = spark
        self.path = path
        self.min_documents = min_documents
        self.fanout = fanout
        self._written: dict[str, ManagedDirectory] = {}

    def runs(self) -> list[LineCountRun]:
        """List the committed runs that have not been superseded by compaction, oldest first."""
        root = Location(self.spark, self.path)
        committed_runs = [
            LineCountRun(*map(int, match.groups()), str(root / match[0]))
            for match in map(_RUN_NAME_PATTERN.fullmatch, root.names())
            if match and (root / match[0] / _COMPLETE).exists()
        ]
        active_runs: list[LineCountRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Add a batch's line counts, unless this or a higher batch id was already added.

        Suitable for `foreachBatch`. Every row counts as a document, regardless of its id.
        """
        self._add_counts(_count_documents_per_line(docs, lit(batch_id)), batch_id)

    def backfill(self, docs: DataFrame, n_batches: int) -> None:
        """Load an existing corpus as batches 0 to `n_batches` - 1, scanning its texts once."""
        batch_expr = pmod(xxhash64("doc_id"), lit(n_batches))
        with temporary_snapshot(
            _count_documents_per_line(docs, batch_expr), "line-counts"
        ) as counts:
            for batch_id in range(n_batches):
                self._add_counts(counts.filter(col("batch") == batch_id), batch_id)

    def frequent(self) -> DataFrame:
        """Return the `line_hash` of every frequent key."""
        return self._merge(self.runs()).filter(col("documents") >= self.min_documents)

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove lines with a frequent key from `text`, and add `n_lines` and `n_dropped`.

        The full text is split on line feeds; a null or empty text counts as one empty line. Texts
        with no frequent lines are unchanged, including nulls. Rows are matched by text alone, so
        ids may be null or duplicated. Other columns pass through, and empty input returns no rows.
        """
        dropped_col = unique_column_name("_dropped", docs)
        lines = (
            docs.select(fingerprint("text").alias("text_key"), "text")
            .select(
                "text_key", posexplode(_normalize_lines("text")).alias("place", "key")
            )
            .filter(col("key") != "")
            .select("text_key", "place", fingerprint("key").alias("line_hash"))
        )
        dropped_positions = (
            splittable_join(lines, self.frequent(), ["line_hash"], "left_semi")
            .groupBy("text_key")
            .agg(collect_set("place").alias(dropped_col))
        )

        def drop_lines(all_lines: Column) -> Column:
            kept_positions = array_except(
                sequence(lit(0), size(all_lines) - 1), dropped_col
            )
            return array_join(
                transform(kept_positions, lambda pos: all_lines[pos]), "\n"
            )

        is_unchanged = col(dropped_col).isNull()
        stripped = let(_split_lines("text"), drop_lines)
        output_columns = {
            "n_lines": size(_split_lines("text")).cast("long"),
            "n_dropped": when(is_unchanged, 0)
            .otherwise(size(dropped_col))
            .cast("long"),
            "text": when(is_unchanged, col("text")).otherwise(stripped),
        }
        # Never broadcast: most documents have a line to drop, so this table scales with the corpus.
        joined = join_results(
            docs, fingerprint("text"), dropped_positions, broadcast_bytes=0
        )
        return joined.withColumns(output_columns).drop(dropped_col)

    def _add_counts(self, counts: DataFrame, batch_id: int) -> None:
        """Drop a batch's frequent keys with a sort-merge anti join and write the rest as a run."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            buckets = runs[0].buckets if runs else get_shuffle_partitions(self.spark)
            partitioned = counts.select("line_hash", "documents").repartition(
                buckets, "line_hash"
            )
            new_counts = partitioned.join(
                self.frequent().hint("merge"), "line_hash", "left_anti"
            )
            self._write(new_counts, 0, batch_id, batch_id, buckets)
        self._compact()

    def _compact(self) -> None:
        """Compact full levels, deleting superseded runs only if this instance wrote them."""
        while True:
            latest_runs = self.runs()[-self.fanout :]
            if (
                len(latest_runs) < self.fanout
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            level, first, _, buckets, _ = latest_runs[0]
            self._write(
                self._merge(latest_runs),
                level + 1,
                first,
                latest_runs[-1].last,
                buckets,
            )
            for run in latest_runs:
                if run.path in self._written:
                    self._written.pop(run.path).remove()

    def _merge(self, runs: list[LineCountRun]) -> DataFrame:
        if not runs:
            return self.spark.sql(
                "SELECT X'' AS line_hash, 0L AS documents WHERE FALSE"
            )
        counts = reduce(DataFrame.union, map(self._read, runs))
        return counts.groupBy("line_hash").agg(F.sum("documents").alias("documents"))

    def _write(
        self, counts: DataFrame, level: int, first: int, last: int, buckets: int
    ) -> None:
        """Write a run and then its commit marker, so readers ignore interrupted writes."""
        run_name = (
            f"level{level}-batches{first}to{last}-buckets{buckets}-{uuid.uuid4().hex}"
        )
        run_dir = ManagedDirectory(self.spark, f"{self.path}/{run_name}")
        with self._passing_table() as table:
            writer = counts.write.bucketBy(buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table, "parquet", path=f"{run_dir}/counts")
        (run_dir / _COMPLETE).create_empty()
        self._written[str(run_dir)] = run_dir

    def _read(self, run: LineCountRun) -> DataFrame:
        with self._passing_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash BINARY, documents BIGINT) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS "
                "LOCATION {path}",
                path=f"{run.path}/counts",
            )
            return self.spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _split_lines(text: Column | str) -> Column:
    return split(null_to_empty(text), "\n")


def _normalize_lines(text: Column | str) -> Column:
    return transform(
        _split_lines(text), lambda line: ascii_lower(btrim(line, lit(WHITESPACE)))
    )


def _count_documents_per_line(docs: DataFrame, batch_id: Column) -> DataFrame:
    """Count the `documents` containing each line, grouped by batch and line hash."""
    keys = explode(array_distinct(_normalize_lines("text"))).alias("key")
    return (
        docs.select(batch_id.alias("batch"), keys)
        .filter(col("key") != "")
        .groupBy("batch", fingerprint("key").alias("line_hash"))
        .agg(count("*").alias("documents"))
    )
