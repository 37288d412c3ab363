"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from starcast.sources.filesystem import Location, ManagedDirectory

# Without compression or dictionary encoding, on-disk size approximates in-memory size.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_COMPRESSED_OPTIONS = {"compression": "zstd"}

_scopes: ContextVar[tuple[str, ...]] = ContextVar("scratch_scopes", default=())


class BucketSpec(NamedTuple):
    """A bucketing layout that lets Spark group and join on `key` without shuffling the table.

    Partition the input with `repartition(number, key)` so that each task writes a single file.
    """

    number: int
    key: str


def resolve_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    Clusters must set `spark.checkpoint.dir`. Only a local session without that setting falls back
    to the application's temporary directory, which Spark deletes on shutdown.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"file://{SparkFiles.getRootDirectory()}/starcast"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, under the current `scratch_scope` if any."""
    return _new_path(spark, _scopes.get(), label)


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that outlives the innermost `scratch_scope`."""
    return _new_path(spark, _scopes.get()[:-1], label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block."""
    scope_dir = _new_scratch_dir(spark, "scope")
    token = _scopes.set((*_scopes.get(), str(scope_dir)))
    try:
        yield
    finally:
        _scopes.reset(token)
        scope_dir.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream joins get
    accurate size statistics, and downstream scans benefit from column pruning.
    """
    return _materialize_parquet(rows, new_scratch_path(rows.sparkSession, label))


def materialize_compressed(
    rows: DataFrame, label: str, buckets: BucketSpec | None = None
) -> DataFrame:
    """Materialize a large DataFrame with stronger compression and optional bucketing."""
    path = new_scratch_path(rows.sparkSession, label)
    return (
        _materialize_bucketed(rows, path, buckets)
        if buckets
        else _materialize_parquet(rows, path, **_COMPRESSED_OPTIONS)
    )


def materialize_with_size(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its uncompressed size in bytes."""
    path = new_scratch_path(rows.sparkSession, label)
    return (
        _materialize_parquet(rows, path, **_UNCOMPRESSED_OPTIONS),
        Location(rows.sparkSession, path).size(),
    )


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _materialize_parquet(build(), path)


@contextmanager
def temporary_snapshot(
    rows: DataFrame, label: str, buckets: BucketSpec | None = None
) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame and delete its files on exit."""
    scratch_dir = _new_scratch_dir(rows.sparkSession, label)
    path = f"{scratch_dir}/rows"
    try:
        yield (
            _materialize_bucketed(rows, path, buckets)
            if buckets
            else _materialize_parquet(rows, path)
        )
    finally:
        scratch_dir.remove()


def iterate(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], while_any: Column
) -> DataFrame:
    """Apply `step` repeatedly until no row satisfies `while_any`.

    Each result is materialized and replaces the previous one, which keeps query plans small and
    limits recomputation after executor loss to one step.
    """
    previous_dir = None
    while True:
        current_dir = _new_scratch_dir(rows.sparkSession, "iteration")
        rows = _materialize_parquet(rows, f"{current_dir}/rows")
        if previous_dir is not None:
            previous_dir.remove()
        if rows.filter(while_any).isEmpty():
            return rows
        previous_dir, rows = current_dir, step(rows)


def _new_path(spark: SparkSession, scopes: tuple[str, ...], label: str) -> str:
    return f"{scopes[-1] if scopes else resolve_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def _new_scratch_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    return ManagedDirectory(spark, new_scratch_path(spark, label))


def _materialize_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialize_bucketed(rows: DataFrame, path: str, buckets: BucketSpec) -> DataFrame:
    """Materialize a DataFrame as a bucketed table.

    Bucketing requires a catalog table. The table is external, so dropping it keeps the data files.
    """
    spark = rows.sparkSession
    table_name = f"starcast_scratch_{uuid.uuid4().hex}"
    rows.write.bucketBy(*buckets).saveAsTable(
        table_name, "parquet", path=path, **_COMPRESSED_OPTIONS
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
