"""Tests for scratch space, output publishing and commit-log tables, including interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starcast.session import run_in_parallel
from starcast.sources.commits import AppendTable, KeyedTable
from starcast.sources.filesystem import Location, ManagedDirectory
from starcast.sources.outputs import publish_table
from starcast.sources.scratch import (
    materialize_and_clean_up,
    iterate,
    scratch_scope,
    resolve_shared_dir,
    materialize,
    temporary_snapshot,
)
from tests.compare import assert_rows_equal


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).filter("assert_true(id < 99) IS NULL")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        [scoped_df] = run_in_parallel(
            spark, lambda: materialize(spark.range(3), "inside")
        )
        scratch_file = scoped_df.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in scratch_file
    assert not Location(spark, scratch_file).exists()
    assert unscoped_df.count() == 3


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with temporary_snapshot(spark.range(3), "start") as initial_df:
        iterated_df = iterate(
            initial_df, lambda df: df.selectExpr("id + 1 AS id"), col("id") < 3
        )
    result_df = materialize_and_clean_up(
        spark, lambda: materialize(iterated_df, "copy"), "result"
    )
    assert_rows_equal(result_df, spark.range(3, 6))
    remaining = sorted(
        entry.name.split("-")[0] for entry in set(checkpoint_dir.iterdir()) - before
    )
    assert remaining == ["iteration", "result"]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_failed_publish_preserves_previous_output_and_retry_overwrites_it(
    spark, tmp_path
):
    path = str(tmp_path / "output")
    publish_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        publish_table(make_failing_df(spark), path)
    assert_rows_equal(spark.read.parquet(path), [(0,), (1,)])
    assert_rows_equal(publish_table(spark.range(5, 6), path), [(5,)])
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["output"]


def test_publish_rolls_back_when_staging_rename_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_move_to = Location.move_to
    publish_table(spark.range(2), path)

    def fail_on_staging_rename(source, target):
        if source.parent.name.startswith(".staging"):
            raise InterruptedError
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", fail_on_staging_rename)
    with pytest.raises(InterruptedError):
        publish_table(spark.range(5), path)
    assert_rows_equal(spark.read.parquet(path), [(0,), (1,)])


def test_publish_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish_table(spark.range(2), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_retry_after_failed_commit_log_write_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.apply(spark.range(2), "first / änderung")
    original_create_empty = Location.create_empty

    def fail_on_log_write(location):
        if location.parent.name == "_log":
            raise InterruptedError
        original_create_empty(location)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_empty", fail_on_log_write)
        table.apply(spark.range(2, 4), "second")
    assert table.read().count() == 2
    for _ in range(2):
        table.apply(spark.range(2, 4), "second")
    assert table.changes() == ["first / änderung", "second"]
    assert_rows_equal(table.read(), spark.range(4))
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("id"), spark.range(4))


def make_keyed_table(spark, path: Path):
    schema = "key string, latest int, total bigint"
    table = KeyedTable(spark, str(path), schema, ["key"], summed=["total"])

    def upsert(rows: list[tuple], change_id: str) -> None:
        table.apply(spark.createDataFrame(rows, schema).coalesce(1), change_id)

    return table, upsert


def test_upsert_reports_row_changes_even_after_later_commits(spark, tmp_path):
    table, upsert = make_keyed_table(spark, tmp_path)
    upsert([("kept", 1, 1), ("unchanged", 2, 1), ("updated", 3, 1)], "old")
    upsert([("unchanged", 2, 1), ("updated", None, 1), ("inserted", 4, 1)], "new")
    upsert([("kept", 9, 1)], "later")
    changes_df = table.effect_of("new", judged_by=["latest"])
    assert changes_df.filter("key <> action").isEmpty()
    expected = [
        ("kept", 1, 1, 1),
        ("unchanged", 2, 2, 2),
        ("updated", None, 3, 2),
        ("inserted", 4, None, 1),
    ]
    assert_rows_equal(
        changes_df.select("key", "latest", "previous_latest", "total"), expected
    )


def test_compaction_preserves_rows_and_applied_change_ids(spark, tmp_path):
    table, upsert = make_keyed_table(spark, tmp_path)
    for change_number in [*range(11), 3]:
        upsert([("key", change_number, 1)], f"change {change_number}")
    assert table.entries().count() < 11
    assert_rows_equal(table.read(), [("key", 10, 11)])
