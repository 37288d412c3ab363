"""Test line deduplication against brute force, and the count store across batches and restarts."""

from pathlib import Path

import pytest

from starcast.llm import queries, queries_sql
from starcast.llm.repeated_lines import LineCountStore
from starcast.sources.filesystem import Location
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    make_indexed_columns,
    write_tables,
)


@pytest.fixture
def boilerplate_dir(tmp_path):
    texts = [f"{' Ten ' if n % 2 else 'TEN\r'}\n\n own {n}\n" for n in range(10)]
    texts += (
        ["nine\nnine"] * 9
        + ["É"] * 5
        + ["é"] * 5
        + ["all"] * 12
        + ["\xa0all", "", None]
    )
    return write_tables(tmp_path, documents=make_indexed_columns(texts))


@pytest.mark.parametrize("tables", ["small_dir", "boilerplate_dir"])
def test_query_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.stripped_lines(spark, data_dir)
    assert_matches_sql(result, queries_sql.STRIPPED_LINES, data_dir)


def test_batches_are_added_idempotently_and_compacted_by_level(spark, tmp_path, capsys):
    store = LineCountStore(
        spark, str(tmp_path / "it's a run"), min_documents=3, fanout=2
    )
    batches = [
        documents(spark, [(n, f"always\nown {n}\npair {n // 2}")]) for n in range(5)
    ]
    for batch_id in (0, 1, 1, 2, 3):
        store.add(batches[batch_id], batch_id)
    assert len(list(Path(store.path).iterdir())) == 1

    reopened = LineCountStore(spark, store.path, min_documents=3, fanout=2)
    for batch_id in (2, 4):
        reopened.add(batches[batch_id], batch_id)
    assert [run[:3] for run in reopened.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert spark.read.parquet(f"{reopened.runs()[-1].path}/counts").count() == 2
    assert_rows_equal(reopened.strip(batches[2]).select("text"), [("own 2\npair 1",)])

    reopened.frequent().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_partially_written_batch_can_be_retried(spark, tmp_path, monkeypatch):
    store = LineCountStore(spark, str(tmp_path), min_documents=2)
    docs = documents(spark, [(1, "a")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "create_empty", lambda _: 1 / 0)
        store.add(docs, 0)
    store.add(docs, 0)
    assert len(store.runs()) == 1 and store.frequent().isEmpty()


def test_edge_case_rows_match_documented_behavior(spark, tmp_path):
    unique_lines = [f"line {n}" for n in range(50_000)]
    rows = [(1, "twice\nx"), (1, "twice\nx"), (None, "y\nTwice"), (2, None), (3, "")]
    docs = documents(spark, [*rows, (4, "\ntwice\n".join(unique_lines))])
    store = LineCountStore(spark, str(tmp_path), min_documents=2)
    store.backfill(docs, 2)
    stripped = store.strip(docs)
    assert_rows_equal(
        stripped.select("doc_id", "text", "n_lines", "n_dropped"),
        [
            (1, "", 2, 2),
            (1, "", 2, 2),
            (None, "y", 2, 1),
            (2, None, 1, 0),
            (3, "", 1, 0),
        ]
        + [(4, "\n".join(unique_lines), 99_999, 49_999)],
    )
    assert_colliding_columns_preserved(stripped.collect())


def test_empty_input_returns_no_rows(spark, tmp_path):
    store = LineCountStore(spark, str(tmp_path))
    docs = documents(spark, [])
    store.backfill(docs, 2)
    assert store.strip(docs).count() == 0
