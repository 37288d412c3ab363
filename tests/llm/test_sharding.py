"""Test the invariants of sharding with weighted rendezvous hashing."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starcast.llm import queries
from starcast.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_rows,
)


def assert_contiguous_slots(rows: list) -> None:
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert_rows_equal([(row.shard, row.slot) for row in rows], expected_slots)


def test_query_returns_metadata_and_shard_for_every_document(spark, medium_dir):
    rows = queries.shard_assignments(spark, medium_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(medium_dir, "documents")
    }
    expected_metadata = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected_metadata)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)


def test_shard_sizes_match_weights_and_resharding_moves_minimal_keys(spark):
    layouts = {"before": [1, 2, 5], "grown": [1, 2, 5, 2], "retired": [1, 0, 5]}
    shard_columns = (
        rendezvous_shard(col("id"), weights).alias(n) for n, weights in layouts.items()
    )
    rows = spark.range(40_000).select(*shard_columns).collect()
    for name, weights in layouts.items():
        counts = Counter(row[name] for row in rows)
        observed_weights = [
            counts[shard] / len(rows) * sum(weights) for shard in range(len(weights))
        ]
        assert observed_weights == pytest.approx(weights, rel=0.05)
    assert all(row.grown in (row.before, 3) for row in rows)
    assert all(row.retired == row.before for row in rows if row.before != 1)


def test_slots_are_independent_of_partitioning(spark, settings):
    docs = spark.range(3000).toDF("doc_id")
    expected = assign_shards(docs, [1, 3]).collect()
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_rows_equal(assign_shards(docs.repartition(7), [1, 3]), expected)
    assert_contiguous_slots(expected)


def test_slot_assignment_splits_hot_key_across_tasks(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(
        spark, [(7, "copy")] * 2000 + [(doc_id, "other") for doc_id in range(1000)]
    )
    expected = assign_shards(docs, [1, 3], tiebreak=["text"])
    result = assign_shards(docs, [1, 3], tiebreak=["text"], slice_rows=100)
    assert result.dtypes == expected.dtypes
    rows = result.withColumn("task", spark_partition_id()).collect()
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) < 500


@pytest.mark.parametrize("slice_rows", [1, 100])
def test_edge_case_rows_get_unique_slots(spark, slice_rows):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, None),
        (None, ""),
        (2, generate_text(0, 200_000)),
    ]
    docs = documents(spark, rows).withColumns({"SHARD": lit("x"), "slot": lit("y")})
    assigned = assign_shards(
        docs, [1] * 4, tiebreak=["text"], slice_rows=slice_rows
    ).collect()
    assert_rows_equal([row[:2] for row in assigned], rows)
    assert len({(row.doc_id, row.shard) for row in assigned}) == 3
    assert_contiguous_slots(assigned)
    assert_colliding_columns_preserved(assigned)
    assert assign_shards(documents(spark, []), [1]).collect() == []


def test_output_files_are_sorted_by_slot(spark, tmp_path):
    assigned = assign_shards(spark.range(500).toDF("doc_id"), [1, 1, 1])
    write_shards(assigned, str(tmp_path / "out"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select(assigned.columns), assigned
    )
    for path in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), weights)
