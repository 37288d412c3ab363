"""Test source mixing against an iterative reference allocation and expected sampling rates."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from starcast.llm import mixing, queries
from starcast.llm.columns import word_count
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    read_rows,
    with_colliding_columns,
    write_tables,
)

DOCS_DDL = "doc_id bigint, text string, source string"


def compute_expected_targets(source_sizes: dict) -> dict:
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        budget_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


@pytest.fixture
def uneven_dir(tmp_path):
    counts = {"": 1, "B": 400, "a": 9, "é": 30, "\uffff": 2, "😀": 60, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [generate_text(n, n % 17) for n in range(len(sources))] + [None, " \x0b"]
    table = {
        "doc_id": list(range(len(texts))),
        "text": texts,
        "source": sources + ["none"] * 2,
    }
    return write_tables(tmp_path, documents=table)


@pytest.mark.parametrize("tables", ["small_dir", "uneven_dir"])
def test_query_matches_reference_allocation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs = read_rows(data_dir, "documents")
    doc_sizes = {
        doc["doc_id"]: len((doc["text"] or "").encode().split()) for doc in docs
    }
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    targets = compute_expected_targets(source_sizes)
    rows = queries.source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(doc_sizes.items())
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        min_copies = row.target // max(row.source_size, 1)
        assert row.taken in (min_copies * row.size, min(min_copies + 1, 3) * row.size)


def test_resampling_matches_fractional_rates_regardless_of_partitioning(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "string(id % 2) AS source")
    rates = spark.createDataFrame(
        [("0", 0.25), ("1", 2.5)], "source string, rate double"
    )
    resampled = mixing.resample_documents(docs, rates)
    source_counts = dict(resampled.groupBy("source").count().collect())
    assert source_counts == pytest.approx({"0": 5000, "1": 50_000}, abs=250)
    assert resampled.exceptAll(
        mixing.resample_documents(docs.repartition(5), rates)
    ).isEmpty()
    assert not resampled.exceptAll(
        mixing.resample_documents(docs, rates, seed=1)
    ).isEmpty()


def test_unweighted_sources_get_zero_rate_and_caps_hold_with_excess_budget(spark):
    rows = [("a", 10, 1.0), ("b", 10, 1.0), ("c", 80, 0.0), ("d", 5, None)]
    sources = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    rates = mixing.compute_sampling_rates(sources, budget=2.0).select(
        "source", "target", "rate"
    )
    assert_rows_equal(
        rates, [("a", 30.0, 3.0), ("b", 30.0, 3.0), ("c", 0.0, 0.0), ("d", 0.0, 0.0)]
    )


def test_edge_case_rows_are_emitted_unchanged(spark):
    rows = [(1, "x", None), (1, "x", None), (None, None, None), (2, "", None)]
    docs = with_colliding_columns(
        spark.createDataFrame([*rows, (3, generate_text(0, 200_000), "a")], DOCS_DDL)
    )
    resampled = mixing.resample_documents(
        docs, queries.source_rates(docs, word_count("text"))
    )
    assert resampled.columns == docs.columns
    assert_rows_equal(
        resampled.filter(col("source").isNull()).select("doc_id", "text", "source"),
        rows * 3,
    )
    assert_colliding_columns_preserved(resampled.collect())


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], DOCS_DDL)
    assert (
        mixing.resample_documents(
            docs, queries.source_rates(docs, word_count("text"))
        ).count()
        == 0
    )
