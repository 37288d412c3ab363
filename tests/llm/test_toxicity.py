"""Tests for the toxicity classifier, evaluated on held-out data."""

import zlib

import numpy as np
import pytest

from starcast.llm import queries
from starcast.llm.arrays import ValueCounter
from starcast.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    sample_labelled_texts,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_rows,
    write_tables,
)

EXAMPLES_DDL = "text string, toxic int"

# These insults are made up for the test.
INSULTS = ["zorkwit", "Plünkoz", "snurtly"]


def example(number: int) -> tuple[str, int]:
    toxic = number % 5 == 0
    return (
        f"{generate_text(number, 30)} {INSULTS[number % 3] * toxic} {generate_text(-number, 9)}",
        int(toxic),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [example(i) for i in range(300)] + [(None, 0), ("zorkwit", None)]
    return fit_toxicity(spark.createDataFrame(rows, EXAMPLES_DDL))


def test_classifies_holdout_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium_dir, "labels")}
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert len(rows) == len(read_rows(medium_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    holdout_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    true_positives = sum(
        predicted * labels[doc_id] for doc_id, predicted in holdout_predictions.items()
    )
    assert true_positives >= 0.8 * sum(holdout_predictions.values())
    assert true_positives >= 0.5 * sum(labels[doc_id] for doc_id in holdout_predictions)

    flipped_labels = [
        toxic ^ (doc_id in holdout_predictions) for doc_id, toxic in labels.items()
    ]
    write_tables(tmp_path, labels={"doc_id": list(labels), "toxic": flipped_labels})
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), rows)


def test_classifies_unseen_texts_correctly(spark, model):
    unseen_df = spark.createDataFrame(
        [example(i) for i in range(300, 500)], EXAMPLES_DDL
    )
    assert_rows_equal(drop_toxic(unseen_df, model), unseen_df.filter("toxic = 0"))


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = generate_text("huge", 200_000)
    rows = [(1, None), (2, ""), (None, "fine"), (3, "ok"), (3, "ok"), (4, long_text)]
    docs = documents(spark, [*rows, (5, f"{long_text} ZORKWIT"), (None, "plünkoz")])
    filtered_df = drop_toxic(docs, model)
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows)
    assert_colliding_columns_preserved(filtered_df.collect())
    assert docs.filter("doc_id <= 2").select(model.score()).distinct().count() == 1
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([0, 0], 0.0), ([1, 1, 1], 0.75)]
)
def test_empty_or_single_class_training_set_gives_constant_score(spark, labels, score):
    model = fit_toxicity(
        spark.createDataFrame([("a b", y) for y in labels], EXAMPLES_DDL)
    )
    assert_rows_equal(
        documents(spark, [(1, "a b"), (2, None)]).select(model.score()), [(score,)] * 2
    )


def test_deduplicates_labels_and_drops_invalid_ones(spark):
    rows = [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (4, 0)]
    labels = spark.createDataFrame(rows, "doc_id int, toxic int")
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d"), (4, "e")])
    assert_rows_equal(sample_labelled_texts(docs, labels), [("a", 1.0), ("e", 0.0)])


def test_sample_of_available_documents_is_bounded_and_deterministic(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(30_000).selectExpr("id AS doc_id", "int(id < 600) AS toxic")
    sample = sample_labelled_texts(docs, labels, max_examples=500).collect()
    assert len(set(sample)) == 500
    assert all(row.toxic == (int(row.text) < 600) for row in sample)
    assert 70 <= sum(row.toxic for row in sample) <= 130
    assert_rows_equal(
        sample_labelled_texts(docs.repartition(5), labels.repartition(3), 500), sample
    )
    assert [
        sample_labelled_texts(docs, labels, limit).count() for limit in (3000, None)
    ] == [3000] * 2


def test_ngram_hashes_do_not_collide_on_long_text():
    text = generate_text(0, 5000)
    padded = f" {text} "
    ngrams = {
        padded[start : start + n]
        for n in range(3, 7)
        for start in range(len(padded) - n + 1)
    }
    hashes = np.concatenate(list(ToxicitySettings().ngram_hashes(text)))
    assert len(np.unique(hashes)) == len(ngrams)


def test_value_counter_is_exact_across_many_merges():
    values = np.random.default_rng(0).integers(-(10**6), 10**6, size=(20, 100_000))
    counter = ValueCounter()
    for batch in values:
        counter.add(batch)
    assert np.array_equal(counter.totals(), np.unique(values, return_counts=True))
