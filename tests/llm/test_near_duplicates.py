"""Test MinHash near-deduplication against brute force and check the sequential test's accuracy."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from starcast.llm import near_duplicates, queries, queries_sql
from starcast.llm.minhash import MinHash
from starcast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starcast.llm.tables import read_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    make_indexed_columns,
    generate_text,
    words,
    write_tables,
)


def mutate_text(base_words: list[str], seed: object, num_changes: int) -> str:
    mutated_words = list(base_words)
    for index in random.Random(str(seed)).sample(
        range(len(mutated_words)), num_changes
    ):
        mutated_words[index] = f"{seed}-{index}"
    return " ".join(mutated_words)


def test_query_matches_brute_force(spark, small_dir):
    result = queries.near_duplicate_documents(spark, small_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_DOCUMENTS, small_dir)


@pytest.mark.parametrize("block_rows", [3, 256])
def test_groups_near_jaccard_threshold_match_brute_force(spark, tmp_path, block_rows):
    word_stream = words("stream", 400)
    texts = [mutate_text(words(n % 3, 100), n, 1 + n % 4) for n in range(120)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, 6 + n % 14)}"
        for n in range(60)
    ]
    texts += [" ".join(word_stream[start : start + 100]) for start in range(0, 300, 12)]
    texts += [generate_text("edge", num_words) for num_words in (33, 34, 44)] + [
        generate_text("gap", 33),
        generate_text("gap", 44),
    ]
    texts += ["One two", "one\x0bTWO ", "one two three", "É a", "é a", "a\xa0b", "a b"]
    texts += ["", " ", None]
    random.Random(1).shuffle(texts)
    data_dir = write_tables(tmp_path, documents=make_indexed_columns(texts))
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), block_rows=block_rows
    )
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_DOCUMENTS, data_dir)


@pytest.fixture
def sent(monkeypatch):
    """Count the rows passed to exact verification and the candidate pairs they represent."""
    totals = Counter()
    original_verify = near_duplicates._confirmed

    def count_and_verify(candidates, *args):
        num_rows, num_pairs = candidates.agg(
            count("*"), F.sum(size("partners"))
        ).first()
        totals.update(rows=num_rows, pairs=num_pairs or 0)
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return totals


def test_loosely_similar_cluster_matches_brute_force_with_batched_pairs(
    spark, tmp_path, sent
):
    texts = [mutate_text(words("cloud", 150), n, 3) for n in range(400)]
    data_dir = write_tables(tmp_path, documents=make_indexed_columns(texts))
    groups = queries.near_duplicate_documents(spark, data_dir)
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_DOCUMENTS, data_dir)
    assert sent["rows"] < sent["pairs"] / 2


def test_large_groups_and_shared_templates_produce_few_candidate_pairs(spark, sent):
    texts = [mutate_text(words("copied", 200), n, 1) for n in range(600)]
    texts += [
        f"{generate_text('template', 104)} {generate_text(n, 20)}" for n in range(600)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), block_rows=32
    )
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        [(n, n * (n >= 600)) for n in range(1200)],
    )
    assert sent["pairs"] < 8 * len(texts)


def test_edge_case_rows_match_documented_behavior(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    long_text = generate_text(3, 200_000)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs = documents(
        spark,
        rows
        + [(6, long_text), (7, f"{long_text} more"), (7, other_text), (8, other_text)],
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs),
        [(1, 46, 1, True)] * 2
        + [(2, 46, 1, False), (None, 46, None, True), (3, 0, 3, True), (4, 0, 4, True)]
        + [(5, 0, 5, True)] * 2
        + [
            (6, 199_996, 6, True),
            (7, 199_997, 6, False),
            (7, 46, 6, False),
            (8, 46, 6, False),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id"), [(1,), (None,), (3,), (4,), (5,), (6,)]
    )
    assert_colliding_columns_preserved(deduplicated.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash, match_rates = MinHash(), []
    for seed in range(300):
        shingle_sets = (
            minhash.shingle_hashes(generate_text(seed, num_words).encode())
            for num_words in (154, 204)
        )
        first, second = minhash.unpack(list(map(minhash.signature, shingle_sets)))
        match_rates.append((first == second).mean())
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.01)
    assert np.std(match_rates) == pytest.approx(
        (0.75 * 0.25 / minhash.slots) ** 0.5, rel=0.2
    )


def test_posterior_crosses_miss_probability_at_required_match_count():
    minhash = MinHash(miss_probability=1e-3)
    grid = (np.arange(100_000) + 0.5) / 100_000

    def compute_posterior(num_matches: int, num_compared: int) -> float:
        likelihood = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        return likelihood[grid >= 0.75].sum() / likelihood.sum()

    for start, min_matches in minhash.matches_needed.items():
        num_compared = start + minhash.batch_slots
        assert (
            compute_posterior(min_matches - 1, num_compared)
            < 1e-3
            <= compute_posterior(min_matches, num_compared)
        )


@pytest.mark.parametrize(("similarity", "surviving"), [(0.75, 5000), (0.4, 0)])
def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    similarity, surviving
):
    minhash = MinHash()
    signatures = np.random.default_rng(0).random((5001, minhash.slots)) < similarity
    signatures[0] = True
    left, _ = minhash.survivors(signatures, np.arange(1, 5001), np.zeros(5000, int))
    assert len(left) == surviving
