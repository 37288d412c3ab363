"""Test embedding near-deduplication against brute force and check the quantization error bound."""

import math

import numpy as np
import pytest

from starcast.llm import queries, queries_sql
from starcast.llm.embedding_duplicates import embedding_groups, quantize
from starcast.llm.tables import read_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_sql,
    make_indexed_columns,
    with_colliding_columns,
    write_tables,
)

VECTORS_DDL = "vec_id bigint, embedding array<double>"


def test_query_matches_brute_force(spark, small_dir):
    result = queries.near_duplicate_embeddings(spark, small_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_EMBEDDINGS, small_dir)


@pytest.mark.parametrize("tile_rows", [70, 8192])
def test_groups_near_cosine_threshold_match_brute_force(spark, tmp_path, tile_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 24)).repeat(50, axis=0) + 0.45 * rng.normal(
        size=(600, 24)
    )
    vectors = [*vectors.tolist(), *vectors[:20].tolist(), *(3 * vectors[:5]).tolist()]
    vectors += [
        [math.cos(angle), math.sin(angle)] for angle in (0, 0.4510268, -0.4510269)
    ]
    data_dir = write_tables(
        tmp_path, embeddings=make_indexed_columns(vectors, "vec_id", "embedding")
    )
    groups = embedding_groups(
        read_table(spark, data_dir, "embeddings"), tile_rows=tile_rows
    )
    assert 12 < groups.filter("kept").count() < 400
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_EMBEDDINGS, data_dir)


def test_edge_case_rows_match_documented_behavior(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 1e290]), (3, [1e-300, 0.0])]
    rows += [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [1.0] * 5000),
        (6, [2.0] * 5000),
    ]
    vectors = with_colliding_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], VECTORS_DDL)
    )
    assert_rows_equal(
        embedding_groups(vectors),
        [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
        + [(None, 0, None, True), (4, 0, 4, True), (5, 1, 5, True), (6, 1, 5, False)]
        + [(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(spark.createDataFrame([], VECTORS_DDL)).count() == 0


@pytest.mark.parametrize("width", [2, 64, 2000])
def test_quantized_dot_products_are_within_error_bound(width):
    vectors = np.random.default_rng(width).standard_t(2, size=(200, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, scales, errors = quantize(vectors)
    estimates = (codes.astype(int) @ codes.astype(int).T) * np.outer(scales, scales)
    bounds = np.add.outer(errors, errors) + np.outer(errors, errors)
    assert (np.abs(estimates - unit_vectors @ unit_vectors.T) <= bounds + 1e-6).all()
