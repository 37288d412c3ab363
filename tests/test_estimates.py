"""Tests that compare approximate statistics with their exact values."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from starcast.operators.estimates import (
    estimate_error_quantiles,
    bootstrap_rmse_intervals,
)
from starcast.operators.evaluation import evaluate
from starcast.operators.features import FEATURES
from starcast.plans.evaluation import approx_error_quantiles, rmse_confidence_interval
from starcast.plans.evaluation_sql import MATCHES
from starcast.plans.features import approx_feature_percentiles
from starcast.plans.features_sql import TRAINING_FEATURES
from starcast.plans.inputs_sql import BUSINESSES, VALID_RATINGS
from starcast.plans.ratings import approx_distinct_raters
from starcast.schema import PAIR
from tests.compare import assert_rows_equal, query_rows

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])


def assert_rank_within_tolerance(
    estimates, values: dict[str, list[float]], percentiles
) -> None:
    rows = estimates.collect()
    assert sorted(row[:2] for row in rows) == list(product(sorted(values), percentiles))
    for name, percentile, count, estimate in rows:
        sorted_values = values[name]
        min_rank = max(math.floor((percentile / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * count), count)
        assert count == len(sorted_values)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@PARAMETRIZE_DATASETS
def test_error_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    errors_sql = f"SELECT scorer, list_sort(list(abs(error))) FROM {MATCHES} GROUP BY 1"
    errors = query_rows(errors_sql, data_dir)
    assert_rank_within_tolerance(
        approx_error_quantiles(spark, data_dir), dict(errors), (50, 75, 90, 95, 99)
    )


@PARAMETRIZE_DATASETS
def test_feature_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = zip(
        *query_rows(
            f"SELECT {', '.join(FEATURES)} FROM ({TRAINING_FEATURES})", data_dir
        )
    )
    values = dict(
        zip(
            FEATURES, (sorted(x for x in column if x is not None) for column in columns)
        )
    )
    assert_rank_within_tolerance(
        approx_feature_percentiles(spark, data_dir), values, range(1, 100)
    )


@PARAMETRIZE_DATASETS
def test_distinct_raters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings_with_city_sql = f"""
        SELECT user_id, business_id, city FROM {VALID_RATINGS} LEFT JOIN {BUSINESSES} USING (business_id)
    """
    raters = defaultdict(list)
    for user, business, city in query_rows(ratings_with_city_sql, data_dir):
        for group in {("business", business), ("city", city), ("all", "")} - {
            ("city", None)
        }:
            raters[group].append(user)
    rows = approx_distinct_raters(spark, data_dir).collect()
    expected_counts = [(*group, len(users)) for group, users in raters.items()]
    assert_rows_equal([row[:3] for row in rows], expected_counts)
    for row in rows:
        assert row.rater_estimate == pytest.approx(len(set(raters[row[:2]])), rel=0.05)


def test_rmse_interval_matches_user_level_bootstrap(spark, medium_dir):
    user_totals_sql = f"SELECT scorer, sum(error * error), count(*) FROM {MATCHES} GROUP BY 1, user_id"
    totals = query_rows(user_totals_sql, medium_dir)
    rows = rmse_confidence_interval(spark, medium_dir).collect()
    assert len(rows) == 3
    for row in rows:
        squared_errors, counts = np.array(
            [total[1:] for total in totals if total[0] == row.scorer]
        ).T
        sample_indices = np.random.default_rng(7).integers(
            len(counts), size=(3000, len(counts))
        )
        bootstrap_rmses = np.sqrt(
            squared_errors[sample_indices].sum(1) / counts[sample_indices].sum(1)
        )
        low, high = np.quantile(bootstrap_rmses, [0.025, 0.975])
        assert row[1:3] == pytest.approx(
            (len(counts), math.sqrt(squared_errors.sum() / counts.sum()))
        )
        assert row[3:] == pytest.approx((low, high), abs=0.15 * (high - low))
    assert_rows_equal(rmse_confidence_interval(spark, medium_dir), rows)


def test_rmse_interval_matches_theoretical_width_for_large_sample(spark):
    num_users = 100_000
    truth = spark.range(num_users).selectExpr(
        "id AS user_id", "0 AS business_id", "3D AS stars"
    )
    predictions = truth.selectExpr("'s' AS scorer", *PAIR, "3 + randn(1) AS prediction")
    row = bootstrap_rmse_intervals(truth, predictions).first()
    assert row.rmse_high - row.rmse_low == pytest.approx(
        2 * 1.96 / math.sqrt(2 * num_users), rel=0.1
    )


def test_duplicate_keys_on_both_sides_do_not_cause_join_explosion(spark):
    duplicates = spark.range(1_000_000).selectExpr(
        "id", "'u' AS user_id", "'b' AS business_id"
    )
    truth = duplicates.selectExpr("*", "if(id % 5 = 0, 5D, 3D) AS stars")
    predictions = duplicates.selectExpr("*", "'s' AS scorer", "3D AS prediction")
    assert_rows_equal(evaluate(truth, predictions), [(10**12, math.sqrt(4 / 5))])
    quantiles = estimate_error_quantiles(
        truth, predictions.filter("id < 1000"), [75, 90]
    )
    assert_rows_equal(quantiles, [("s", 75, 10**9, 0.0), ("s", 90, 10**9, 2.0)])
