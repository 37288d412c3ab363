"""Check collaborative filtering against hand-computed cases and a dense brute-force model."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from starcast.functions.numeric import rmse
from starcast.operators.baseline import predict_baseline
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import NeighborhoodModel, NeighborRules
from starcast.operators.overlap import WorkLimits
from starcast.operators.ratings import paginate_business_ratings
from starcast.operators.similarity import (
    compute_item_similarity,
    compute_support_histogram,
)
from starcast.plans import ratings_sql
from starcast.plans.inputs import Inputs
from starcast.plans.neighborhood import approx_item_cf_scores
from starcast.schema import PAIR_DDL
from tests.brute_force import RATINGS_DDL, DenseModel
from tests.compare import assert_matches_sql, assert_rows_equal

TINY_LIMITS = WorkLimits(block_width=4, hub_width=6, salt_links=10, task_terms=2000)

CELLS_DDL = "user_key int, business_key string, business_count int, rater_count int, centered double"


def history(spark, ratings):
    rows = [
        (rating_id, *pair, float(stars))
        for rating_id, (*pair, stars) in enumerate(ratings)
    ]
    return spark.createDataFrame(rows, RATINGS_DDL)


def fit(ratings, min_support=6):
    return NeighborhoodModel.fit(RatingMatrix.from_history(ratings), min_support)


def test_surrogate_keys_round_trip_and_preserve_id_order(spark, settings, odd_dir):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    inputs = Inputs(spark, odd_dir)
    matrix = inputs.matrix()
    cells = matrix.cells.select("user_key", "business_key", "stars", "centered")
    cells_with_ids = inputs.centered().drop("user_mean")
    assert_rows_equal(matrix.with_ids(cells), cells_with_ids)
    assert_rows_equal(matrix.with_keys(cells_with_ids), cells)
    business_ids = [
        row.business_id for row in matrix.businesses.orderBy("business_key").collect()
    ]
    assert business_ids == sorted(business_ids)


def test_cold_start_rules_and_baseline(spark):
    # The global mean averages the business means (10, 1 and 1), giving 4. The ratings average 5.5.
    ratings = history(
        spark, [("fan", "A", 10)] * 2 + [("fan", "B", 1), ("critic", "C", 1)]
    )
    expected = [
        ("new", "A", "cold_user", 10.0),
        ("new", "new", "cold_user", 4.0),
        (None, None, "cold_user", 4.0),
        ("fan", "new", "cold_item", 7.0),
        ("fan", "B", "baseline", 4.0),
        ("fan", "A", "baseline", 5.0),
        ("critic", "B", "baseline", 1.0),
    ]
    pairs = spark.createDataFrame([row[:2] for row in expected], PAIR_DDL)
    scores = predict_baseline(ratings, pairs)
    assert_rows_equal(scores.select(*pairs.columns, "route", "prediction"), expected)


def test_similarity_requires_min_support_and_nonzero_variance(spark):
    base_ratings = [0.1, 0.7, 1.3, -0.2, 2.0, -1.1]
    ratings_by_business = {
        "anchor": base_ratings,
        "double": [2 * x for x in base_ratings],
        "five": base_ratings[:5],
        "flat": [1 / 3] * 6,
        "inverse": [1 - x for x in base_ratings],
    }
    rows = [
        (user, business, 5, len(values), x)
        for business, values in ratings_by_business.items()
        for user, x in enumerate(values)
    ]
    similarity = compute_item_similarity(spark.createDataFrame(rows, CELLS_DDL), 6)
    expected = [
        ("anchor", 6, 1.0),
        ("double", 6, 1.0),
        ("flat", 6, 0.0),
        ("inverse", 6, -1.0),
    ]
    assert_rows_equal(similarity.filter("key_a = 'anchor'").drop("key_a"), expected)


def test_accumulated_rounding_error_is_not_treated_as_variance(spark):
    cells = spark.range(50_000).selectExpr(
        "id AS user_key",
        "2 AS business_count",
        "50000 AS rater_count",
        "stack(2, 'flat', 1D / 3, 'mixed', double(id % 5)) AS (business_key, centered)",
    )
    expected = [("flat", "flat", 0.0), ("flat", "mixed", 0.0), ("mixed", "mixed", 1.0)]
    assert_rows_equal(compute_item_similarity(cells, 6).drop("co_raters"), expected)


@pytest.mark.parametrize(
    "limits",
    [WorkLimits(), WorkLimits(salt_links=3), WorkLimits(hub_width=1)],
    ids=["plain", "salted", "hubs"],
)
def test_similarity_is_numerically_stable_with_extreme_ratings(spark, limits):
    stars = np.random.default_rng(5).integers(1, 6, size=(12, 2))
    rows, expected = [], []
    for group, outlier in enumerate([1e6, 1e9]):
        centered = stars - (stars.sum(axis=1, keepdims=True) + outlier) / 3
        for (user, business), value in np.ndenumerate(centered):
            rows.append(
                (100 * group + user, f"{group}-{business}", 3, 12, float(value))
            )
        expected.append(np.corrcoef(centered.T)[0, 1])
    similarity = compute_item_similarity(
        spark.createDataFrame(rows, CELLS_DDL), 6, limits=limits
    )
    actual = similarity.filter("key_a < key_b").orderBy("key_a").collect()
    assert actual[0].similarity == pytest.approx(expected[0], abs=1e-9)
    assert actual[1].similarity == pytest.approx(expected[1], abs=1e-7)


@pytest.mark.parametrize(
    "rules",
    [NeighborRules(0.0), NeighborRules(-0.1, 12, 2), NeighborRules(0.3, 3, 2)],
    ids=str,
)
def test_scores_match_dense_model(spark, odd_dir, rules):
    inputs = Inputs(spark, odd_dir)
    dense_model = DenseModel(inputs.ratings().collect(), rules)
    expected = [
        (row.pair_id, *dense_model.verdict(*row[1:3]))
        for row in inputs.holdout().collect()
    ]
    assert {row[1] for row in expected} == {
        "cold_user",
        "cold_item",
        "baseline",
        "weighted",
    }
    scores = fit(inputs.ratings(), rules.min_support).score(inputs.holdout(), rules)
    assert_rows_equal(
        scores.select("pair_id", "route", "neighbor_count", "prediction"), expected
    )


def test_fit_and_score_matches_dense_model_on_subset_of_pairs(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    rules = NeighborRules(-0.1, 12, 2)
    dense_model = DenseModel(inputs.ratings().collect(), rules)
    holdout_rows = inputs.holdout().orderBy("pair_id").take(12)
    expected = [(row.pair_id, *dense_model.verdict(*row[1:3])) for row in holdout_rows]
    assert "weighted" in {row[1] for row in expected}
    pairs = spark.createDataFrame(holdout_rows, inputs.holdout().schema)
    scores = NeighborhoodModel.fit_and_score(inputs.matrix(), pairs, rules)
    assert_rows_equal(
        scores.select("pair_id", "route", "neighbor_count", "prediction"), expected
    )


def test_weighted_score_requires_four_neighbors_strictly_above_threshold(spark):
    stars = {"a": 5, "b": 1, "c": 3, "d": 3}
    ratings = [("u", *rating) for rating in stars.items()] + [
        ("v", "x", 3),
        ("v", "y", 3),
    ]
    matrix = RatingMatrix.from_history(history(spark, ratings))
    weights = {"x": [0.8, 0.2, 0.5, 0.5], "y": [0.8, 0.1, 0.5, 0.5]}
    similarity = spark.createDataFrame(
        [
            (rated, target, 6, w)
            for target in weights
            for rated, w in zip(stars, weights[target])
        ],
        "business_a string, business_b string, co_raters bigint, similarity double",
    )
    model = NeighborhoodModel(matrix, matrix.with_keys(similarity))
    scores = model.score(
        spark.createDataFrame([("u", "x"), ("u", "x"), ("u", "y")], PAIR_DDL)
    )
    expected = [("u", "x", "weighted", 4, 3.6)] * 2 + [("u", "y", "baseline", 3, 3.0)]
    assert_rows_equal(scores.drop("baseline"), expected)


def test_predictions_are_null_without_valid_ratings(spark):
    model = fit(history(spark, [("u", "b", "nan")]))
    scores = model.score(spark.createDataFrame([("u", "b")], PAIR_DDL))
    assert_rows_equal(scores, [("u", "b", "cold_user", 0, None, None)])


def test_hot_user_does_not_cause_quadratic_pair_explosion(spark):
    # Enumerating this user's 45 billion business pairs would not finish.
    hot_user_df = spark.range(300_000).selectExpr(
        "id", "-1L", "id AS business", "double(id % 5)"
    )
    typical_users_df = spark.range(10).selectExpr(
        "id", "id % 5", "id % 2", "double(id)"
    )
    ratings = hot_user_df.union(typical_users_df).toDF(
        "rating_id", "user_id", "business_id", "stars"
    )
    model = fit(ratings)
    pair_support = model.matrix.with_ids(model.similarity.drop("similarity"))
    assert_rows_equal(pair_support, [(0, 0, 6), (0, 1, 6), (1, 1, 6)])
    assert model.score(ratings).filter("route = 'baseline'").count() == 300_010


def test_business_rating_pages_are_contiguous(spark, settings, odd_dir):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pages = paginate_business_ratings(Inputs(spark, odd_dir).centered(), page_size=7)
    assert_matches_sql(
        pages, ratings_sql.BUSINESS_RATING_LISTS.replace("// 1000", "// 7"), odd_dir
    )


def test_sampling_active_users_approximates_exact_scores(spark, medium_dir):
    approx_df = approx_item_cf_scores(spark, medium_dir).selectExpr(
        "pair_id", "prediction AS near"
    )
    joined_df = Inputs(spark, medium_dir).cf_scores().join(approx_df, "pair_id")
    abs_error = F.abs(col("near") - col("prediction"))
    max_cold_start_error_expr = F.max(when(col("route").startswith("cold"), abs_error))
    metrics = joined_df.agg(
        avg(abs_error), max_cold_start_error_expr, rmse("near"), rmse("prediction")
    )
    mean_abs_error, max_cold_start_error, approx_rmse, exact_rmse = metrics.first()
    assert 0 < mean_abs_error <= 0.15
    assert max_cold_start_error < 1e-12
    assert approx_rmse <= 1.02 * exact_rmse
