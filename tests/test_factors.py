"""Tests for the factor model: holdout accuracy, and top-k search against brute-force scoring."""

import numpy as np
import pandas as pd
import pytest

from starcast.operators.baseline import predict_baseline
from starcast.operators.factor_search import recommend_by_factors
from starcast.operators.factors import FactorModel, FactorSettings
from starcast.operators.matrix import RatingMatrix
from starcast.plans.inputs import Inputs
from starcast.plans.inputs_sql import cf_scores
from starcast.schema import PAIR, PAIR_DDL
from tests.brute_force import RATINGS_DDL, reference_rmse
from tests.compare import assert_rows_equal, query_frame
from tests.shuffles import measure_shuffle


def join_with_baseline(scores, data_dir: str) -> pd.DataFrame:
    truth = query_frame(
        f"SELECT pair_id, stars, baseline, u, b FROM {cf_scores()}", data_dir
    )
    predictions = scores.select("pair_id", "route", "prediction").toPandas()
    return truth.merge(predictions, how="outer", on="pair_id", validate="one_to_one")


def assert_beats_baseline(scores, data_dir: str) -> None:
    factor_rows = join_with_baseline(scores, data_dir).query("route == 'factors'")
    assert reference_rmse(
        factor_rows.prediction, factor_rows.stars
    ) < 0.7 * reference_rmse(factor_rows.baseline, factor_rows.stars)


def test_predictions_are_independent_of_skew_join_splitting(spark, settings, odd_dir):
    def fit_and_predict() -> list:
        inputs = Inputs(spark, odd_dir)
        model = FactorModel.fit(inputs.matrix(), FactorSettings(iterations=2))
        pairs = inputs.holdout().drop("stars")
        return model.improve(predict_baseline(inputs.ratings(), pairs)).collect()

    expected = fit_and_predict()
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        }
    )
    assert_rows_equal(fit_and_predict(), expected)


def test_user_factors_match_ridge_regression_on_all_unclipped_residuals(spark):
    stars = np.random.default_rng(3).integers(1, 6, size=(12, 7)).astype(float)
    stars[0, 0] = 5000
    rows = [
        (0, str(u), str(b), float(value)) for (u, b), value in np.ndenumerate(stars)
    ]
    matrix = RatingMatrix.from_history(spark.createDataFrame(rows, RATINGS_DDL))
    model = FactorModel.fit(matrix, FactorSettings(iterations=1))
    _, business_biases, business_factors = map(
        np.array, zip(*sorted(model.businesses.collect()))
    )
    gram = business_factors.T @ business_factors + 0.2 * len(business_factors) * np.eye(
        4
    )
    for user, user_bias, user_factors in model.users.collect():
        expected = np.linalg.solve(
            gram, business_factors.T @ (stars[int(user)] - user_bias - business_biases)
        )
        assert user_factors == pytest.approx(expected, rel=1e-6)


def test_als_iteration_shuffles_ratings_at_most_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = spark.range(10_000).selectExpr(
        "id", "id % 100", "id div 100", "double(id % 7)"
    )
    matrix = RatingMatrix.from_history(ratings.toDF("rating_id", *PAIR, "stars"))
    one_iter_metrics = measure_shuffle(
        spark, lambda: FactorModel.fit(matrix, FactorSettings(iterations=1))
    )
    two_iter_metrics = measure_shuffle(
        spark, lambda: FactorModel.fit(matrix, FactorSettings(iterations=2))
    )
    assert two_iter_metrics.rows - one_iter_metrics.rows < 15_000


@pytest.mark.parametrize("shortlist_length", [3, 12, 500])
def test_top_k_search_matches_brute_force(spark, shortlist_length):
    rng = np.random.default_rng(4)

    def make_factors(entity: str, count: int):
        values = rng.normal(size=(count, 3)).round(1).tolist()
        rows = [
            (f"{entity}{n}", bias, factors) for n, (bias, *factors) in enumerate(values)
        ]
        schema = f"{entity}_id string, {entity}_offset double, {entity}_factors array<double>"
        return rows, spark.createDataFrame(rows, schema)

    (users, users_df), (businesses, businesses_df) = make_factors(
        "user", 30
    ), make_factors("business", 80)
    rated_pairs, expected = [], []
    for index, (user, user_bias, user_factors) in enumerate(users):
        scores = []
        for business, business_bias, business_factors in businesses:
            if rng.random() < index / 29:
                rated_pairs.append((user, business))
            else:
                scores.append(
                    (
                        -round(
                            user_bias
                            + business_bias
                            + np.dot(user_factors, business_factors),
                            9,
                        ),
                        business,
                    )
                )
        for rank, (negated_score, business) in enumerate(sorted(scores)[:5], start=1):
            expected.append((user, rank, business, -float(negated_score)))
    model = FactorModel(users_df, businesses_df)
    rated_df = spark.createDataFrame(rated_pairs, PAIR_DDL)
    assert_rows_equal(
        recommend_by_factors(model, rated_df, 5, shortlist_length).drop("prediction"),
        expected,
    )
