"""Tests that user factors are solved within the partitions that store each user's ratings."""

import numpy as np
import pytest

from starcast.operators import factors
from starcast.operators.factors import FactorModel, FactorSettings
from starcast.operators.matrix import RatingMatrix
from tests.shuffles import measure_shuffle
from tests.towns import RATING_COUNT, make_clustered_ratings


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.from_history(
        make_clustered_ratings(spark).filter("rating_id % 7 > 0")
    )


def fit(matrix: RatingMatrix, iterations: int) -> FactorModel:
    return FactorModel.fit(matrix, FactorSettings(iterations=iterations, bias_sweeps=1))


def test_als_iteration_does_not_shuffle_ratings(spark, settings, matrix):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    one_iter_metrics = measure_shuffle(spark, lambda: fit(matrix, 1))
    assert (
        measure_shuffle(spark, lambda: fit(matrix, 2)).rows - one_iter_metrics.rows
        < RATING_COUNT / 10
    )


def test_factors_are_unchanged_with_chunked_lists_and_no_broadcast(
    settings, monkeypatch, matrix
):
    def fit_business_factors() -> list:
        return [
            row.business_factors for row in sorted(fit(matrix, 1).businesses.collect())
        ]

    expected = fit_business_factors()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    monkeypatch.setattr(factors, "_LIST_LENGTH", 17)
    monkeypatch.setattr(factors, "BROADCAST_BYTES", 0)
    assert np.allclose(fit_business_factors(), expected, rtol=0, atol=1e-9)
