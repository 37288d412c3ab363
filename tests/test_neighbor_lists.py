"""Tests for neighbor lookup with short and long rated-item and similar-item lists."""

import pytest

from starcast.operators import neighborhood
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import NeighborhoodModel
from starcast.plans.inputs import Inputs
from starcast.schema import PAIR
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle
from tests.towns import RATING_COUNT, make_clustered_ratings


def test_scoring_does_not_shuffle_a_row_per_candidate_neighbor(spark, settings):
    ratings = make_clustered_ratings(spark)
    model = NeighborhoodModel.fit(RatingMatrix.from_history(ratings))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_metrics = measure_shuffle(
        spark, lambda: model.score(ratings.select(*PAIR)).collect()
    )
    assert shuffle_metrics.rows < 10 * RATING_COUNT


def test_neighbors_are_independent_of_list_length_limits(spark, odd_dir, monkeypatch):
    inputs = Inputs(spark, odd_dir)
    model = inputs.neighborhood_model()
    expected = model.explain(inputs.holdout()).collect()
    for rated_length, similar_length in [(3, 2), (10, 8)]:
        monkeypatch.setattr(neighborhood, "_RATED_LENGTH", rated_length)
        monkeypatch.setattr(neighborhood, "_SIMILAR_LENGTH", similar_length)
        assert_rows_equal(model.explain(inputs.holdout()), expected)
