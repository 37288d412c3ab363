"""Tests that a user's ratings are shuffled once when joined to the pairs being scored."""

from starcast.operators import neighborhood
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import NeighborhoodModel
from starcast.schema import PAIR
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle
from tests.towns import make_clustered_ratings


def test_rated_lists_are_reshuffled_only_for_users_with_many_pairs(
    spark, settings, monkeypatch
):
    ratings = make_clustered_ratings(spark)
    default_scores = []
    skew_scores = []
    model = NeighborhoodModel.fit(RatingMatrix.from_history(ratings))
    pairs = ratings.filter("user_id = 'u1'").select(*PAIR)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    default_shuffle = measure_shuffle(
        spark, lambda: default_scores.extend(model.score(pairs).collect())
    )
    monkeypatch.setattr(neighborhood, "_PAIRS_PER_USER", 10)
    skew_shuffle = measure_shuffle(
        spark, lambda: skew_scores.extend(model.score(pairs).collect())
    )
    assert default_shuffle.rows <= skew_shuffle.rows - 600
    assert_rows_equal(default_scores, skew_scores)
