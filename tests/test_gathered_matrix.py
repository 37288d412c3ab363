"""Tests for building the rating matrix with a single shuffle by user."""

from starcast.operators import matrix as matrix_module
from starcast.operators import skew
from starcast.operators.matrix import RatingMatrix
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle
from tests.towns import RATING_COUNT, make_clustered_ratings


def test_ratings_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    metrics = measure_shuffle(
        spark, lambda: RatingMatrix.from_history(make_clustered_ratings(spark))
    )
    assert metrics.rows < 1.5 * RATING_COUNT


def test_does_not_partition_by_key_that_exceeds_task_row_limit(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    assert skew.gathered_by(skewed_df, ["key"], task_rows=1000) is None
    assert skew.gathered_by(skewed_df, ["id"], task_rows=1000).count() == 9000


def test_fallback_matrix_matches_user_partitioned_matrix(spark, monkeypatch):
    ratings = make_clustered_ratings(spark).filter("rating_id < 2000")
    partitioned = RatingMatrix.from_history(ratings.union(ratings))
    monkeypatch.setattr(matrix_module, "gathered_by", lambda *_: None)
    fallback = RatingMatrix.from_history(ratings.union(ratings))
    assert_rows_equal(
        partitioned.with_ids(partitioned.cells), fallback.with_ids(fallback.cells)
    )
    assert_rows_equal(
        partitioned.users.drop("user_key"), fallback.users.drop("user_key")
    )
