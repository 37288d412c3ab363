"""Tests that ratings are shuffled without their original business IDs."""

from pyspark.sql.functions import concat, input_file_name, lit, sha2, xxhash64

from starcast.operators import matrix as matrix_module
from starcast.operators.matrix import RatingMatrix
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle
from tests.towns import RATING_COUNT, make_clustered_ratings


def test_long_business_ids_are_not_shuffled_with_every_rating(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_id = concat(*(sha2(concat("business_id", lit(str(n))), 512) for n in range(8)))
    ratings = make_clustered_ratings(spark).withColumn("business_id", long_id)
    ratings = ratings.orderBy(xxhash64("rating_id")).checkpoint()
    assert (
        measure_shuffle(spark, lambda: RatingMatrix.from_history(ratings)).size
        < 250 * RATING_COUNT
    )


def test_cells_are_colocated_by_user_when_ids_cannot_be_broadcast(
    spark, settings, monkeypatch
):
    expected = RatingMatrix.from_history(make_clustered_ratings(spark))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(matrix_module, "_DICTIONARY_BYTES", 0)
    matrix = RatingMatrix.from_history(make_clustered_ratings(spark))
    assert matrix.cells.select("user_key", input_file_name()).distinct().count() == 600
    assert_rows_equal(matrix.with_ids(matrix.cells), expected.with_ids(expected.cells))
