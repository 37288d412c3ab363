"""Tests that mapping surrogate keys back to IDs does not shuffle large tables."""

from starcast.plans.inputs import Inputs
from tests.shuffles import measure_shuffle


def test_business_ids_are_restored_without_shuffle(spark, settings, odd_dir):
    matrix = Inputs(spark, odd_dir).matrix()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cells_with_ids = matrix.with_ids(matrix.cells.select("business_key", "stars"))
    assert measure_shuffle(spark, cells_with_ids.collect).rows == 0
