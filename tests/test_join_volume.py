"""Tests that joins keep shuffle volume low."""

import pytest

from starcast.operators.matrix import with_numeric_ids
from starcast.operators.skew import splittable_join
from starcast.schema import PAIR_DDL
from tests.shuffles import measure_shuffle


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_splittable_join_has_bounded_shuffle_overhead(spark):
    left = spark.range(50_000)
    right = spark.range(1, 50_001)
    baseline = measure_shuffle(spark, left.join(right, "id").count)
    assert (
        measure_shuffle(spark, splittable_join(left, right, ["id"]).count).size
        < 1.6 * baseline.size
    )


def test_numeric_ids_preserve_equality_and_distinctness(spark):
    rows = [("a", "y", 0), ("a", "x", 1), ("A", "y", 2)]
    encoded_df = with_numeric_ids(spark.createDataFrame(rows, f"{PAIR_DDL}, place int"))
    user_ids, business_ids, _ = zip(*encoded_df.orderBy("place").collect())
    assert user_ids[0] == user_ids[1] != user_ids[2]
    assert business_ids[1] < business_ids[0] == business_ids[2]
