"""Tests that the sparse product fully aggregates its terms in the task that generates them."""

from pyspark.sql.functions import col

from starcast.operators.overlap import Measure, WorkLimits, compute_product_sums
from tests.shuffles import measure_shuffle


def test_hub_terms_are_added_without_shuffling_candidate_pairs(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    width_expr = "if(via = 0, 400, 200) AS width"
    sources = spark.range(200).selectExpr(
        "id div 2 AS source", "id % 2 AS via", "2D AS x"
    )
    sources = sources.selectExpr("*", width_expr, "2 AS degree")
    targets = spark.range(600).selectExpr(
        "id div 400 AS via", "id % 400 AS target", "3D AS y"
    )
    measures = {"xy": Measure.sum(col("x") * col("y"))}
    sums = compute_product_sums(
        sources, targets.selectExpr("*", width_expr), measures, 2, WorkLimits(256, 300)
    )
    actual = []
    assert measure_shuffle(spark, lambda: actual.extend(sums.collect())).rows < 2_000
    assert [row.xy for row in actual] == [12] * 20_000
