"""Synthetic ratings with disjoint clusters of users and businesses."""

from pyspark.sql import DataFrame, SparkSession

RATING_COUNT = 12_000


def make_clustered_ratings(spark: SparkSession) -> DataFrame:
    """Generate 20 clusters, each with 30 users who rate all 20 of its businesses.

    Rows are interleaved, so a user's ratings are spread across the dataset.
    """
    return spark.range(RATING_COUNT).selectExpr(
        "id AS rating_id",
        "concat('u', id % 600) AS user_id",
        "concat('b', id % 20, '-', id div 600) AS business_id",
        "double(1 + pmod(hash(id), 5)) AS stars",
    )
