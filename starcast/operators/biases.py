"""User and business biases, fitted jointly so that rater bias does not distort business bias."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from starcast.operators.matrix import BUSINESS_KEY, KEYS, USER_KEY, RatingMatrix
from starcast.operators.skew import splittable_join
from starcast.schema import ENTITY_KEY
from starcast.sources.scratch import materialize

# Lineage truncation interval. Iterations within one plan reuse the same two rating shuffles.
_ITERATIONS_PER_PLAN = 3


class Biases(NamedTuple):
    """The global mean, and the key, rating_count and bias of each user and each business."""

    global_mean: float | None
    users: DataFrame
    businesses: DataFrame


def fit_biases(
    matrix: RatingMatrix, iterations: int = 10, damping: float = 5.0
) -> Biases:
    """Fit business and user biases alternately, each as the mean residual given the other.

    Duplicate ratings all count. Each mean is shrunk towards zero as if the id had `damping`
    additional ratings with zero residual.
    """
    if iterations < 1:
        raise ValueError("at least one sweep is needed")
    global_mean = matrix.businesses.agg(avg("mean_stars")).first()[0]
    deviation_sum = col("star_sum") - col("rating_count") * lit(global_mean)
    cells = matrix.cells.select(*KEYS, "rating_count", deviation_sum.alias("surplus"))
    with_user_bias = cells.withColumn("bias", lit(0.0))
    for remaining_iterations in reversed(range(iterations)):
        businesses = _compute_damped_biases(with_user_bias, BUSINESS_KEY, damping)
        if remaining_iterations % _ITERATIONS_PER_PLAN == 0:
            businesses = materialize(businesses, "biases")
        users = _compute_damped_biases(
            _with_bias(cells, businesses, BUSINESS_KEY), USER_KEY, damping
        )
        with_user_bias = _with_bias(cells, users, USER_KEY)
    return Biases(global_mean, users, businesses)


def build_bias_table(matrix: RatingMatrix, biases: Biases) -> DataFrame:
    """Union the user and business biases into one table keyed by side and entity_id."""
    users = matrix.with_ids(biases.users).select(lit("user"), "*")
    businesses = matrix.with_ids(biases.businesses).select(lit("business"), "*")
    return users.union(businesses).toDF(*ENTITY_KEY, "rating_count", "bias")


def _with_bias(cells: DataFrame, biases: DataFrame, key: str) -> DataFrame:
    return splittable_join(cells, biases.select(key, "bias"), [key], "left")


def _compute_damped_biases(cells: DataFrame, key: str, damping: float) -> DataFrame:
    residual_sum = F.sum(col("surplus") - col("rating_count") * col("bias"))
    count = F.sum("rating_count")
    bias = residual_sum / (count + damping)
    return cells.groupBy(key).agg(count.alias("rating_count"), bias.alias("bias"))
