"""Predictions based only on mean ratings: cold-start fallbacks and the additive baseline."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, when

from starcast.functions.numeric import clamp
from starcast.operators.ratings import filter_valid_rows
from starcast.operators.skew import splittable_join, with_exists_flag
from starcast.schema import BUSINESS, USER

COLD_USER = "cold_user"
COLD_ITEM = "cold_item"
BASELINE = "baseline"


def with_means(
    pairs: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    join_users: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add user_mean, business_mean and global_mean; the first two are null for unknown ids.

    The global mean weights all businesses equally, regardless of rating count. Extra columns in
    `users` and `businesses` are passed through. `join_users` overrides the left join to `users`;
    it runs last so that the result preserves its partitioning.
    """
    users = users.withColumnRenamed("mean_stars", "user_mean")
    businesses = businesses.withColumnRenamed("mean_stars", "business_mean")
    if join_users is None:
        pairs = splittable_join(pairs, users, [USER], "left")
    pairs = splittable_join(pairs, businesses, [BUSINESS], "left")
    if join_users is not None:
        pairs = join_users(pairs, users)
    return pairs.withColumn(
        "global_mean", businesses.agg(avg("business_mean")).scalar()
    )


def baseline_route() -> Column:
    """Return the name of the rule that `baseline_prediction` applies to a `with_means` row."""
    return (
        when(col("user_mean").isNull(), COLD_USER)
        .when(col("business_mean").isNull(), COLD_ITEM)
        .otherwise(BASELINE)
    )


def baseline_prediction() -> Column:
    """Return user_mean + business_mean - global_mean, clamped to the rating scale.

    Falls back, without clamping, to whichever mean is known, or to the global mean if neither is.
    """
    additive = col("user_mean") + col("business_mean") - col("global_mean")
    return coalesce(clamp(additive), "user_mean", "business_mean", "global_mean")


def predict_baseline(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the means, `route` and `prediction` to `pairs`, computed directly from `ratings`."""
    users, businesses = (
        filter_valid_rows(ratings).groupBy(key).agg(avg("stars").alias("mean_stars"))
        for key in (USER, BUSINESS)
    )
    return with_means(pairs, users, businesses).withColumns(
        {"route": baseline_route(), "prediction": baseline_prediction()}
    )


def find_cold_start_pairs(
    ratings: DataFrame,
    pairs: DataFrame,
    user_profiles: DataFrame,
    business_profiles: DataFrame,
) -> DataFrame:
    """Return cold-start pairs with `unknown_side`, a fallback prediction and has-profile flags."""
    unknown_side = (
        when(col("business_mean").isNotNull(), "user")
        .when(col("user_mean").isNotNull(), "business")
        .otherwise("both")
    )
    cold_pairs = predict_baseline(ratings, pairs).filter(col("route") != BASELINE)
    cold_pairs = cold_pairs.select(
        *pairs.columns, unknown_side.alias("unknown_side"), "prediction"
    )
    flagged = with_exists_flag(cold_pairs, user_profiles, [USER], "has_user_profile")
    flagged = with_exists_flag(
        flagged, business_profiles, [BUSINESS], "has_business_profile"
    )
    return flagged.select(
        *cold_pairs.columns, "has_user_profile", "has_business_profile"
    )
