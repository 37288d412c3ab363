"""Data quality checks on ratings and profiles, run before training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    sqrt,
    when,
)

from starcast.functions.numeric import MAX_STARS, MIN_STARS, finite_or_null
from starcast.functions.reshape import unpivot_rows
from starcast.operators.ratings import (
    compute_entity_totals,
    has_ids,
    mean_stars,
    filter_valid_rows,
)
from starcast.operators.skew import with_exists_flag
from starcast.schema import BUSINESS, ENTITY_KEY, PAIR, USER


def check_rating_quality(
    ratings: DataFrame, user_profiles: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    """Count ratings that are invalid, suspicious, duplicated or missing a profile, in one scan."""
    stars = col("stars")
    is_valid = has_ids() & stars.isNotNull()
    pairs = (
        ratings.groupBy("rating_id", *PAIR, finite_or_null("stars").alias("stars"))
        .agg(F.count("*").alias("rows"))
        .groupBy(*PAIR)
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("ids"),
            count_if(is_valid).alias("usable_ids"),
            _sum_if(is_valid, "rows").alias("usable_rows"),
            _sum_if(stars.isNull(), "rows").alias("bad_stars"),
            _sum_if(~stars.between(MIN_STARS, MAX_STARS), "rows").alias("out_of_range"),
        )
    )
    pairs = with_exists_flag(pairs, user_profiles, [USER], "has_user")
    pairs = with_exists_flag(pairs, business_profiles, [BUSINESS], "has_business")
    checks = {
        "total": F.sum("rows"),
        "null_id": _sum_if(~has_ids(), "rows"),
        "odd_id": _sum_if(
            _is_empty_or_padded(USER) | _is_empty_or_padded(BUSINESS), "rows"
        ),
        "bad_stars": F.sum("bad_stars"),
        "out_of_range": F.sum("out_of_range"),
        "resent": F.sum("rows") - F.sum("ids"),
        "rated_again": F.sum("usable_ids") - count_if(col("usable_ids") > 0),
        "no_user_profile": _sum_if(~col("has_user"), "usable_rows"),
        "no_business_profile": _sum_if(~col("has_business"), "usable_rows"),
    }
    counts = pairs.agg(*(count.alias(name) for name, count in checks.items())).fillna(0)
    return counts.select(
        unpivot_rows({"check_name": name, "row_count": col(name)} for name in checks)
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)))


def _is_empty_or_padded(key: str) -> Column:
    return (col(key) == "") | col(key).startswith(" ") | col(key).endswith(" ")


def summarize_rating_revisions(ratings: DataFrame) -> DataFrame:
    """Summarize how ratings changed when users re-rated a business, grouped by the first rating.

    Rating noise sets a lower bound on the error of any model. `noise_rmse` estimates it as the
    standard deviation of one rating, assuming the first and last are independent samples.
    """
    stars_delta = col("last_stars") - col("first_stars")
    return (
        filter_valid_rows(ratings)
        .groupBy(*PAIR)
        .agg(
            min_by("stars", "rating_id").alias("first_stars"),
            max_by("stars", "rating_id").alias("last_stars"),
            (F.min("rating_id") < F.max("rating_id")).alias("rated_again"),
        )
        .filter("rated_again")
        .groupBy("first_stars")
        .agg(
            F.count("*").alias("pair_count"),
            count_if(stars_delta > 0).alias("raised_count"),
            count_if(stars_delta < 0).alias("lowered_count"),
            avg("last_stars").alias("mean_last_stars"),
            sqrt(avg(stars_delta * stars_delta) / 2).alias("noise_rmse"),
        )
    )


def reconcile_profiles(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Join profile counts and means to those of the ratings, and report each id's first issue."""
    columns = [*ENTITY_KEY, "profile_count", "profile_mean"]
    profiles = (
        users.select(lit("user"), USER, "review_count", "average_stars")
        .union(businesses.select(lit("business"), BUSINESS, "review_count", "stars"))
        .toDF(*columns)
        .withColumn("published", lit(True))
    )
    status = (
        when(col("published").isNull(), "no_profile")
        .when(col("rating_count").isNull(), "no_ratings")
        .when(
            col("profile_count").isNull() | col("profile_mean").isNull(), "incomplete"
        )
        .when(col("profile_count") < col("rating_count"), "stale")
        .otherwise("ok")
    )
    return profiles.join(compute_entity_totals(ratings), ENTITY_KEY, "full").select(
        *columns,
        coalesce("rating_count", lit(0)).alias("rating_count"),
        mean_stars().alias("rating_mean"),
        status.alias("status"),
    )
