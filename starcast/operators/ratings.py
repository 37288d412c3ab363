"""Model inputs derived from the rating history: latest ratings, means and mean-centred ratings.

Means cover every valid row, including duplicates. Everything else is deduplicated to one rating
per user and business, the one with the greatest `rating_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from starcast.functions.numeric import is_finite
from starcast.functions.reshape import unpivot_pair_ids
from starcast.operators.skew import running_totals, splittable_join
from starcast.schema import BUSINESS, ENTITY_KEY, PAIR, USER


def has_ids() -> Column:
    """Return whether the user and business ids are both non-null. An empty string is a valid id."""
    return col(USER).isNotNull() & col(BUSINESS).isNotNull()


def filter_valid_rows(df: DataFrame, value_col: str = "stars") -> DataFrame:
    """Keep the rows with both ids and a finite `value_col`."""
    return df.filter(has_ids() & is_finite(value_col))


def lines_to_ratings(accepted_lines: DataFrame) -> DataFrame:
    """Convert the lines of a rating file to ratings, using line order as arrival order."""
    return accepted_lines.withColumnRenamed("line_id", "rating_id")


def rating_aggregates() -> list[Column]:
    """Return the `rating_count` and `star_sum` aggregates, which are additive across batches."""
    return [count("*").alias("rating_count"), F.sum("stars").alias("star_sum")]


def mean_stars() -> Column:
    """Compute the mean rating from the `rating_aggregates` columns."""
    return (col("star_sum") / col("rating_count")).alias("mean_stars")


def compute_entity_totals(ratings: DataFrame) -> DataFrame:
    """Compute `rating_aggregates` for every user and business, keyed by side and entity_id."""
    return (
        filter_valid_rows(ratings)
        .select(unpivot_pair_ids(), "stars")
        .groupBy(*ENTITY_KEY)
        .agg(*rating_aggregates())
    )


def get_latest_ratings(ratings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each pair's latest rating_id and stars, with `rating_aggregates` over its valid rows.

    `passthrough_cols` must be constant per pair and are included in the output.
    """
    latest_aggs = [
        F.max("rating_id").alias("rating_id"),
        max_by("stars", "rating_id").alias("stars"),
    ]
    return (
        filter_valid_rows(ratings)
        .groupBy(*passthrough_cols, *PAIR)
        .agg(*latest_aggs, *rating_aggregates())
    )


def user_means(latest_ratings: DataFrame) -> DataFrame:
    """Compute rating_count, business_count and mean_stars per user from `get_latest_ratings`."""
    return _compute_means(latest_ratings, USER, "business_count")


def business_means(latest_ratings: DataFrame) -> DataFrame:
    """Compute rating_count, rater_count and mean_stars per business from `get_latest_ratings`."""
    return _compute_means(latest_ratings, BUSINESS, "rater_count")


def _compute_means(
    latest_ratings: DataFrame, key: str, pair_count_col: str
) -> DataFrame:
    return latest_ratings.groupBy(key).agg(
        F.sum("rating_count").alias("rating_count"),
        count("*").alias(pair_count_col),
        (F.sum("star_sum") / F.sum("rating_count")).alias("mean_stars"),
    )


def compute_global_means(business_totals: DataFrame) -> DataFrame:
    """Return one row with the mean of business means, the overall mean rating, and both counts."""
    return business_totals.agg(
        avg(mean_stars()).alias("global_mean"),
        (F.sum("star_sum") / F.sum("rating_count")).alias("rating_mean"),
        count("*").alias("business_count"),
        coalesce(F.sum("rating_count"), lit(0)).alias("rating_count"),
    )


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Subtract each user's mean from their latest ratings to remove user bias."""
    means = (
        filter_valid_rows(ratings).groupBy(USER).agg(avg("stars").alias("user_mean"))
    )
    latest_ratings = get_latest_ratings(ratings).select(*PAIR, "stars")
    with_mean = splittable_join(latest_ratings, means, [USER], "left")
    return with_mean.withColumn("centered", col("stars") - col("user_mean"))


def collect_user_ratings(latest_ratings: DataFrame) -> DataFrame:
    """Return one row per user with their rated businesses, sorted by id, and the matching stars.

    The input is already deduplicated, so array length is bounded by the number of businesses.
    """
    sorted_ratings = sort_array(collect_list(struct(BUSINESS, "stars"))).alias("rated")
    return (
        latest_ratings.repartitionByRange(USER)
        .groupBy(USER)
        .agg(count("*").alias("business_count"), sorted_ratings)
        .select(
            USER,
            "business_count",
            col("rated.business_id").alias("business_ids"),
            "rated.stars",
        )
    )


def paginate_user_ratings(latest_ratings: DataFrame, page_size: int = 100) -> DataFrame:
    """Return each user's businesses in id order with their stars, one row per page."""
    pages = _paginate(latest_ratings, USER, [BUSINESS, "stars"], page_size)
    return pages.toDF(USER, "page", "business_count", "business_ids", "stars")


def paginate_business_ratings(
    centered_ratings: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Return each business's raters in id order with raw and centred stars, one row per page."""
    pages = _paginate(
        centered_ratings, BUSINESS, [USER, "stars", "centered"], page_size
    )
    return pages.toDF(BUSINESS, "page", "rater_count", "user_ids", "stars", "centered")


def _paginate(
    df: DataFrame, key: str, value_cols: list[str], page_size: int
) -> DataFrame:
    """Split each key's rows into pages, ordered by the first of `value_cols`.

    Returns the key, the 1-based page number, the page length and one array per value column.
    """
    indexed = running_totals(
        df.select(key, *value_cols), [key], value_cols[:1], {"place": lit(1)}
    )
    page = (floor(col("place") / page_size) + 1).cast("int").alias("page")
    return (
        indexed.groupBy(key, page)
        .agg(sort_array(collect_list(struct(*value_cols))).alias("entries"))
        .select(
            key, "page", size("entries"), *(col("entries")[name] for name in value_cols)
        )
    )
