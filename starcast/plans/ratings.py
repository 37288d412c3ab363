"""Rating history queries: data quality checks, means, exports and graph structure."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import quality, ratings
from starcast.operators.biases import build_bias_table, fit_biases
from starcast.operators.estimates import estimate_distinct_raters
from starcast.operators.graph import find_bipartite_core
from starcast.operators.neighborhood import BLEND_RULES
from starcast.plans.inputs import Inputs, published
from starcast.schema import BUSINESS, USER


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings that are invalid, anomalous, duplicated or missing a profile before a run."""
    inputs = Inputs(spark, data_dir)
    profiles = inputs.table("user_profiles"), inputs.table("business_profiles")
    return quality.check_rating_quality(inputs.ratings(), *profiles)


def profile_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or stale profiles by reconciling their statistics with the stored ratings."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_profiles(
        inputs.ratings(), inputs.users(), inputs.businesses()
    )


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much users revise their ratings; this noise limits any model's accuracy."""
    return quality.summarize_rating_revisions(Inputs(spark, data_dir).ratings())


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-business pair, by arrival order."""
    return Inputs(spark, data_dir).current().drop("star_sum")


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating, used to centre ratings and score cold-start businesses."""
    return ratings.user_means(Inputs(spark, data_dir).current())


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's mean rating, used as the prediction for cold-start users."""
    return ratings.business_means(Inputs(spark, data_dir).current())


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of business means (the final fallback prediction) and the overall mean."""
    valid_ratings = ratings.filter_valid_rows(Inputs(spark, data_dir).ratings())
    return ratings.compute_global_means(
        valid_ratings.groupBy(BUSINESS).agg(*ratings.rating_aggregates())
    )


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ratings centred on each user's mean, as used to compute similarity."""
    return Inputs(spark, data_dir).centered()


@published
def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's businesses and ratings as one record, sorted by user for lookup."""
    rating_lists = ratings.collect_user_ratings(Inputs(spark, data_dir).current())
    return rating_lists.sortWithinPartitions(USER)


@published
def user_rating_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's businesses and ratings in pages of 100 to limit record size."""
    pages = ratings.paginate_user_ratings(Inputs(spark, data_dir).current())
    return pages.sortWithinPartitions(USER, "page")


@published
def business_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each business's raters with raw and centred ratings, in pages of 1,000, for lookup."""
    pages = ratings.paginate_business_ratings(Inputs(spark, data_dir).centered())
    return pages.sortWithinPartitions(BUSINESS, "page")


@published
def fitted_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit user and business biases relative to the global mean over ten iterations."""
    matrix = Inputs(spark, data_dir).matrix()
    return build_bias_table(matrix, fit_biases(matrix))


@published
def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bipartite core of users and businesses meeting the neighbourhood model's minimums."""
    rating_history = Inputs(spark, data_dir).ratings()
    return find_bipartite_core(
        rating_history, BLEND_RULES.min_neighbors, BLEND_RULES.min_support
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per business, per city and overall."""
    inputs = Inputs(spark, data_dir)
    return estimate_distinct_raters(inputs.ratings(), inputs.businesses())
