"""Queries for business similarity, neighbourhood predictions and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import baseline, recommendations, similarity, validation
from starcast.operators.graph import find_similarity_clusters
from starcast.operators.neighborhood import BLEND_RULES, NeighborhoodModel
from starcast.operators.ratings import business_means
from starcast.plans.inputs import Inputs, published
from starcast.schema import PAIR


@published
def co_rater_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business pairs by number of co-raters, to size the similarity table."""
    return similarity.compute_support_histogram(Inputs(spark, data_dir).matrix().cells)


@published
def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store Pearson similarities for business pairs with at least six co-raters."""
    matrix = Inputs(spark, data_dir).matrix()
    return matrix.with_ids(
        similarity.compute_item_similarity(matrix.cells, BLEND_RULES.min_support)
    )


@published
def requested_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarities only for businesses in the holdout pairs, as a one-off job does."""
    inputs = Inputs(spark, data_dir)
    model = NeighborhoodModel.fit(inputs.matrix(), only_for=inputs.holdout())
    return model.matrix.with_ids(model.similarity)


@published
def top_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar businesses for each business, excluding itself."""
    model = Inputs(spark, data_dir).neighborhood_model()
    return model.matrix.with_ids(
        similarity.rank_most_similar(model.similarity, BLEND_RULES.threshold)
    )


@published
def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into connected components, using similarities above 0.8 as edges."""
    return find_similarity_clusters(Inputs(spark, data_dir).neighborhood_model())


@published
def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs with at least six co-raters and a Jaccard similarity of at least 0.2."""
    matrix = Inputs(spark, data_dir).matrix()
    pairs = similarity.find_overlapping_audiences(
        matrix, BLEND_RULES.min_support, min_jaccard=0.2
    )
    return matrix.with_ids(pairs)


@published
def item_cf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout pairs at the hybrid model's threshold and store each prediction and route."""
    scores = Inputs(spark, data_dir).cf_scores()
    return scores.select("pair_id", *PAIR, "route", "neighbor_count", "prediction")


@published
def approx_item_cf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout pairs using similarities from at most 100 ratings per user, to reduce cost."""
    inputs = Inputs(spark, data_dir)
    model = NeighborhoodModel.fit_sampled(inputs.matrix(), per_user=100)
    return model.score(inputs.holdout()).select("pair_id", *PAIR, "prediction")


@published
def pair_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user's rated businesses that support each prediction, with their weights."""
    inputs = Inputs(spark, data_dir)
    return inputs.neighborhood_model().explain(inputs.holdout())


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pair from mean ratings alone, as a cheap fallback and evaluation baseline."""
    inputs = Inputs(spark, data_dir)
    scores = baseline.predict_baseline(inputs.ratings(), inputs.holdout())
    return scores.select("pair_id", *PAIR, "route", "prediction")


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose user or business has no ratings, and flag whether profiles exist."""
    inputs = Inputs(spark, data_dir)
    profiles = inputs.table("user_profiles"), inputs.table("business_profiles")
    pairs = inputs.holdout().select("pair_id", *PAIR)
    return baseline.find_cold_start_pairs(inputs.ratings(), pairs, *profiles)


@published
def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's top ten unrated businesses, ranked by weighted prediction."""
    return recommendations.recommend(Inputs(spark, data_dir).neighborhood_model())


@published
def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations per business, to find those that dominate or are never recommended."""
    return recommendations.exposure(Inputs(spark, data_dir).neighborhood_model())


def cold_start_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses per city and category, for cold-start users."""
    inputs = Inputs(spark, data_dir)
    means = business_means(inputs.current())
    return recommendations.best_by_city_and_category(means, inputs.businesses())


@published
def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation hit rates against the businesses users liked in the holdout set."""
    inputs = Inputs(spark, data_dir)
    return recommendations.hit_rates(inputs.neighborhood_model(), inputs.holdout())


@published
def rmse_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of the neighbourhood model and the baseline by prediction route."""
    return validation.errors_by_route(Inputs(spark, data_dir).cf_scores())


@published
def cf_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE for 36 combinations of threshold, min_support and min_neighbors."""
    inputs = Inputs(spark, data_dir)
    return validation.sweep_rules(inputs.ratings(), inputs.holdout())


@published
def cf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the neighbourhood model and baseline on the ratings."""
    return validation.cross_validate(Inputs(spark, data_dir).ratings())


@published
def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly cold-start rates and baseline RMSE, recomputing the means each month."""
    return validation.backtest_baseline(Inputs(spark, data_dir).ratings())
