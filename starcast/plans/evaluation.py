"""Queries for evaluating external scorers on the holdout set and blending their predictions."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import blending, estimates, evaluation
from starcast.operators.hybrid import HYBRID_SCORES
from starcast.plans.inputs import Inputs, published


def scorer_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, mean absolute error and bias for each scorer."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_error_metrics(inputs.holdout(), inputs.predictions())


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's missing, unmatched, duplicate, invalid and out-of-range predictions."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_coverage(inputs.holdout(), inputs.predictions())


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each scorer's errors into one-star bands, with each band's share of squared error."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_error_bands(inputs.holdout(), inputs.predictions())


def rmse_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each scorer's RMSE by user and business rating count."""
    inputs = Inputs(spark, data_dir)
    return evaluation.rmse_by_activity(
        inputs.holdout(), inputs.predictions(), inputs.ratings()
    )


@published
def rmse_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's RMSE per city with its overall RMSE to show where it underperforms."""
    inputs = Inputs(spark, data_dir)
    return evaluation.rmse_by_city(
        inputs.holdout(), inputs.predictions(), inputs.businesses()
    )


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every two scorers on the pairs both predicted, so coverage cannot bias the result."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_scorers(inputs.holdout(), inputs.predictions())


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual ratings in each prediction bucket."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_calibration(inputs.holdout(), inputs.predictions())


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scorer's per-user business rankings with NDCG@10."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_ndcg(inputs.holdout(), inputs.predictions())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each scorer's absolute error."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_error_quantiles(inputs.holdout(), inputs.predictions())


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each scorer's RMSE by resampling users."""
    inputs = Inputs(spark, data_dir)
    return estimates.bootstrap_rmse_intervals(inputs.holdout(), inputs.predictions())


@published
def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend collaborative filtering (10%) with each scorer's existing predictions (90%)."""
    inputs = Inputs(spark, data_dir)
    blended = blending.blend_with_scorers(inputs.cf_scores(), inputs.predictions())
    return blended.select("pair_id", "scorer", *HYBRID_SCORES)


@published
def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the collaborative filtering blend weight for each scorer."""
    inputs = Inputs(spark, data_dir)
    return blending.search_weights(inputs.cf_scores(), inputs.predictions())


@published
def learned_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish a blend weight per scorer and prediction route, tested on held-out pairs."""
    inputs = Inputs(spark, data_dir)
    return blending.learn_weights(inputs.cf_scores(), inputs.predictions())
