"""Queries that build and profile the feature tables for the boosted tree model."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import features
from starcast.plans.inputs import Inputs, published


@published
def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid rating with its six user features and two business features."""
    return Inputs(spark, data_dir).training()


@published
def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each scoring pair with the same eight features used in training."""
    return Inputs(spark, data_dir).featured_holdout().drop("stars")


@published
def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time counts and means before each rating, to avoid backtest label leakage."""
    return features.build_history_features(Inputs(spark, data_dir).ratings())


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training feature's null count, range, standard deviation and label correlation."""
    return features.compute_feature_statistics(Inputs(spark, data_dir).training())


@published
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between training and scoring data."""
    inputs = Inputs(spark, data_dir)
    return features.compute_feature_drift(inputs.training(), inputs.featured_holdout())


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of the long-tailed features, for binning and outlier thresholds."""
    return features.estimate_feature_percentiles(Inputs(spark, data_dir).training())
