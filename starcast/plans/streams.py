"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.operators.boosting import DEFAULT_TREES, BoostingSettings
from starcast.operators.hybrid import HybridModel
from starcast.plans.inputs import Inputs, published
from starcast.schema import PAIR
from starcast.sources.scratch import new_output_path, new_scratch_path
from starcast.sources.tables import stream_table
from starcast.streaming import ratings
from starcast.streaming.ingest import RatingFileLoader, build_ingest_report
from starcast.streaming.monitoring import DailyErrorMonitor
from starcast.streaming.scoring import HybridScorer, NeighborhoodScorer


@published
def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files as they arrive and report each file's line counts by status."""
    delivery = Inputs(spark, data_dir).delivery("train_lines")
    loader = RatingFileLoader(spark, new_output_path(spark, "loaded-ratings"))
    loader.start(
        delivery.path("train_lines"), line_end=delivery.files.line_end
    ).awaitTermination()
    part_stats = delivery.replays["train_lines"].with_archived_names(
        loader.files.read()
    )
    repeated_headers = col("repeats").cast("int")
    adjusted_counts = {
        name: col(name) - repeated_headers for name in ("line_count", "skipped_count")
    }
    return build_ingest_report(
        loader.files.merge(part_stats.withColumns(adjusted_counts))
    )


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating for each user-business pair from the rating stream."""
    path = new_scratch_path(spark, "store")
    ratings.maintain_ratings(
        stream_table(spark, data_dir, "ratings"), path
    ).awaitTermination()
    return (
        ratings.open_streaming_store(spark, path)
        .ratings.read()
        .select(*PAIR, "rating_id", "stars")
    )


def stream_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the user, business and global means as ratings arrive."""
    path = new_scratch_path(spark, "store")
    ratings.maintain_means(
        stream_table(spark, data_dir, "ratings"), path
    ).awaitTermination()
    return ratings.open_streaming_store(spark, path).mean_ratings()


def stream_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the similarity table for new and revised ratings and their effect on user means."""
    path = new_scratch_path(spark, "store")
    ratings.maintain_similarity(
        stream_table(spark, data_dir, "ratings"), path
    ).awaitTermination()
    return ratings.open_streaming_store(spark, path).similarity.read()


def stream_weekly_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by business and week from a stream with late and duplicate rows."""
    path = new_scratch_path(spark, "weekly-ratings")
    ratings.maintain_weeks(
        stream_table(spark, data_dir, "ratings"), path
    ).awaitTermination()
    return ratings.WeeklyRatings(spark, path).read()


@published
def stream_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming pairs with a saved neighbourhood model."""
    model_path = new_output_path(spark, "neighborhood-model")
    Inputs(spark, data_dir).neighborhood_model().save(model_path)
    scorer = NeighborhoodScorer(spark, new_output_path(spark, "served"))
    scorer.start(
        stream_table(spark, data_dir, "holdout_pairs"), model_path
    ).awaitTermination()
    return scorer.predictions.read()


@published
def stream_hybrid_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_TREES
) -> DataFrame:
    """Score incoming pairs by blending the saved neighbourhood and boosted tree models."""
    inputs = Inputs(spark, data_dir)
    model_path = new_output_path(spark, "hybrid-model")
    tables = inputs.ratings(), inputs.users(), inputs.businesses()
    HybridModel.fit(*tables, settings=settings).save(model_path)
    scorer = HybridScorer(spark, new_output_path(spark, "served"))
    scorer.start(
        stream_table(spark, data_dir, "holdout_pairs"), model_path
    ).awaitTermination()
    return scorer.predictions.read()


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's daily RMSE from separate streams of predictions and labels."""
    monitor = DailyErrorMonitor(spark, new_scratch_path(spark, "daily-errors"))
    labels = stream_table(spark, data_dir, "holdout_pairs")
    monitor.start(
        labels, stream_table(spark, data_dir, "outside_predictions")
    ).awaitTermination()
    return monitor.read()
