"""Queries that replay archived lines as source files and run the file-based jobs on them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.ingest import ingest
from starcast.jobs.predict import (
    run_boosted_trees,
    run_evaluation,
    run_hybrid,
    run_item_cf,
)
from starcast.operators.boosting import DEFAULT_TREES, BoostingSettings
from starcast.plans.inputs import SOURCE_FILE_SPECS, Delivery, Inputs, published
from starcast.sources.scratch import new_output_path

_MODEL_INPUTS = ["train_lines", "pair_lines", "user_lines", "business_lines"]


@published
def item_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collaborative filtering on rating and pair files, writing predictions to CSV."""
    delivery = Inputs(spark, data_dir).delivery("train_lines", "pair_lines")
    return _predict(spark, run_item_cf, delivery.path("train_lines"), delivery)


@published
def model_based_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_TREES
) -> DataFrame:
    """Run the boosted tree model on rating, pair and profile files, writing predictions to CSV."""
    delivery = Inputs(spark, data_dir).delivery(*_MODEL_INPUTS)
    return _predict(
        spark, partial(run_boosted_trees, settings=settings), delivery.folder, delivery
    )


@published
def hybrid_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_TREES
) -> DataFrame:
    """Run both models on rating, pair and profile files, writing blended predictions to CSV."""
    delivery = Inputs(spark, data_dir).delivery(*_MODEL_INPUTS)
    return _predict(
        spark, partial(run_hybrid, settings=settings), delivery.folder, delivery
    )


@published
def rmse_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of prediction files against the actual ratings in the pair files."""
    tables = "pair_lines", "prediction_lines"
    delivery = Inputs(spark, data_dir).delivery(*tables)
    return run_evaluation(spark, *map(delivery.path, tables), delivery.files)


@published
def ingest_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files by column position and return each line's status and parsed values."""
    return _ingest(spark, data_dir, "train_lines")


@published
def ingest_pairs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scoring pair files, including actual ratings when present."""
    return _ingest(spark, data_dir, "pair_lines")


@published
def ingest_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest prediction files, whose column order may vary."""
    return _ingest(spark, data_dir, "prediction_lines")


@published
def ingest_user_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest user JSON files, deduplicate by user and return each line's status."""
    return _ingest(spark, data_dir, "user_lines")


@published
def ingest_business_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest business JSON files, deduplicate by business and return each line's status."""
    return _ingest(spark, data_dir, "business_lines")


def _predict(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    training: str,
    delivery: Delivery,
) -> DataFrame:
    output_path = new_output_path(spark, "predictions")
    scores = job(
        spark, training, delivery.path("pair_lines"), output_path, files=delivery.files
    )
    return delivery.replays["pair_lines"].with_archived_ids(scores)


def _ingest(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    delivery = Inputs(spark, data_dir).delivery(table)
    line_format = SOURCE_FILE_SPECS[table].line_format
    output_path = new_output_path(spark, "ingested")
    parsed_lines = ingest(
        spark, line_format, delivery.path(table), output_path, delivery.files
    )
    statuses = parsed_lines.select("line_id", "status", *line_format.columns)
    return delivery.replays[table].with_archived_ids(statuses)
