"""What several named queries do in the same way: prepare their inputs and publish their result."""

import uuid
from collections.abc import Callable
from functools import partial, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.ingest import FileOptions
from starcast.operators.features import (
    get_latest_profiles,
    build_training_features,
    with_features,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import NeighborhoodModel
from starcast.operators.ratings import center_ratings, get_latest_ratings
from starcast.plans.replay import Replay
from starcast.schema import BUSINESS, USER
from starcast.session import run_in_parallel
from starcast.sources import formats
from starcast.sources.outputs import publish_table
from starcast.sources.scratch import new_scratch_path, scratch_scope
from starcast.sources.tables import read_table


class SourceFileSpec(NamedTuple):
    """The name and the format of the files whose lines a table archives."""

    file_name: str
    line_format: formats.LineFormat


SOURCE_FILE_SPECS = {
    "train_lines": SourceFileSpec("train.csv", formats.RATINGS_CSV),
    "pair_lines": SourceFileSpec("pairs.csv", formats.PAIRS_CSV),
    "prediction_lines": SourceFileSpec("predictions.csv", formats.PREDICTIONS_CSV),
    "user_lines": SourceFileSpec("user.json", formats.USERS_JSON),
    "business_lines": SourceFileSpec("business.json", formats.BUSINESSES_JSON),
}


class Delivery(NamedTuple):
    """A folder of replayed files, how to read them, and the replay of each table."""

    folder: str
    files: FileOptions
    replays: dict[str, Replay]

    def path(self, table: str) -> str:
        """Where the files of a table are."""
        return f"{self.folder}/{SOURCE_FILE_SPECS[table].file_name}"


def published(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a query publish its rows as a table and return that.

    Nothing else stays behind but what the query wrote to an `output_path`.
    """

    @wraps(query)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(spark, query.__name__)
        with scratch_scope(spark):
            return publish_table(query(spark, data_dir, *args, **kwargs), path)

    return run


class Inputs:
    """The tables of a data folder, and what is commonly derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """A table as it is stored."""
        return read_table(self.spark, self.data_dir, name)

    def ratings(self) -> DataFrame:
        """The rating history, with its repeats and unusable rows."""
        return self.table("ratings")

    def holdout(self) -> DataFrame:
        """The pairs to score, with their true stars where those are known."""
        return self.table("holdout_pairs")

    def predictions(self) -> DataFrame:
        """What other scorers predicted for the holdout."""
        return self.table("outside_predictions")

    def users(self) -> DataFrame:
        """One profile per user."""
        return get_latest_profiles(self.table("user_profiles"), USER)

    def businesses(self) -> DataFrame:
        """One profile per business."""
        return get_latest_profiles(self.table("business_profiles"), BUSINESS)

    def current(self) -> DataFrame:
        """One rating per user and business."""
        return get_latest_ratings(self.ratings())

    def centered(self) -> DataFrame:
        """The current ratings less their users' means."""
        return center_ratings(self.ratings())

    def training(self) -> DataFrame:
        """The usable ratings with their features."""
        return build_training_features(self.ratings(), self.users(), self.businesses())

    def featured_holdout(self) -> DataFrame:
        """The holdout with its features."""
        return with_features(
            self.holdout().drop("asked_at"), self.users(), self.businesses()
        )

    def matrix(self) -> RatingMatrix:
        """The current ratings under numeric keys."""
        return RatingMatrix.from_history(self.ratings())

    def neighborhood_model(self) -> NeighborhoodModel:
        """The collaborative-filtering model of all the ratings."""
        return NeighborhoodModel.fit(self.matrix())

    def cf_scores(self) -> DataFrame:
        """The holdout scored by that model at the hybrid's threshold."""
        return self.neighborhood_model().score(self.holdout().drop("asked_at"))

    def delivery(self, *names: str) -> Delivery:
        """Replay tables of delivered lines as files in a new folder.

        Should a line hold a line break, the files get a line end of their own.
        """

        def plan(name: str) -> Replay:
            return Replay.of(
                self.table(name), SOURCE_FILE_SPECS[name].file_name.endswith(".csv")
            )

        def write(name: str) -> None:
            delivery.replays[name].write(delivery.path(name), delivery.files.line_end)

        replays = run_in_parallel(self.spark, *(partial(plan, name) for name in names))
        is_plain = not any(replay.has_line_breaks for replay in replays)
        files = FileOptions(line_end=None if is_plain else f"\x1e{uuid.uuid4().hex}\n")
        delivery = Delivery(
            new_scratch_path(self.spark, "delivery"), files, dict(zip(names, replays))
        )
        run_in_parallel(self.spark, *(partial(write, name) for name in names))
        return delivery
