"""Streaming queries that update rating tables incrementally, allowing late or out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, weekday
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.ratings import mean_stars, rating_aggregates, filter_valid_rows
from starcast.schema import BUSINESS, PAIR, to_ddl
from starcast.sources.commits import KeyedTable
from starcast.sources.scratch import materialize
from starcast.store import STAR_TOTALS, Store
from starcast.streaming.runner import start_stream

_WEEKLY_KEY_FIELDS = {BUSINESS: "string", "week_start": "date"}


def open_streaming_store(spark: SparkSession, path: str) -> Store:
    """Open a store that keeps the highest `rating_id` per pair, regardless of arrival order."""
    return Store(spark, path, newest_by="rating_id")


def maintain_ratings(
    ratings: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the store's ratings table, keyed by user and business."""
    store = open_streaming_store(ratings.sparkSession, path)
    return start_stream(
        filter_valid_rows(ratings).drop("rated_at"), store.merge_ratings, path, interval
    )


def maintain_means(
    ratings: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the running totals used by `Store.mean_ratings`."""
    store = open_streaming_store(ratings.sparkSession, path)
    return start_stream(
        filter_valid_rows(ratings).select(*PAIR, "stars"),
        store.merge_means,
        path,
        interval,
    )


def maintain_similarity(
    ratings: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of ratings and recompute the similarities it may have affected."""
    store = open_streaming_store(ratings.sparkSession, path)

    def apply_batch(batch_df: DataFrame, change: str) -> None:
        store.merge_ratings(batch_df, change)
        store.update_similarity()

    return start_stream(
        filter_valid_rows(ratings).drop("rated_at"), apply_batch, path, interval
    )


def maintain_weeks(
    ratings: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to `WeeklyRatings`, deduplicating by `rating_id` across all batches."""
    day = col("rated_at").cast("date")
    week_start = date_sub(day, weekday(day)).alias("week_start")
    valid_df = filter_valid_rows(ratings).filter(col("rated_at").isNotNull())
    weekly_df = valid_df.select("rating_id", BUSINESS, week_start, "stars")
    return start_stream(
        weekly_df, WeeklyRatings(ratings.sparkSession, path).add, path, interval
    )


class WeeklyRatings:
    """Weekly rating count and mean per business. Late rows update their event-time week."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.counted = KeyedTable(
            spark,
            f"{path}/counted",
            f"rating_id bigint, {to_ddl(_WEEKLY_KEY_FIELDS)}, stars double",
            keys=["rating_id"],
            clustered_by="rating_id",
        )
        self.weeks = KeyedTable(
            spark,
            f"{path}/weeks",
            to_ddl(_WEEKLY_KEY_FIELDS | STAR_TOTALS),
            list(_WEEKLY_KEY_FIELDS),
            list(STAR_TOTALS),
        )

    def read(self) -> DataFrame:
        """Return one row per business and week. Weeks start on Monday."""
        return self.weeks.read().select(
            *_WEEKLY_KEY_FIELDS, "rating_count", mean_stars()
        )

    def add(self, batch_df: DataFrame, change: str) -> None:
        """Deduplicate a batch against the ratings already counted and update the weekly totals."""
        self.counted.apply(self._not_yet_counted(batch_df.distinct()), change)
        self.weeks.apply(
            self.counted.entries([change])
            .groupBy(*_WEEKLY_KEY_FIELDS)
            .agg(*rating_aggregates()),
            change,
        )

    def _not_yet_counted(self, batch_df: DataFrame) -> DataFrame:
        """Drop ratings whose IDs have already been counted.

        IDs increase with arrival time, so filtering on the batch's ID range skips most data files.
        """
        if not self.counted.changes():
            return batch_df
        batch_df = materialize(batch_df, "batch")
        min_id, max_id = batch_df.agg(F.min("rating_id"), F.max("rating_id")).first()
        existing_df = self.counted.entries().filter(
            col("rating_id").between(min_id, max_id)
        )
        return batch_df.join(existing_df, "rating_id", "left_anti")
