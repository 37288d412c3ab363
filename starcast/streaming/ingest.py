"""Streaming ingestion of rating files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from starcast.schema import PAIR_DDL, to_ddl
from starcast.session import run_in_parallel
from starcast.sources.commits import AppendTable, KeyedTable
from starcast.sources.formats import (
    OK,
    QUARANTINE_DDL,
    RATINGS_CSV,
    SKIPPED_STATUSES,
    get_rejected_lines,
)
from starcast.sources.lines import stream_text
from starcast.streaming.runner import start_stream

_COUNT_FIELDS = dict.fromkeys(
    ["line_count", "ok_count", "skipped_count", "rejected_count"], "bigint"
)


class RatingFileLoader:
    """Writes valid rows to `ratings`, rejects to `quarantine` and per-file totals to `files`.

    Files must appear atomically, for example by a rename into the directory. Line IDs restart in
    each micro-batch, so a pair's latest rating is the one with the highest (`batch`, `line_id`).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.ratings = AppendTable(
            spark,
            f"{path}/ratings",
            f"batch bigint, line_id bigint, file_name string, {PAIR_DDL}, stars double",
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_DDL)
        self.files = KeyedTable(
            spark,
            f"{path}/files",
            f"file_name string, {to_ddl(_COUNT_FIELDS)}, star_sum double",
            keys=["file_name"],
            summed=[*_COUNT_FIELDS, "star_sum"],
        )

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        line_end: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that ingests rating CSV files from `landing_path`."""

        def apply_batch(text_df: DataFrame, change: str) -> None:
            batch_number = lit(len(self.ratings.changes()))
            ledger = RATINGS_CSV.ledger_of_text(text_df).withColumn(
                "batch", batch_number
            )
            run_in_parallel(
                self.spark,
                lambda: self.ratings.apply(ledger.filter(col("status") == OK), change),
                lambda: self.quarantine.apply(get_rejected_lines(ledger), change),
                lambda: self.files.apply(_aggregate_file_totals(ledger), change),
            )

        text_stream = stream_text(self.spark, landing_path, line_end)
        return start_stream(text_stream, apply_batch, self.path, interval)

    def report(self) -> DataFrame:
        """Return each file's line counts by outcome and the mean of its accepted ratings."""
        return build_ingest_report(self.files.read())


def build_ingest_report(totals: DataFrame) -> DataFrame:
    """Build a report from a loader's `files` table, replacing `star_sum` with `mean_stars`."""
    mean_stars = try_divide("star_sum", "ok_count").alias("mean_stars")
    return totals.select("file_name", *_COUNT_FIELDS, mean_stars)


def _aggregate_file_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(col("status") == OK).alias("ok_count"),
        count_if(col("status").isin(SKIPPED_STATUSES)).alias("skipped_count"),
        count("rejected_line").alias("rejected_count"),
        F.sum("stars").alias("star_sum"),
    )
