"""Monitor each scorer's daily error from separate prediction and ground-truth streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.ratings import filter_valid_rows
from starcast.operators.skew import lookup_join
from starcast.schema import PAIR, PAIR_DDL, to_ddl
from starcast.sources.commits import KeyedTable
from starcast.sources.scratch import materialize
from starcast.streaming.runner import start_stream

# In the moments table, ground-truth rows have `asked_on` set and prediction rows have `scorer` set.
_GROUP_KEYS = [*PAIR, "scorer", "asked_on"]
_MOMENT_FIELDS = {"rows": "bigint", "total": "double", "squares": "double"}

# Moments are clustered by the pair's hash bucket, so a micro-batch reads only the buckets it needs.
_NUM_BUCKETS = 1024


class DailyErrorMonitor:
    """Tracks RMSE per scorer and request date. Either side of the join may be arbitrarily late.

    Both sides are stored as a count, sum and sum of squares per pair, which is enough to compute
    the total squared error over all of the pair's matches. Pairs that repeat on both sides
    therefore add no join cost.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.moments = KeyedTable(
            spark,
            f"{path}/moments",
            f"bucket bigint, {PAIR_DDL}, scorer string, asked_on date, {to_ddl(_MOMENT_FIELDS)}",
            keys=["bucket", *_GROUP_KEYS],
            summed=list(_MOMENT_FIELDS),
            clustered_by="bucket",
        )
        self.metrics = KeyedTable(
            spark,
            f"{path}/metrics",
            "scorer string, asked_on date, match_count bigint, squared_error double",
            keys=["scorer", "asked_on"],
            summed=["match_count", "squared_error"],
        )

    def start(
        self, truth: DataFrame, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the metrics from ground truth and predictions."""
        request_date = col("asked_at").cast("date").alias("asked_on")
        truth = filter_valid_rows(truth).filter(col("asked_at").isNotNull())
        truth = truth.select(*PAIR, request_date, col("stars").alias("value"))
        predictions = filter_valid_rows(predictions, "prediction")
        predictions = predictions.select(
            *PAIR, "scorer", col("prediction").alias("value")
        )
        combined_stream = truth.unionByName(predictions, allowMissingColumns=True)
        return start_stream(combined_stream, self._apply_batch, self.path, interval)

    def read(self) -> DataFrame:
        """Return the current `match_count` and `rmse` per scorer and request date."""
        rmse = sqrt(F.abs("squared_error") / col("match_count")).alias("rmse")
        return self.metrics.read().select("scorer", "asked_on", "match_count", rmse)

    def _apply_batch(self, batch_df: DataFrame, change: str) -> None:
        """Commit metrics before moments, so a replayed batch never double-counts its own rows."""
        value = col("value")
        bucket = pmod(xxhash64(*PAIR), lit(_NUM_BUCKETS))
        new_moments = batch_df.groupBy(bucket, *_GROUP_KEYS).agg(
            count("*"), F.sum(value), F.sum(value * value)
        )
        new_moments = materialize(new_moments.toDF(*self.moments.columns), "batch")
        buckets = new_moments.agg(collect_set("bucket")).first()[0]
        bucket_entries = self.moments.entries().filter(col("bucket").isin(buckets))
        prior_entries = lookup_join(
            bucket_entries, new_moments.select(*PAIR).distinct(), PAIR, how="left_semi"
        )
        self.metrics.apply(
            _compute_incremental_errors(self.moments.merge(prior_entries), new_moments),
            change,
        )
        self.moments.apply(new_moments, change)


def _compute_incremental_errors(
    prior_moments: DataFrame, new_moments: DataFrame
) -> DataFrame:
    """Compute the count and squared error of matches with at least one side in `new_moments`."""
    prior_df, new_df = (
        df.select(
            *_GROUP_KEYS,
            struct(*_MOMENT_FIELDS, lit(is_new).alias("is_new")).alias("moments"),
        )
        for df, is_new in ((prior_moments, False), (new_moments, True))
    )
    combined_df = prior_df.union(new_df)
    truth, predictions = (
        combined_df.filter(col(key_col).isNotNull()).select(
            *PAIR, key_col, col("moments").alias(name)
        )
        for key_col, name in (("asked_on", "true"), ("scorer", "predicted"))
    )
    actual = col("true")
    predicted = col("predicted")
    squared_error = (
        actual["rows"] * predicted["squares"]
        - 2 * actual["total"] * predicted["total"]
        + predicted["rows"] * actual["squares"]
    )
    return (
        truth.join(predictions, PAIR)
        .filter(actual["is_new"] | predicted["is_new"])
        .groupBy("scorer", "asked_on")
        .agg(
            F.sum(actual["rows"] * predicted["rows"]).alias("match_count"),
            F.sum(squared_error).alias("squared_error"),
        )
    )
