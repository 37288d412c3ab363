"""Shared streaming query runner with exactly-once writes and a checkpoint under the output path.

Queries keep their state in tables instead of using watermarks, because late rows must never be
dropped. Spark replays an incomplete micro-batch with the same batch ID, and tables skip change IDs
they have already committed, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.sources.scratch import scratch_scope


def start_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `apply_batch(batch_df, change)` for each micro-batch.

    By default, the query processes all available data and stops. Pass a trigger `interval` such as
    "1 minute" to keep it running.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            apply_batch(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )
