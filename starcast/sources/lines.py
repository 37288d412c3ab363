"""Read input text files as a table of lines.

A lines table has `line_id`, `file_name` and `line`. IDs increase within and across files, which
lets downstream steps detect headers, keep the last line per key and preserve pair order.

Input splits are read in parallel, so line numbers are unknown at read time. Each line gets a
provisional ID, and final numbers are assigned only to the narrow result after it is parsed and
materialized. This avoids copying or shuffling the raw text.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starcast.functions.digest import rows_digest
from starcast.operators.skew import small_lookup_join
from starcast.sources.scratch import temporary_snapshot
from starcast.sources.tables import BATCH_LIMIT_OPTIONS


def scan_text(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Read lines from a file, directory or glob pattern, with their source file and split offset.

    `line_end` is the line separator. By default, LF, CR and CRLF are all recognized.
    """
    return _with_file_metadata(
        spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
    )


def stream_text(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Stream lines from files arriving in a directory, with the same schema as `scan_text`."""
    reader = spark.readStream.options(**BATCH_LIMIT_OPTIONS)
    return _with_file_metadata(
        reader.text(path, lineSep=line_end, recursiveFileLookup=True)
    )


def assign_provisional_line_ids(text_df: DataFrame) -> DataFrame:
    """Convert scanned text to a lines table whose IDs are ordered only within each file."""
    provisional_id = struct("split", monotonically_increasing_id().alias("row"))
    return text_df.select(provisional_id.alias("line_id"), "file_name", "line")


def number_lines(materialized_df: DataFrame) -> DataFrame:
    """Replace provisional line IDs with consecutive numbers from 1, ordering files by name.

    The input must be materialized and have one row per line. Only the per-split line counts go
    through the global window.
    """
    positions_df = materialized_df.select("*", "line_id.split", "line_id.row")
    running_count = F.sum("lines").over(Window.orderBy("file_name", "split"))
    offsets_df = (
        positions_df.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("row").alias("last_row"))
        .select("file_name", "split", (running_count - col("last_row")).alias("shift"))
    )
    joined_df = small_lookup_join(positions_df, offsets_df, ["file_name", "split"])
    return joined_df.withColumn("line_id", col("row") + col("shift")).select(
        materialized_df.columns
    )


def fingerprint_lines(lines: DataFrame) -> str:
    """Hash a lines table's content and line IDs, since line order affects deduplication."""
    return lines.agg(rows_digest("line_id", "line")).first()[0]


def fingerprint_text(text_df: DataFrame) -> str:
    """Hash the ordered lines of scanned files, regardless of location, layout or compression."""
    hashed_df = assign_provisional_line_ids(text_df).withColumn(
        "line", xxhash64("line")
    )
    with temporary_snapshot(hashed_df, "line-hashes") as materialized_df:
        return fingerprint_lines(number_lines(materialized_df))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
