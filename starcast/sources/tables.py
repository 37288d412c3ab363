"""Batch and streaming readers for the stored Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.schema import TABLES
from starcast.sources.filesystem import Location

# Process a backlog in micro-batches of roughly this size.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` as a stream, picking up files as they are added."""
    source = Location(spark, table_path(data_dir, name))
    # The streaming file source needs a directory or glob, so express a single file as a glob.
    path = f"{source.parent}/{{{source.name}}}" if source.is_file() else str(source)
    return (
        spark.readStream.schema(TABLES[name])
        .options(**BATCH_LIMIT_OPTIONS)
        .parquet(path)
    )
