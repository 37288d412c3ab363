"""Publish results atomically so that readers never see partial output."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.schema import PAIR
from starcast.session import run_in_parallel
from starcast.sources.filesystem import Location, ManagedDirectory

logger = logging.getLogger(__name__)

_PUBLISHED = "_PUBLISHED"

# Write IDs verbatim: never quoted, escaped, trimmed or treated as the start of a comment.
_VERBATIM_CSV = {
    "header": "true",
    "quote": "",
    "comment": "\0",
    "emptyValue": "",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the success marker written by `publishing`."""
    return (Location(spark, path) / _PUBLISHED).exists()


def require_publishable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` is non-empty and is not a previously published output."""
    if Location(spark, path).name_count() and not is_published(spark, path):
        raise FileExistsError(f"{path} exists and is not an earlier output")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `path` if the block succeeds.

    Any previous output stays in place until then and is restored if the rename fails. Once
    replaced, it is kept in a hidden sibling directory, because other runs' data is never deleted.
    """
    require_publishable(spark, path)
    target = Location(spark, path)
    attempt_id = uuid.uuid4().hex
    staging_dir = ManagedDirectory(spark, f"{target.parent}/.staging-{attempt_id}")
    staged = staging_dir / "output"
    backup = target.parent / f".{target.name}.previous-{attempt_id}"
    try:
        yield str(staged)
        (staged / _PUBLISHED).create_empty()
        if target.exists():
            target.move_to(backup)
        staged.move_to(target)
        logger.info("published %s", target)
    finally:
        if backup.exists() and not target.exists():
            backup.move_to(target)
        staging_dir.remove()


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as a Parquet table and read it back."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Publish several Parquet tables atomically, with one subdirectory per table name."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, path) as staging_path:
        writes = (
            partial(df.write.parquet, f"{staging_path}/{name}")
            for name, df in tables.items()
        )
        run_in_parallel(spark, *writes)


def write_predictions_csv(
    predictions: DataFrame, path: str, sort_col: str, single_file: bool = False
) -> None:
    """Write `user_id,business_id,prediction` files whose names and lines follow `order`.

    A `single_file` is written by one task, so it only suits small outputs.
    """
    partitioned_df = (
        predictions.repartition(1)
        if single_file
        else predictions.repartitionByRange(sort_col)
    )
    sorted_df = partitioned_df.sortWithinPartitions(sort_col).select(
        *PAIR, "prediction"
    )
    sorted_df.write.options(**_VERBATIM_CSV).csv(path)
