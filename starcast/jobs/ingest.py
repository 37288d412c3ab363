"""Ingest raw files into typed tables, tracking the status of every line."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.sources.formats import LineFormat, get_rejected_lines
from starcast.sources.lines import scan_text
from starcast.sources.outputs import publish_tables

logger = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised in strict mode for lines that would otherwise be quarantined or partially parsed."""


@dataclass(frozen=True)
class FileOptions:
    """File read and write options for a job.

    `strict` fails on any invalid input line, `single_file` writes CSV output as one part file, and
    `line_end` sets the only recognized input line separator, for files that use a custom one.
    """

    strict: bool = False
    single_file: bool = False
    line_end: str | None = None


DEFAULT_FILE_OPTIONS = FileOptions()


def load_classified_lines(
    spark: SparkSession,
    line_format: LineFormat,
    path: str,
    file_options: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Read and classify all lines under a path. Log validation errors, or raise in strict mode."""
    classified_lines = line_format.ledger_of_text(
        scan_text(spark, path, file_options.line_end)
    )
    error_counts = (
        classified_lines.filter(col("fault").isNotNull())
        .groupBy("fault")
        .count()
        .collect()
    )
    summary = ", ".join(f"{count} {error}" for error, count in sorted(error_counts))
    if error_counts and file_options.strict:
        raise RejectedInputError(f"{path}: {summary}")
    if error_counts:
        logger.warning("faulty lines in %s: %s", path, summary)
    return classified_lines


def ingest(
    spark: SparkSession,
    line_format: LineFormat,
    input_path: str,
    output_path: str,
    file_options: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Publish accepted rows as `table` and rejected lines as `quarantine` in one operation.

    Returns every input line with its status.
    """
    classified_lines = load_classified_lines(
        spark, line_format, input_path, file_options
    )
    tables = {
        "table": line_format.accepted(classified_lines),
        "quarantine": get_rejected_lines(classified_lines),
    }
    publish_tables(tables, output_path)
    return classified_lines
