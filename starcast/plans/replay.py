"""Replay archived lines as plain text files, so queries can run file-based jobs end to end."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count_if,
    expr,
    lag,
    lit,
    lpad,
    octet_length,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    substring_index,
    when,
)

from starcast.operators.skew import small_lookup_join
from starcast.session import get_shuffle_partitions

_BYTE_ORDER_MARK = "\ufeff"

# Skip materialising the header lookup when it is guaranteed to fit within this many bytes.
_HEADER_BYTES = 16 * 2**20
_ROW_OVERHEAD = 128


@dataclass(frozen=True)
class Replay:
    """A lines table split into part files whose names sort in `line_id` order.

    The ids are split into evenly sized ranges (`slice`), one per shuffle partition. Each part
    holds consecutive lines from one archived file within one range. If a file has a header, its
    later parts repeat it (flagged by `repeats`), so every part can be read independently.
    """

    placed: DataFrame
    has_line_breaks: bool

    @classmethod
    def of(cls, lines: DataFrame, has_headers: bool) -> "Replay":
        """Build a replay by assigning each line a part file and a position."""
        num_buckets = max(get_shuffle_partitions(lines.sparkSession), 2)
        percentiles = expr(
            f"array({', '.join(str(i / num_buckets) for i in range(1, num_buckets))})"
        )
        boundaries, has_line_breaks, max_row_bytes = lines.agg(
            percentile_approx(
                col("line_id").cast("double"), percentiles, 10 * num_buckets
            ),
            bool_or(col("line").contains("\n") | col("line").contains("\r")),
            F.max(octet_length("file_name") + octet_length("line")),
        ).first()
        splits = [-math.inf, *sorted(set(boundaries or [0.0])), math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol="line_id", outputCol="slice"
        ).transform(lines)
        if has_headers:
            first_line = F.min(struct("line_id", "line")).alias("header")
            headers = lines.groupBy("file_name").agg(first_line)
            max_header_rows = _HEADER_BYTES // ((max_row_bytes or 0) + _ROW_OVERHEAD)
            bucketed = small_lookup_join(
                bucketed, headers, ["file_name"], max_header_rows
            )
        else:
            bucketed = bucketed.withColumn(
                "header", struct("line_id", lit("").alias("line"))
            )
        window = Window.partitionBy("slice").orderBy("line_id")
        is_part_start = ~lag("file_name").over(window).eqNullSafe(col("file_name"))
        part_name = concat_ws(
            "-", _zero_pad(col("slice")), _zero_pad(count_if("opens").over(window))
        )
        position = row_number().over(window) + count_if("repeats").over(window)
        assigned_lines = (
            bucketed.withColumn("opens", is_part_start)
            .withColumn(
                "repeats", col("opens") & (col("line_id") > col("header.line_id"))
            )
            .withColumns({"part": part_name, "place": position})
        )
        return cls(assigned_lines, bool(has_line_breaks))

    def write(self, path: str, line_sep: str | None = None) -> None:
        """Write the part files under `path`, shuffling the text only once."""
        lines = when(col("repeats"), array("header.line", "line")).otherwise(
            array("line")
        )
        text = col("text")
        # Readers strip a file's leading byte order mark, so double it when it is part of the data.
        has_leading_bom = (
            col("opens") & (col("step") == 0) & text.startswith(_BYTE_ORDER_MARK)
        )
        (
            self.placed.select(
                "part", "place", "opens", posexplode(lines).alias("step", "text")
            )
            .sortWithinPartitions("part", "place", "step")
            .select(
                "part",
                concat_ws("", when(has_leading_bom, _BYTE_ORDER_MARK), text).alias(
                    "text"
                ),
            )
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("part")
            .text(path, lineSep=line_sep)
        )

    def with_archived_ids(self, df: DataFrame) -> DataFrame:
        """Replace each `line_id` assigned when reading the parts with the original archived id.

        Rows for repeated headers are dropped.
        """
        offset = F.sum("lines").over(Window.orderBy("slice")) - col("lines")
        bucket_offsets = self.placed.groupBy("slice").agg(F.max("place").alias("lines"))
        bucket_offsets = broadcast(
            bucket_offsets.select("slice", offset.alias("start"))
        )
        id_mapping = self.placed.join(bucket_offsets, "slice").selectExpr(
            "start + place AS read_id", "line_id"
        )
        restored = df.withColumnRenamed("line_id", "read_id").join(
            id_mapping, "read_id"
        )
        return restored.select(df.columns)

    def with_archived_names(self, df: DataFrame) -> DataFrame:
        """Replace the part path in `file_name` with the archived file name, and add `repeats`."""
        part_name = substring_index(substring_index("file_name", "/part=", -1), "/", 1)
        parts = self.placed.filter("opens").select("part", "file_name", "repeats")
        return (
            df.withColumn("part", part_name)
            .drop("file_name")
            .join(parts, "part")
            .drop("part")
        )


def _zero_pad(number: Column) -> Column:
    return lpad(number.cast("int").cast("string"), 10, "0")
