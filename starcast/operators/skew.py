"""Skew-tolerant joins, running totals and rankings that stay parallel despite hot keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from starcast.session import get_target_parallelism
from starcast.sources.scratch import materialize_with_size, materialize

BROADCAST_BYTES = 128 * 2**20
_MAX_SMALL_LOOKUP_ROWS = 20_000
_ROWS_PER_TASK = 2_000_000

# Expected number of sampled rows for a key that fills one task, when sampling to detect hot keys.
_SAMPLES_PER_TASK = 200


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a lowercase temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides were shuffled for the join itself and no
    later step reuses that partitioning. Joining to an aggregate on the same key violates the first
    condition, and grouping by that key afterwards violates the second. An extra join key satisfies
    both. It is a single hash bit, which compresses to almost nothing in the shuffle. It goes last
    because sorting is fast only when the leading key distinguishes the rows. There is no broadcast
    hint, so Spark broadcasts a side only if it is below the size threshold.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"{', '.join(keys)} must have the same types on both sides of a join"
        )
    key_hash = unique_column_name("_key_hash", left, right)
    left, right = (
        side.withColumn(key_hash, xxhash64(*keys) < 0) for side in (left, right)
    )
    return left.join(right, [*keys, key_hash], how).drop(key_hash)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
    how: str = "left",
) -> DataFrame:
    """Join a typically small lookup table, such as one row per file, avoiding a shuffle of `df`.

    The table's size is measured first. It is broadcast up to `max_bytes`; larger tables fall back
    to a shuffle join.
    """
    return prepare_lookup_join(lookup, keys, max_bytes, how)(df)


def prepare_lookup_join(
    lookup: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
    how: str = "left",
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `lookup_join` function, materializing and measuring `lookup` only once."""
    lookup, size_bytes = materialize_with_size(lookup, "lookup")
    if size_bytes <= max_bytes:
        return lambda df: df.join(broadcast(lookup), list(keys), how)
    return lambda df: splittable_join(df, lookup, keys, how)


def small_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int = _MAX_SMALL_LOOKUP_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table by collecting and broadcasting it, without writing it out.

    Falls back to `lookup_join` if the table has more than `max_rows` rows.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return lookup_join(df, lookup, keys)
    local_lookup = df.sparkSession.createDataFrame(head, lookup.schema)
    return df.join(broadcast(local_lookup), list(keys), "left")


def with_exists_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows whose keys exist in `other`. Null keys never match."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_column, lit(True))
    return splittable_join(df, existing_keys, keys, "left").fillna({flag_column: False})


def gathered_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    sizing_df: DataFrame | None = None,
    task_rows: int = _ROWS_PER_TASK,
) -> DataFrame | None:
    """Repartition by key to about `task_rows` rows per task, or return None if a key exceeds that.

    Pass `sizing_df` to estimate the counts from a DataFrame that has the same keys and is cheaper
    to read. Rows are sorted by key first, because shuffle compression only exploits nearby repeats.
    """
    num_partitions = estimate_partition_count(
        df if sizing_df is None else sizing_df, keys, task_rows
    )
    return (
        None
        if num_partitions is None
        else df.sortWithinPartitions(*keys).repartition(num_partitions, *keys)
    )


def estimate_partition_count(
    df: DataFrame, keys: Sequence[Column | str], task_rows: int = _ROWS_PER_TASK
) -> int | None:
    """Estimate the partition count at `task_rows` rows each, or return None if a key exceeds that.

    Row counts are estimated from a sample, which affects only the partitioning, not the results.
    """
    fraction = min(_SAMPLES_PER_TASK / task_rows, 1.0)
    key_counts = (
        df.select(struct(*keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    total_rows, max_key_rows = key_counts.agg(
        F.sum("count") / fraction, F.max("count") / fraction
    ).first()
    if (max_key_rows or 0) > task_rows:
        return None
    return max(
        get_target_parallelism(df.sparkSession),
        math.ceil((total_rows or 0) / task_rows),
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based `rank` column.

    Spark also applies the limit before the shuffle, so a hot key sends only `top_n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= top_n)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum for each entry of `totals`, excluding the current row.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned and
    each partition is summed separately. A group that spans partitions adds its totals from the
    preceding ones as an offset. Only a partition's first group can have an offset, so the broadcast
    holds at most one row per shuffle partition. Keys must not be null.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned, "slices")
    partition_keys = ["_slice", *keys]
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(*frame_bounds)
    )
    offset_columns = {name: f"_carried_{name}" for name in totals}
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *partition_keys,
            count("*").over(preceding_partitions).alias("_earlier"),
            *(
                F.sum(name).over(preceding_partitions).alias(alias)
                for name, alias in offset_columns.items()
            ),
        )
        .filter(col("_earlier") > 0)
    )
    cumulative_sums = {
        name: coalesce(F.sum(value).over(preceding_rows), lit(0))
        + coalesce(offset_columns[name], lit(0))
        for name, value in totals.items()
    }
    joined = partitioned.join(broadcast(offsets), partition_keys, "left")
    return joined.withColumns(cumulative_sums).select(*df.columns, *totals)
