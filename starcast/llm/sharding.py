"""Assign records to shards using weighted rendezvous hashing.

Each key is scored against every shard and assigned to the highest-scoring one. A score depends only
on the key, the shard's index and its weight. Adding a shard therefore only moves records into it,
and setting a shard's weight to 0 only moves that shard's records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from starcast.llm.columns import let, uniform_hash
from starcast.llm.joins import join_results
from starcast.operators.skew import unique_column_name, running_totals
from starcast.session import get_shuffle_partitions
from starcast.sources.outputs import publishing
from starcast.sources.scratch import materialize

_SLICES_PER_TASK = 16


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return a key's zero-based shard index. Shards receive keys in proportion to their weights.

    Keys are hashed as strings, so widening an id's type does not change its shard. Null is treated
    as a distinct key.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("shard weights must not be negative, and one must be positive")

    def select_shard(key_hash: Column) -> Column:
        def score(weight: Column, shard: Column) -> Column:
            return struct(
                weight / -ln(uniform_hash(key_hash, shard)), shard.alias("shard")
            )

        return array_max(transform(lit([float(weight) for weight in weights]), score))[
            "shard"
        ]

    return let(xxhash64(lit("shard"), lit(seed), key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tiebreak: Sequence[str] = (),
    seed: int = 0,
    slice_rows: int = 250_000,
) -> DataFrame:
    """Add each row's `shard` and its `slot` (position) within that shard.

    Slots are contiguous from 0 and follow a deterministic, pseudorandom hash order. To avoid
    numbering a whole shard in one task, the hash's leading bits split each shard into slices, each
    offset by the row count of the preceding slices. A slice with more than `slice_rows` rows, which
    duplicate records can cause, is numbered by multiple tasks. The result does not depend on this
    threshold.

    Rows with equal or null keys share a shard and get distinct slots. The `tiebreak` columns order
    them and distribute them across slices; rows that also tie on those get adjacent slots in
    arbitrary order. Other columns pass through without being inspected, and empty input returns no
    rows.
    """
    weighted_slices = (
        _SLICES_PER_TASK
        * get_shuffle_partitions(df.sparkSession)
        * max(weights, default=0)
    )
    shard = rendezvous_shard(col(key), weights, seed)
    bits = max(math.ceil(math.log2(weighted_slices / sum(weights))), 1)
    order_col, slice_col, offset_col = (
        unique_column_name(name, df) for name in ("_order", "_slice", "_start")
    )
    sliced = df.withColumns(
        {order_col: xxhash64(lit("slot"), lit(seed), key, *tiebreak), "shard": shard}
    ).withColumn(
        slice_col,
        col("shard").cast("long") * 2**bits + shiftrightunsigned(order_col, 64 - bits),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(slice_col))
    counts = sliced.groupBy("shard", slice_col).count()
    offsets = materialize(
        counts.withColumn(offset_col, running_count - col("count")), "slice-starts"
    )

    def join_offsets(condition: Column) -> DataFrame:
        return join_results(
            sliced,
            col(slice_col),
            offsets.filter(condition).select(slice_col, offset_col),
            "inner",
        )

    is_skewed = col("count") > slice_rows
    row_number = F.row_number().over(
        Window.partitionBy(slice_col).orderBy(order_col, key)
    )
    numbered = join_offsets(~is_skewed).withColumn("slot", row_number - 1)
    if not offsets.filter(is_skewed).isEmpty():
        numbered = numbered.union(
            _assign_slots_by_range(join_offsets(is_skewed), slice_col, [order_col, key])
        )
    return numbered.withColumn("slot", col(offset_col) + col("slot")).drop(
        order_col, slice_col, offset_col
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Publish `assign_shards` output as one Parquet directory per shard, each file in slot order."""
    with publishing(assigned.sparkSession, path) as staging_path:
        assigned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)


def _assign_slots_by_range(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Set `slot` to each row's position in its group, even when many rows tie on `order_cols`.

    A unique row id lets range boundaries fall between tied rows. The ids are materialized before
    the shuffle so that a retried task sends each row to the same partition.
    """
    sort_key = struct(
        *order_cols,
        monotonically_increasing_id().alias(unique_column_name("serial", df)),
    )
    packed = materialize(
        df.select(group_col, sort_key, struct("*")).toDF("group", "rank", "row"), "ties"
    )
    position_col = unique_column_name("_place", df)
    numbered = running_totals(packed, ["group"], ["rank"], {position_col: lit(1)})
    return (
        numbered.select("row.*", position_col)
        .withColumn("slot", col(position_col))
        .drop(position_col)
    )
