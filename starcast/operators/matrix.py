"""The latest ratings as a sparse matrix indexed by numeric surrogate keys.

Ids are long strings, and the steps that multiply ratings produce many intermediate rows per
input row. These steps use 64-bit keys instead, which halves the shuffle size, and only their
results are mapped back to ids.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from starcast.operators.ratings import (
    business_means,
    get_latest_ratings,
    filter_valid_rows,
    user_means,
)
from starcast.operators.skew import (
    gathered_by,
    estimate_partition_count,
    lookup_join,
    splittable_join,
)
from starcast.schema import BUSINESS, PAIR, USER
from starcast.session import run_in_parallel
from starcast.sources.scratch import (
    BucketSpec,
    materialize_compressed,
    materialize,
    temporary_snapshot,
)

USER_KEY = "user_key"
BUSINESS_KEY = "business_key"
NEIGHBOR_KEY = "neighbor_key"
KEYS = [USER_KEY, BUSINESS_KEY]

# Broadcast business lookup tables up to this size to avoid shuffling the long ids.
_DICTIONARY_BYTES = 32 * 2**20

# Target number of ratings per user bucket, small enough for one task to group and sort in memory.
_BUCKET_ROWS = 1_000_000

# A user with more businesses than this must be spread across tasks, which bucketing would prevent.
_WIDEST_IN_BUCKET = 4096

# Maps each key column to its id column. All but the first refer to businesses.
_ID_COLUMNS = {
    USER_KEY: USER,
    BUSINESS_KEY: BUSINESS,
    NEIGHBOR_KEY: "neighbor_id",
    "key_a": "business_a",
    "key_b": "business_b",
    "component_key": "component_id",
}
_KEY_COLUMNS = {id_column: key for key, id_column in _ID_COLUMNS.items()}


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse matrix held in three materialized tables. Keys are only valid within this matrix.

    `users` and `businesses` are the `user_means` and `business_means` with a key for each id.
    Business keys sort in the same order as their ids, so both break ties the same way.

    `cells` has one row per latest rating: both keys, stars, rating_count and star_sum, the
    `centered` stars, the user's business_count and the business's rater_count.
    """

    users: DataFrame
    businesses: DataFrame
    cells: DataFrame

    @classmethod
    def from_history(cls, ratings: DataFrame) -> "RatingMatrix":
        """Build the matrix from raw ratings, which may contain duplicates and invalid rows.

        A single shuffle by user deduplicates the ratings and computes user means and keys. If a user
        has too many rows for one task, or user id hashes collide, those steps run separately
        instead, each spread across many tasks.

        Business keys are assigned first. This keeps business ids out of that shuffle, and keeps the
        cells ordered by user even when there are too many business ids to broadcast.
        """
        valid_ratings = filter_valid_rows(ratings).select(*PAIR, "rating_id", "stars")
        keys = _assign_surrogate_keys(
            valid_ratings.select(BUSINESS).distinct().orderBy(BUSINESS), BUSINESS_KEY
        )
        keyed_ratings = lookup_join(
            valid_ratings, keys, [BUSINESS], _DICTIONARY_BYTES
        ).drop(BUSINESS)
        keyed_ratings = keyed_ratings.withColumnRenamed(BUSINESS_KEY, BUSINESS)
        ratings_by_user = gathered_by(
            keyed_ratings, [_user_hash()], valid_ratings, _BUCKET_ROWS
        )
        if ratings_by_user is not None:
            buckets = BucketSpec(
                estimate_partition_count(valid_ratings, [USER], _BUCKET_ROWS), USER_KEY
            )
            current = get_latest_ratings(
                ratings_by_user.withColumn(USER_KEY, _user_hash()), USER_KEY
            )
            if (
                matrix := _build_hashed_matrix(current.drop("rating_id"), keys, buckets)
            ) is not None:
                return matrix
        with temporary_snapshot(
            get_latest_ratings(ratings).drop("rating_id"), "current"
        ) as current:
            return cls.from_current(current)

    @classmethod
    def from_current(
        cls, current: DataFrame, users: DataFrame | None = None
    ) -> "RatingMatrix":
        """Build the matrix from the materialized output of `get_latest_ratings`.

        If `current` covers only a subset of businesses, `users` supplies the means over all of them.
        """
        users = user_means(current) if users is None else users
        users, businesses = run_in_parallel(
            current.sparkSession,
            lambda: _assign_surrogate_keys(users, USER_KEY),
            lambda: _build_business_table(current),
        )
        user_stats = users.select(USER, USER_KEY, "business_count", "mean_stars")
        cells = splittable_join(
            _join_business_columns(current, businesses), user_stats, [USER], "left"
        )
        return cls(users, businesses, _materialize_cells(cells))

    @classmethod
    def from_gathered(
        cls, current: DataFrame, keys: DataFrame | None = None
    ) -> "RatingMatrix":
        """Build the matrix from `get_latest_ratings` output that is already partitioned by user.

        A user's key is the row id of their first row. The cells are stored grouped by user.
        If the business column already holds keys, `keys` maps them to their ids.
        """
        user_window = Window.partitionBy(USER)
        rows = current.sortWithinPartitions(USER).withColumn(
            "row", monotonically_increasing_id()
        )
        rows = rows.withColumns(
            {
                **_user_stat_columns(user_window),
                USER_KEY: F.min("row").over(user_window),
            }
        )
        rows = rows.withColumn("is_first", col("row") == col(USER_KEY))
        with temporary_snapshot(rows.drop("row"), "current") as rows:
            return cls(*_build_matrix_tables(rows, keys))

    def with_ids(self, rows: DataFrame) -> DataFrame:
        """Replace each key column with its id column, preserving column order."""
        return self._translate(rows, _ID_COLUMNS)

    def with_keys(self, rows: DataFrame) -> DataFrame:
        """Replace each id column with its key column. Unknown ids map to null."""
        return self._translate(rows, _KEY_COLUMNS)

    def _translate(self, rows: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
        column_names = rows.columns
        for name in filter(column_mapping.get, column_names):
            key = _KEY_COLUMNS.get(name, name)
            if key == USER_KEY:
                rows = splittable_join(
                    rows, self.users.select(USER_KEY, USER), [name], "left"
                )
            else:
                business_lookup = self.businesses.select(BUSINESS_KEY, BUSINESS).toDF(
                    key, _ID_COLUMNS[key]
                )
                rows = lookup_join(rows, business_lookup, [name], _DICTIONARY_BYTES)
        return rows.select(*(column_mapping.get(name, name) for name in column_names))


@dataclass(frozen=True)
class BucketedMatrix(RatingMatrix):
    """A matrix whose users and cells are bucketed by user, so per-user operations need no shuffle.

    A user's key is a hash of their id and is unique within the matrix.
    """

    buckets: BucketSpec

    def can_take(self, rows: DataFrame) -> bool:
        """Return whether `rows` can be partitioned into the user buckets without overloading any."""
        if rows.schema[USER].dataType != self.users.schema[USER].dataType:
            return False
        num_partitions = estimate_partition_count(rows, [USER], _BUCKET_ROWS)
        return num_partitions is not None and num_partitions <= self.buckets.number

    def join_users(self, rows: DataFrame, users: DataFrame) -> DataFrame:
        """Repartition `rows` to match the user buckets, then left join the columns of `users`.

        `users` must include the id and the key. An unknown id gets its hash as the key, which may
        collide with another user's, and null in the other columns.
        """
        repartitioned = rows.repartition(self.buckets.number, _user_hash())
        user_lookup = users.select(USER_KEY, struct("*").alias("_user"))
        matched_user = when(col("_user")[USER] == col(USER), col("_user"))
        user_columns = {
            name: matched_user[name] for name in users.drop(USER, USER_KEY).columns
        }
        joined = repartitioned.withColumn(USER_KEY, _user_hash()).join(
            user_lookup, USER_KEY, "left"
        )
        return joined.withColumns(user_columns).drop("_user")


def with_numeric_ids(current: DataFrame) -> DataFrame:
    """Replace a materialized table's ids with surrogate keys, for jobs whose output contains no ids."""
    users, businesses = run_in_parallel(
        current.sparkSession,
        lambda: _assign_surrogate_keys(current.select(USER).distinct(), USER_KEY),
        lambda: _assign_surrogate_keys(
            current.select(BUSINESS).distinct().orderBy(BUSINESS), BUSINESS_KEY
        ),
    )
    keyed_ratings = lookup_join(current, businesses, [BUSINESS], _DICTIONARY_BYTES)
    keyed_ratings = splittable_join(keyed_ratings, users, [USER], "left").drop(
        USER, BUSINESS
    )
    return keyed_ratings.withColumnsRenamed(_ID_COLUMNS).select(*current.columns)


def _user_hash() -> Column:
    return xxhash64(USER)


def _build_hashed_matrix(
    current: DataFrame, keys: DataFrame, buckets: BucketSpec
) -> RatingMatrix | None:
    """Build the matrix from ratings partitioned by `_user_hash`, or return None on a hash collision."""
    user_window = Window.partitionBy(USER_KEY, USER)
    is_first = col(BUSINESS) == F.min(BUSINESS).over(user_window)
    rows = current.withColumns(
        {**_user_stat_columns(user_window), "is_first": is_first}
    )
    with temporary_snapshot(rows, "current", buckets) as rows:
        aggregates = count("*").alias("users"), F.max("business_count").alias("width")
        key_stats = rows.filter("is_first").groupBy(USER_KEY).agg(*aggregates)
        max_users_per_key, max_business_count = (
            key_stats.agg(F.max("users"), F.max("width")).fillna(0).first()
        )
        if max_users_per_key > 1:
            return None
        if max_business_count > _WIDEST_IN_BUCKET:
            return RatingMatrix(*_build_matrix_tables(rows, keys))
        return BucketedMatrix(*_build_matrix_tables(rows, keys, buckets), buckets)


def _user_stat_columns(user_window: WindowSpec) -> dict[str, Column]:
    rating_count = F.sum("rating_count").over(user_window)
    return {
        "user_rating_count": rating_count,
        "business_count": count("*").over(user_window),
        "mean_stars": F.sum("star_sum").over(user_window) / rating_count,
    }


def _build_matrix_tables(
    rows: DataFrame, keys: DataFrame | None, buckets: BucketSpec | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build users, businesses and cells from materialized ratings with `_user_stat_columns` and a user key."""
    rating_count = col("user_rating_count").alias("rating_count")
    users = rows.filter("is_first").select(
        USER, rating_count, "business_count", "mean_stars", USER_KEY
    )
    users, businesses = run_in_parallel(
        rows.sparkSession,
        lambda: materialize_compressed(users, "keys", buckets),
        lambda: _build_business_table(rows, keys),
    )
    add_business_columns = _join_business_columns if keys is None else _with_rater_count
    return (
        users,
        businesses,
        _materialize_cells(add_business_columns(rows, businesses), buckets),
    )


def _build_business_table(
    current: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    means = business_means(current)
    if keys is None:
        return _assign_surrogate_keys(means.orderBy(BUSINESS), BUSINESS_KEY)
    means_with_ids = means.withColumnRenamed(BUSINESS, BUSINESS_KEY).join(
        keys, BUSINESS_KEY
    )
    return materialize(means_with_ids.select(*means.columns, BUSINESS_KEY), "keys")


def _with_rater_count(current: DataFrame, businesses: DataFrame) -> DataFrame:
    rater_counts = businesses.select(BUSINESS_KEY, "rater_count")
    return lookup_join(
        current.withColumnRenamed(BUSINESS, BUSINESS_KEY), rater_counts, [BUSINESS_KEY]
    )


def _join_business_columns(current: DataFrame, businesses: DataFrame) -> DataFrame:
    business_lookup = businesses.select(BUSINESS, BUSINESS_KEY, "rater_count")
    return lookup_join(current, business_lookup, [BUSINESS], _DICTIONARY_BYTES)


def _materialize_cells(rows: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Materialize the cells from latest ratings that have user and business keys and statistics."""
    centered = (col("stars") - col("mean_stars")).alias("centered")
    rating_columns = "stars", "rating_count", "star_sum"
    cells = rows.select(
        *KEYS, *rating_columns, centered, "business_count", "rater_count"
    )
    return materialize_compressed(cells, "cells", buckets)


def _assign_surrogate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Assign increasing keys in row order, materializing them so recomputation cannot change them."""
    return materialize(rows.withColumn(key, monotonically_increasing_id()), "keys")
