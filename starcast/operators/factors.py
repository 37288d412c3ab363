"""Low-rank matrix factorization model that also covers pairs with too few neighbors."""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    mode,
    pandas_udf,
    size,
    struct,
    when,
    xxhash64,
)

from starcast.functions.numeric import clamp
from starcast.operators.biases import fit_biases
from starcast.operators.homes import fill_missing_partitions, homes, regions
from starcast.operators.matrix import BUSINESS_KEY, KEYS, USER_KEY, RatingMatrix
from starcast.operators.ridge import solve_ridge, with_own_solutions
from starcast.operators.skew import BROADCAST_BYTES, lookup_join, splittable_join
from starcast.schema import BUSINESS, USER
from starcast.session import get_target_parallelism
from starcast.sources.outputs import publish_tables
from starcast.sources.scratch import materialize_with_size, materialize

FACTORS = "factors"

# The residuals of a user with up to this many ratings are stored as arrays in a single row.
_LIST_LENGTH = 4096

# Approximate maximum number of ratings per logical partition (`home`) and per residual list file.
_HOME_RATINGS = 100_000
_FILE_RATINGS = 4_000_000


@dataclass(frozen=True)
class FactorSettings:
    """Training hyperparameters. The L2 penalty for an id is `regularization` times its rating count."""

    rank: int = 4
    regularization: float = 0.2
    iterations: int = 10
    bias_sweeps: int = 3
    seed: int = 42


DEFAULT_FACTORS = FactorSettings()


@dataclass(frozen=True)
class FactorModel:
    """Predicts stars as the user and business offsets plus the dot product of their latent factors.

    `users` has user_id, user_offset and user_factors; `businesses` has the equivalent columns.
    """

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, settings: FactorSettings = DEFAULT_FACTORS
    ) -> "FactorModel":
        """Fit the offsets to the latest ratings, then fit latent factors to the residuals.

        The factors are trained with alternating least squares (ALS). The normal equations of
        businesses and very active users are summed in an aggregation, so a hot key is spread over
        many tasks and still solved exactly. Other users are solved in the task that reads their ratings.
        """
        unweighted_cells = matrix.cells.withColumns(
            {"rating_count": lit(1), "star_sum": col("stars")}
        )
        biases = fit_biases(
            replace(matrix, cells=unweighted_cells), settings.bias_sweeps
        )
        user_offset = (col("bias") + lit(biases.global_mean)).alias("user_offset")
        users = materialize(biases.users.select(USER_KEY, user_offset), "offsets")
        businesses = biases.businesses.select(
            BUSINESS_KEY, col("bias").alias("business_offset")
        )
        cells = lookup_join(matrix.cells, businesses, [BUSINESS_KEY])
        users_with_partitions = users.join(
            _assign_user_partitions(matrix.cells), USER_KEY, "left"
        )
        cells = splittable_join(cells, users_with_partitions, [USER_KEY], "left")
        residual = col("stars") - col("user_offset") - col("business_offset")
        cells = cells.select(
            *KEYS, residual.alias("residual"), "business_count", "home"
        )
        residuals = materialize(cells, "residuals")
        fits_in_list = col("business_count") <= _LIST_LENGTH
        residual_lists = _materialize_residual_lists(residuals.where(fits_in_list))
        hot_residuals = residuals.where(~fits_in_list)
        hot_residuals = None if hot_residuals.isEmpty() else hot_residuals

        business_factors = matrix.businesses.select(
            BUSINESS_KEY, _initialize_factors(settings).alias(FACTORS)
        )
        for _ in range(settings.iterations):
            residuals_with_factors = _with_user_factors(
                residual_lists, hot_residuals, business_factors, settings
            )
            business_factors = _solve_factors(
                residuals_with_factors, BUSINESS_KEY, settings
            )
        business_factors = materialize(business_factors, FACTORS)
        user_factors = _solve_factors(
            lookup_join(residuals, business_factors, [BUSINESS_KEY]), USER_KEY, settings
        )
        users = users.join(user_factors.toDF(USER_KEY, "user_factors"), USER_KEY)
        businesses = businesses.join(
            business_factors.toDF(BUSINESS_KEY, "business_factors"), BUSINESS_KEY
        )
        return cls(matrix.with_ids(users), matrix.with_ids(businesses))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/users"),
            spark.read.parquet(f"{path}/businesses"),
        )

    def save(self, path: str) -> None:
        """Publish the user and business tables together."""
        publish_tables({"users": self.users, "businesses": self.businesses}, path)

    def improve(self, fallbacks: DataFrame) -> DataFrame:
        """Replace the route and prediction of pairs whose user and business are both in the model."""
        joined = splittable_join(fallbacks, self.users, [USER], "left")
        joined = splittable_join(joined, self.businesses, [BUSINESS], "left")
        joined = joined.withColumn("affinity", self.affinity())
        updated_columns = {
            "route": when(col("affinity").isNotNull(), FACTORS).otherwise(col("route")),
            "prediction": coalesce(clamp(col("affinity")), "prediction"),
        }
        return joined.withColumns(updated_columns).select(*fallbacks.columns)

    def affinity(self) -> Column:
        """Return the unclamped prediction for a row that has the columns of both tables.

        The dot product is unrolled because Spark has no codegen for higher-order array functions.
        """
        [rank] = self.businesses.select(size("business_factors")).first() or [0]
        user_factors = col("user_factors")
        business_factors = col("business_factors")
        offsets = col("user_offset") + col("business_offset")
        return sum(
            (user_factors[i] * business_factors[i] for i in range(rank)), offsets
        )


def _initialize_factors(settings: FactorSettings) -> Column:
    """Return initial factors in [-1, 1] that depend only on the seed and the business id."""
    hashes = (
        xxhash64(lit(settings.seed), lit(k), BUSINESS) for k in range(settings.rank)
    )
    return array(*(value / float(2**63) for value in hashes))


def _assign_user_partitions(cells: DataFrame) -> DataFrame:
    """Assign users to a logical partition in the most common region among their businesses."""
    low_degree_cells = cells.where(
        greatest("business_count", "rater_count") <= _LIST_LENGTH
    )
    business_regions = regions(
        low_degree_cells.select(USER_KEY, "business_count", BUSINESS_KEY, "rater_count")
    )
    cells_with_regions = lookup_join(
        low_degree_cells, business_regions.drop("work"), [BUSINESS_KEY]
    )
    aggregates = mode("region").alias("region"), count("*").alias("work")
    return homes(cells_with_regions.groupBy(USER_KEY).agg(*aggregates), _HOME_RATINGS)


def _materialize_residual_lists(residuals: DataFrame) -> DataFrame:
    """Materialize one row of residuals per user, keeping each logical partition in one file.

    This co-locates most of a business's raters in one task, which partially aggregates its
    normal equations before the shuffle.
    """
    num_files = max(
        get_target_parallelism(residuals.sparkSession),
        math.ceil(residuals.count() / _FILE_RATINGS),
    )
    residual_lists = (
        fill_missing_partitions(residuals, USER_KEY)
        .repartition(num_files, "home")
        .groupBy("home", USER_KEY)
        .agg(collect_list(struct(BUSINESS_KEY, "residual")).alias("rated"))
    )
    return materialize(residual_lists.drop("home"), "residual-lists")


def _with_user_factors(
    residual_lists: DataFrame,
    hot_residuals: DataFrame | None,
    business_factors: DataFrame,
    settings: FactorSettings,
) -> DataFrame:
    """Solve for the user factors with `business_factors` fixed, and attach them to each residual.

    Users in `residual_lists` are solved without a shuffle if the business factors can be broadcast.
    """
    factor_names = [f"factor_{i}" for i in range(settings.rank)]
    factor_columns = (
        col(FACTORS)[i].alias(name) for i, name in enumerate(factor_names)
    )
    business_factors, size_bytes = materialize_with_size(
        business_factors.select(BUSINESS_KEY, *factor_columns), FACTORS
    )
    residuals = residual_lists.select(USER_KEY, inline("rated"))
    if size_bytes <= BROADCAST_BYTES:
        residuals = residuals.join(broadcast(business_factors), BUSINESS_KEY, "left")
    else:
        residuals = splittable_join(residuals, business_factors, [BUSINESS_KEY], "left")
        residuals = residuals.repartition(USER_KEY).sortWithinPartitions(USER_KEY)
    residuals = residuals.select(*KEYS, "residual", *factor_names)
    factors = array(*factor_names).alias(FACTORS)
    solve = partial(with_own_solutions, regularization=settings.regularization)
    solved = residuals.mapInArrow(solve, residuals.drop(USER_KEY).schema)
    solved = solved.select(BUSINESS_KEY, "residual", factors)
    if hot_residuals is None:
        return solved
    with_business_factors = splittable_join(
        hot_residuals, business_factors, [BUSINESS_KEY], "left"
    ).select("*", factors)
    user_factors = _solve_factors(with_business_factors, USER_KEY, settings)
    hot_residuals = splittable_join(hot_residuals, user_factors, [USER_KEY], "left")
    return solved.unionByName(hot_residuals.select(*solved.columns))


def _solve_factors(
    residuals: DataFrame, key: str, settings: FactorSettings
) -> DataFrame:
    """For each `key`, fit a ridge regression of its residuals on the fixed factors in the same rows."""
    rank = settings.rank
    regularization = settings.regularization
    row_indices, col_indices = (indices.tolist() for indices in np.tril_indices(rank))

    @pandas_udf("array<double>")
    def solve(equations: pd.Series, counts: pd.Series) -> pd.Series:
        penalties = regularization * counts.to_numpy()
        return pd.Series(list(solve_ridge(np.stack(equations), penalties, rank)))

    factors = col(FACTORS)
    terms = [factors[i] * col("residual") for i in range(rank)]
    terms += [factors[i] * factors[j] for i, j in zip(row_indices, col_indices)]
    return (
        residuals.groupBy(key)
        .agg(array(*map(F.sum, terms)).alias("equations"), count("*").alias("count"))
        .select(key, solve("equations", "count").alias(FACTORS))
    )
