"""Distinct counts, quantiles and confidence intervals from fixed-size, mergeable summaries."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from starcast.functions.numeric import round_for_comparison
from starcast.functions.reshape import unpivot_rows
from starcast.operators.evaluation import matches
from starcast.operators.ratings import filter_valid_rows
from starcast.schema import BUSINESS, USER

# A HyperLogLog sketch of 2**14 registers has a relative standard error of 0.8%.
_SKETCH_BITS = 14

# Number of evenly spaced quantiles used to summarise a distribution.
_QUANTILE_POINTS = 1000

# Number of users per batch when generating bootstrap weights for all resamples.
_USERS_PER_BATCH = 256

_RESAMPLE_DDL = "scorer string, resample bigint, squared_error double, weight double"


def estimate_distinct_raters(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Estimate the number of distinct raters per business, per city and overall.

    The ratings are scanned once: city and overall estimates merge the per-business sketches.
    """
    # Hash the id first, because the sketch skips the empty string, which is a valid id.
    sketches = (
        filter_valid_rows(ratings)
        .groupBy(BUSINESS)
        .agg(
            F.count("*").alias("rating_count"),
            hll_sketch_agg(xxhash64(USER), _SKETCH_BITS).alias("raters"),
        )
    )
    groups = unpivot_rows(
        {"level": level, "group_id": group}
        for level, group in {
            "business": col(BUSINESS),
            "city": col("city"),
            "all": "",
        }.items()
    )
    return (
        sketches.join(businesses.select(BUSINESS, "city"), BUSINESS, "left")
        .select("rating_count", "raters", groups)
        .where(col("group_id").isNotNull())
        .groupBy("level", "group_id")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("rater_estimate"),
        )
    )


def estimate_error_quantiles(
    truth: DataFrame,
    predictions: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate absolute error percentiles per scorer, with a rank error within about 0.1%."""
    scorer_window = Window.partitionBy("scorer")
    points = _sketch_weighted_errors(
        matches(truth, predictions, by_stars=True)
    ).withColumns(
        {
            "reached": F.sum("mass").over(scorer_window.orderBy("abs_error")),
            "match_count": F.sum(when(col("point") == 0, col("matches"))).over(
                scorer_window
            ),
        }
    )
    return (
        points.withColumn("percentile", explode(lit(list(percentiles))))
        .where(col("reached") >= col("percentile") / 100 * col("match_count"))
        .groupBy("scorer", "percentile", "match_count")
        .agg(F.min("abs_error").alias("abs_error"))
    )


def _sketch_weighted_errors(matched: DataFrame) -> DataFrame:
    """Summarise each scorer's weighted errors as at most 63,000 points, each with its `mass`.

    Spark's quantile sketch does not support weights, so each weight is decomposed into powers of
    two. Errors within each power are equally weighted and get a separate sketch.
    """
    bits = sequence(lit(0), length(F.bin("weight")) - 1)
    quantiles = [(point + 0.5) / _QUANTILE_POINTS for point in range(_QUANTILE_POINTS)]
    return (
        matched.withColumn("bit", explode(bits))
        .where(getbit("weight", "bit") == 1)
        .groupBy("scorer", "bit")
        .agg(
            expr("shiftleft(count(*), bit)").alias("matches"),
            percentile_approx(F.abs("error"), expr(f"array{tuple(quantiles)}")).alias(
                "points"
            ),
        )
        .select("scorer", "matches", posexplode("points").alias("point", "abs_error"))
        .withColumn("mass", col("matches") / _QUANTILE_POINTS)
    )


def bootstrap_rmse_intervals(
    truth: DataFrame,
    predictions: DataFrame,
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap a confidence interval for each scorer's RMSE by resampling its users.

    Uses a Poisson bootstrap with weights seeded by user id, so each task resamples its own users
    independently and emits only one row per scorer and resample.
    """
    totals = [F.sum(name).alias(name) for name in ("squared_error", "weight")]
    rmse = sqrt(try_divide("squared_error", "weight"))
    users = matches(truth, predictions).groupBy("scorer", USER).agg(*totals)
    scorer_totals = users.groupBy("scorer").agg(
        F.count("*").alias("user_count"), *totals
    )
    tail_probability = (1 - confidence) / 2
    bounds = (
        _compute_bootstrap_partials(
            users.withColumn("seed", xxhash64(lit(seed), USER)).drop(USER), resamples
        )
        .groupBy("scorer", "resample")
        .agg(*totals)
        .groupBy("scorer")
        .agg(
            round_for_comparison(percentile(rmse, tail_probability)).alias("rmse_low"),
            round_for_comparison(percentile(rmse, 1 - tail_probability)).alias(
                "rmse_high"
            ),
        )
    )
    return scorer_totals.select("scorer", "user_count", rmse.alias("rmse")).join(
        bounds, "scorer"
    )


def _compute_bootstrap_partials(users: DataFrame, resamples: int) -> DataFrame:
    """Compute per-partition sums of squared error and weight for each scorer and resample."""
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(float)
    seed_offsets = np.arange(resamples, dtype=np.uint64) * 0x9E3779B97F4A7C15

    def sample_weights(seeds: np.ndarray) -> np.ndarray:
        # Constants are from the SplitMix64 generator.
        state = seeds.view(np.uint64) + seed_offsets[:, None]
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        return poisson_lookup[state >> 48]

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        value_columns = ["squared_error", "weight"]
        sums = defaultdict(float)
        for batch in batches:
            for scorer, rows in batch.groupby("scorer"):
                seeds = rows["seed"].to_numpy()
                totals = rows[value_columns].to_numpy(float)
                for start in range(0, len(rows), _USERS_PER_BATCH):
                    chunk = slice(start, start + _USERS_PER_BATCH)
                    sums[scorer] += sample_weights(seeds[chunk]) @ totals[chunk]
        for scorer, values in sums.items():
            partial_sums = pd.DataFrame(values, columns=value_columns)
            yield partial_sums.assign(scorer=scorer, resample=partial_sums.index)

    return users.mapInPandas(aggregate_partition, _RESAMPLE_DDL)
