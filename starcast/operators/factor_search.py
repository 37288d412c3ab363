"""Exact top-k search for unrated businesses under a factor model, without scoring every pair.

Users are first scored against a fixed-size shortlist to get a per-user score threshold. The
remaining businesses are bucketed into cells by offset quantile, factor norm quantile and factor
direction. A cell's bounding box and maximum norm each give an upper bound on the inner product,
so cells that cannot reach a user's threshold are pruned.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from starcast.functions.numeric import clamp, is_finite, round_for_comparison
from starcast.operators.factors import FactorModel
from starcast.operators.recommendations import LIST_LENGTH
from starcast.operators.skew import splittable_join, top_per_group
from starcast.schema import BUSINESS, PAIR, USER
from starcast.sources.scratch import materialize

# Use finer cells at high offsets and norms, which determine whether a threshold can be reached.
_QUANTILES = [1 - 0.5**step for step in range(1, 8)]

# Number of leading factors that encode direction, by their signs and largest-magnitude index.
_DIRECTION_FACTORS = 4

_USERS_PER_BATCH = 1024

# Subtracted from thresholds so that candidates that tie after rounding are not pruned.
_BOUND_TOLERANCE = 1e-8

_FIRST_PASS_DDL = (
    "user_id string, user_offset double, user_factors array<double>, bar double, "
    "leaders array<string>, scores array<double>, cells array<bigint>"
)


def recommend_by_factors(
    model: FactorModel,
    rated: DataFrame,
    k: int = LIST_LENGTH,
    shortlist_length: int = 1024,
) -> DataFrame:
    """Return each user's top `k` businesses not in `rated`, by unclamped `score`, then by id."""
    mean_user_norm = model.users.agg(avg(_l2_norm("user_factors"))).first()[0] or 0.0
    heuristic_score = col("business_offset") + mean_user_norm * _l2_norm(
        "business_factors"
    )
    shortlist = model.businesses.orderBy(desc(heuristic_score), BUSINESS).limit(
        shortlist_length
    )
    shortlist = materialize(shortlist, "shortlist")
    remaining = materialize(
        _assign_cells(model.businesses.join(shortlist, BUSINESS, "left_anti")), "cells"
    )
    users = materialize(
        _score_shortlist(model.users, rated, shortlist, remaining, k), "bars"
    )

    shortlist_top_k = users.select(USER, inline(arrays_zip("leaders", "scores"))).toDF(
        *PAIR, "score"
    )
    user_cells = users.withColumn("cell", explode("cells")).drop(
        "leaders", "scores", "cells"
    )
    cell_candidates = (
        splittable_join(user_cells, remaining, ["cell"])
        .withColumn("score", model.affinity())
        .where(col("score") >= col("bar"))
        .join(rated, PAIR, "left_anti")
        .select(*PAIR, "score")
    )
    candidates = shortlist_top_k.where(is_finite("score")).unionByName(cell_candidates)
    candidates = candidates.withColumn("score", round_for_comparison("score"))
    ranked = top_per_group(candidates, [USER], [desc("score"), BUSINESS], k)
    return ranked.select(
        USER, "rank", BUSINESS, "score", clamp(col("score")).alias("prediction")
    )


def _l2_norm(factors: str) -> Column:
    return sqrt(aggregate(factors, lit(0.0), lambda acc, factor: acc + factor * factor))


def _assign_cells(businesses: DataFrame) -> DataFrame:
    """Add each business's factor norm as `length` and assign it a `cell` (at most 4,096 cells)."""
    businesses = businesses.withColumn("length", _l2_norm("business_factors"))
    leading = F.slice("business_factors", 1, _DIRECTION_FACTORS)
    magnitudes = transform(leading, lambda factor: F.abs(factor))
    argmax = array_position(magnitudes, array_max(magnitudes))
    cell = aggregate(
        leading, argmax, lambda acc, factor: 2 * acc + (factor > 0).cast("int")
    )
    axes = ["business_offset", "length"]
    for axis, splits in zip(
        axes, businesses.approxQuantile(axes, _QUANTILES, relativeError=0.001)
    ):
        above_splits = ((col(axis) > split).cast("int") for split in splits)
        cell = sum(above_splits, cell * (len(_QUANTILES) + 1))
    return businesses.withColumn("cell", cell)


def _compute_cell_bounds(businesses: DataFrame) -> DataFrame:
    """Compute each cell's maximum offset, maximum norm and factor bounding box."""
    max_aggregates = [F.max(name).alias(name) for name in ("business_offset", "length")]
    return (
        businesses.select("*", posexplode("business_factors").alias("place", "factor"))
        .groupBy("cell", "place")
        .agg(
            *max_aggregates, F.min("factor").alias("low"), F.max("factor").alias("high")
        )
        .groupBy("cell")
        .agg(
            *max_aggregates,
            sort_array(collect_list(struct("place", "low", "high"))).alias("box")
        )
        .select("cell", "business_offset", "length", "box.low", "box.high")
    )


def _score_shortlist(
    users: DataFrame,
    rated: DataFrame,
    shortlist: DataFrame,
    remaining: DataFrame,
    k: int,
) -> DataFrame:
    """Find each user's shortlist top k (`leaders`), threshold (`bar`) and candidate `cells`.

    Only the shortlist and one row per cell are broadcast, and both are bounded in size.
    """
    broadcast_tables = users.sparkSession.sparkContext.broadcast(
        (
            shortlist.toPandas().sort_values(BUSINESS),
            _compute_cell_bounds(remaining).toPandas(),
        )
    )

    def score_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shortlist_pdf, cells = broadcast_tables.value
        business_ids = pd.Index(shortlist_pdf[BUSINESS])
        cell_ids = cells["cell"].to_numpy()
        chunks = (
            batch[start : start + _USERS_PER_BATCH].reset_index(drop=True)
            for batch in batches
            for start in range(0, len(batch), _USERS_PER_BATCH)
        )
        low, high = (np.array(cells[corner].tolist()) for corner in ("low", "high"))
        for chunk in chunks:
            user_factors = np.stack(chunk["user_factors"].to_numpy())
            user_offsets = chunk[["user_offset"]].to_numpy()
            scores = (
                user_factors @ np.stack(shortlist_pdf["business_factors"].to_numpy()).T
            )
            scores += user_offsets + shortlist_pdf["business_offset"].to_numpy()
            rated_ids = chunk["seen"].explode().dropna()
            scores[rated_ids.index, business_ids.get_indexer(rated_ids)] = -np.inf
            rows = np.arange(len(chunk))
            top_indices = []
            top_scores = []
            scores = scores.round(9)
            for _ in range(k):
                top_indices.append(scores.argmax(axis=1))
                top_scores.append(scores[rows, top_indices[-1]])
                scores[rows, top_indices[-1]] = -np.inf
            thresholds = top_scores[-1] - _BOUND_TOLERANCE
            upper_bounds = np.outer(
                np.linalg.norm(user_factors, axis=1), cells["length"]
            )
            if len(cells):
                upper_bounds = np.minimum(
                    upper_bounds,
                    user_factors.clip(max=0) @ low.T
                    + user_factors.clip(min=0) @ high.T,
                )
            upper_bounds += user_offsets + cells["business_offset"].to_numpy()
            yield chunk.drop(columns="seen").assign(
                bar=thresholds,
                leaders=list(business_ids.to_numpy()[np.transpose(top_indices)]),
                scores=list(np.transpose(top_scores)),
                cells=[cell_ids[mask] for mask in upper_bounds >= thresholds[:, None]],
            )

    rated_on_shortlist = (
        rated.join(broadcast(shortlist.select(BUSINESS)), BUSINESS)
        .groupBy(USER)
        .agg(collect_set(BUSINESS).alias("seen"))
    )
    return users.join(rated_on_shortlist, USER, "left").mapInPandas(
        score_users, _FIRST_PASS_DDL
    )
