"""Metrics for evaluating predictions against ground-truth ratings.

A match is any combination of a true rating and a prediction for the same user and business, so
duplicates on both sides multiply. To avoid this join fan-out, the ground truth is aggregated per
pair first, and each joined prediction represents `weight` matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from starcast.functions.numeric import (
    MAX_STARS,
    MIN_STARS,
    clamp,
    is_finite,
    round_for_comparison,
)
from starcast.functions.reshape import unpivot_rows
from starcast.operators.ratings import has_ids, filter_valid_rows
from starcast.operators.skew import splittable_join, top_per_group
from starcast.schema import BUSINESS, PAIR, ENTITY_ID_COLUMNS, USER
from starcast.sources.scratch import materialize

# Lower bounds of the rating-count bands, and of the last (open-ended) error band in whole stars.
_ACTIVITY_BANDS = [0, 1, 10, 100, 1000]
_LAST_ERROR_BAND = 4


def matches(
    truth: DataFrame, predictions: DataFrame, by_stars: bool = False
) -> DataFrame:
    """Add `weight`, mean `stars`, mean `error` and summed `squared_error` to matched predictions.

    The squared error is derived exactly from each pair's mean and variance. Set `by_stars` for
    metrics that need individual errors; it gives one row per distinct star rating in the pair.
    """
    group_keys = [*PAIR, col("stars").alias("step")] if by_stars else PAIR
    truth_stats = (
        filter_valid_rows(truth)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("weight"),
            _exact_mean("stars").alias("stars"),
            var_pop("stars").alias("variance"),
        )
    )
    error = col("prediction") - col("stars")
    squared_error = col("weight") * (error * error + col("variance"))
    matched = splittable_join(
        filter_valid_rows(predictions, "prediction").drop("stars"), truth_stats, PAIR
    )
    return matched.withColumns({"error": error, "squared_error": squared_error})


def _exact_mean(name: str) -> Column:
    """Return a mean that is exact for identical values, so perfect predictions have zero error."""
    return when(F.min(name) == F.max(name), F.min(name)).otherwise(avg(name))


def match_aggregates() -> list[Column]:
    """Return the match_count and rmse aggregate expressions for the output of `matches`."""
    return [
        coalesce(F.sum("weight"), lit(0)).alias("match_count"),
        sqrt(F.sum("squared_error") / F.sum("weight")).alias("rmse"),
    ]


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("weight")) / F.sum("weight")


def evaluate(
    truth: DataFrame, predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the match count and RMSE, overall or grouped by the prediction columns in `by`."""
    return matches(truth, predictions).groupBy(*by).agg(*match_aggregates())


def average_predictions(predictions: DataFrame) -> DataFrame:
    """Average the valid predictions to one row per pair and scorer."""
    valid = filter_valid_rows(predictions, "prediction")
    return valid.groupBy(*PAIR, "scorer").agg(avg("prediction").alias("prediction"))


def compute_error_metrics(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and bias per scorer, including scorers with no matches."""
    errors = (
        matches(truth, predictions, by_stars=True)
        .groupBy("scorer")
        .agg(
            *match_aggregates(),
            _weighted_mean(F.abs("error")).alias("mae"),
            _weighted_mean(col("error")).alias("bias"),
        )
    )
    scorers = predictions.select("scorer").distinct()
    return scorers.join(errors, "scorer", "left").fillna({"match_count": 0})


def compute_coverage(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count invalid, out-of-range, missing, unmatched and duplicate predictions per scorer."""
    expected_pairs = truth.filter(has_ids()).select(*PAIR).distinct()
    valid_prediction = when(has_ids() & is_finite("prediction"), col("prediction"))
    per_pair = predictions.groupBy(*PAIR, "scorer").agg(
        count("*").alias("rows"),
        count(valid_prediction).alias("valid"),
        count_if(~valid_prediction.between(MIN_STARS, MAX_STARS)).alias("out_of_range"),
        (F.min(valid_prediction) < F.max(valid_prediction)).alias("conflicting"),
    )
    flagged = splittable_join(
        per_pair, expected_pairs.withColumn("wanted", lit(True)), PAIR, "left"
    )
    has_prediction = col("valid") > 0
    covered_count = count_if(has_prediction & col("wanted"))
    return flagged.groupBy("scorer").agg(
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("valid")).alias("invalid_rows"),
        F.sum("out_of_range").alias("out_of_range_rows"),
        covered_count.alias("covered_pairs"),
        (expected_pairs.agg(count("*")).scalar() - covered_count).alias(
            "missing_pairs"
        ),
        (count_if(has_prediction) - covered_count).alias("stray_pairs"),
        count_if(col("valid") > 1).alias("repeated_pairs"),
        count_if("conflicting").alias("conflicting_pairs"),
    )


def compute_error_bands(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Bin each scorer's matches and squared error into one-star error bands, keeping empty ones."""
    bands = range(_LAST_ERROR_BAND + 1)
    band = floor(least(F.abs("error"), lit(_LAST_ERROR_BAND)))
    totals = (
        matches(truth, predictions, by_stars=True)
        .groupBy("scorer")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum("squared_error").alias("squared_error"),
            *(
                F.sum(when(band == k, col(name)).otherwise(0)).alias(f"{name}_{k}")
                for k in bands
                for name in ("weight", "squared_error")
            ),
        )
    )
    per_band = unpivot_rows(
        {
            "band": k,
            "match_count": col(f"weight_{k}"),
            "match_share": col(f"weight_{k}") / col("weight"),
            "squared_error_share": try_divide(f"squared_error_{k}", "squared_error"),
        }
        for k in bands
    )
    return totals.select("scorer", per_band)


def rmse_by_activity(
    truth: DataFrame, predictions: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each scorer's RMSE by order of magnitude of the user and business rating counts."""
    matched = matches(truth, predictions)
    band = greatest(*(when(count("*") >= edge, edge) for edge in _ACTIVITY_BANDS))
    for side, key in ENTITY_ID_COLUMNS.items():
        activity = (
            filter_valid_rows(ratings).groupBy(key).agg(band.alias(f"{side}_band"))
        )
        matched = splittable_join(matched, activity, [key], "left").fillna(
            {f"{side}_band": 0}
        )
    return matched.groupBy("scorer", "user_band", "business_band").agg(
        *match_aggregates()
    )


def rmse_by_city(
    truth: DataFrame, predictions: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute each scorer's RMSE per city ('' if unknown) and its ratio to the overall RMSE."""
    with_city = splittable_join(
        matches(truth, predictions),
        businesses.select(BUSINESS, "city"),
        [BUSINESS],
        "left",
    )
    totals = (
        with_city.fillna({"city": ""}).rollup("scorer", "city").agg(*match_aggregates())
    )
    totals = materialize(totals, "city-errors")
    overall = totals.filter(col("city").isNull()).select(
        "scorer", col("rmse").alias("overall")
    )
    cities = splittable_join(
        totals.filter(col("city").isNotNull()), overall, ["scorer"]
    )
    return cities.withColumn("rmse_ratio", try_divide("rmse", "overall")).drop(
        "overall"
    )


def compute_calibration(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute mean predicted and true ratings per scorer and half-star prediction bin."""
    half_stars = (
        floor(2 * clamp(col("prediction")) + 0.5).cast("int").alias("half_stars")
    )
    return (
        matches(truth, predictions)
        .groupBy("scorer", half_stars)
        .agg(
            F.sum("weight").alias("match_count"),
            _weighted_mean(col("prediction")).alias("mean_prediction"),
            _weighted_mean(col("stars")).alias("mean_stars"),
        )
    )


def compare_scorers(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare scorers pairwise, using only the true ratings that both have a prediction for.

    Duplicates are aggregated first, so the self-join sees one row per scorer, pair and star rating.
    """
    errors = matches(truth, average_predictions(predictions), by_stars=True).select(
        *PAIR, "step", "weight", "scorer", F.abs("error").alias("error")
    )
    left, right = (
        errors.withColumnsRenamed({"scorer": f"scorer_{suffix}", "error": suffix})
        for suffix in "ab"
    )
    error_a = col("a")
    error_b = col("b")
    weight = col("weight")
    outcomes = {
        "a_wins": round_for_comparison(error_a) < round_for_comparison(error_b),
        "b_wins": round_for_comparison(error_a) > round_for_comparison(error_b),
        "ties": round_for_comparison(error_a) == round_for_comparison(error_b),
    }
    return (
        left.join(right, [*PAIR, "step", "weight"])
        .filter(col("scorer_a") < col("scorer_b"))
        .groupBy("scorer_a", "scorer_b")
        .agg(
            F.sum("weight").alias("pair_count"),
            sqrt(_weighted_mean(error_a * error_a)).alias("rmse_a"),
            sqrt(_weighted_mean(error_b * error_b)).alias("rmse_b"),
            *(
                F.sum(weight * cond.cast("int")).alias(name)
                for name, cond in outcomes.items()
            ),
        )
    )


def compute_ndcg(truth: DataFrame, predictions: DataFrame, k: int = 10) -> DataFrame:
    """Compute each scorer's mean NDCG@k over users with two or more pairs and positive gain."""
    gains = (
        filter_valid_rows(truth)
        .groupBy(*PAIR)
        .agg(greatest(avg("stars"), lit(0.0)).alias("gain"))
    )
    orderings = unpivot_rows(
        [
            {"ideal": False, "merit": round_for_comparison("prediction")},
            {"ideal": True, "merit": col("gain")},
        ]
    )
    candidates = (
        average_predictions(predictions).join(gains, PAIR).select("*", orderings)
    )
    order = [desc("merit"), BUSINESS]
    top_ranked = top_per_group(candidates, [USER, "scorer", "ideal"], order, max(k, 2))
    discounted_gain = when(col("rank") <= k, col("gain") / log2(col("rank") + 1))
    return (
        top_ranked.groupBy(USER, "scorer")
        .agg(
            F.max("rank").alias("length"),
            F.sum(when(~col("ideal"), discounted_gain)).alias("reached"),
            F.sum(when(col("ideal"), discounted_gain)).alias("possible"),
        )
        .filter((col("length") >= 2) & (col("possible") > 0))
        .groupBy("scorer")
        .agg(
            count("*").alias("user_count"),
            avg(clamp(col("reached") / col("possible"), 0.0, 1.0)).alias("mean_ndcg"),
        )
    )
