"""The eight profile features used by the gradient-boosted trees, and feature reports."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    inline,
    least,
    lit,
    ln,
    max_by,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from starcast.functions.numeric import finite_or_null
from starcast.functions.reshape import unpivot_rows
from starcast.operators.ratings import rating_aggregates, filter_valid_rows
from starcast.operators.skew import running_totals, splittable_join
from starcast.schema import PAIR, ENTITY_ID_COLUMNS
from starcast.session import run_in_parallel
from starcast.sources.scratch import materialize

# Maps each feature to its source profile column, in model input order.
_FEATURE_SOURCES = {
    "user": {
        "user_review_count": "review_count",
        "average_stars": "average_stars",
        "useful": "useful",
        "funny": "funny",
        "cool": "cool",
        "fans": "fans",
    },
    "business": {"business_review_count": "review_count", "business_stars": "stars"},
}
FEATURES = [feature for side in _FEATURE_SOURCES.values() for feature in side]
SIDE_FEATURES = {side: list(features) for side, features in _FEATURE_SOURCES.items()}

# The population stability index (PSI) uses decile bins, with a floor on each bin's share.
_DRIFT_BINS = 10
_MIN_BIN_SHARE = 0.0001


def get_latest_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """Return the latest exported profile for each id, replacing non-finite values with null."""
    columns = [
        max_by(finite_or_null(name) if dtype == "double" else name, "profile_id").alias(
            name
        )
        for name, dtype in profiles.dtypes
        if name not in (key, "profile_id")
    ]
    return profiles.filter(col(key).isNotNull()).groupBy(key).agg(*columns)


def with_features(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Add the features as 32-bit floats, and missing-profile flags, to every row of `pairs`.

    `users` and `businesses` must have one profile per id. Missing features are null.
    """
    enriched = with_side_features(
        with_side_features(pairs, users, "user"), businesses, "business"
    )
    missing_flags = [f"{side}_missing" for side in ENTITY_ID_COLUMNS]
    return enriched.fillna(True, missing_flags).select(
        *pairs.columns, *FEATURES, *missing_flags
    )


def with_side_features(df: DataFrame, profiles: DataFrame, side: str) -> DataFrame:
    """Add the 'user' or 'business' features and a missing-profile flag (false if matched, else null)."""
    features = [
        finite_or_null(col(source).cast("float")).alias(feature)
        for feature, source in _FEATURE_SOURCES[side].items()
    ]
    profiles = profiles.select(
        ENTITY_ID_COLUMNS[side], *features, lit(False).alias(f"{side}_missing")
    )
    return splittable_join(df, profiles, [ENTITY_ID_COLUMNS[side]], "left")


def build_training_features(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return every valid rating with its features, using its stars as the `label`."""
    return with_features(build_training_labels(ratings), users, businesses)


def build_training_labels(ratings: DataFrame) -> DataFrame:
    """Return the rows of `build_training_features` without the features."""
    return filter_valid_rows(ratings).select(
        "rating_id", *PAIR, col("stars").cast("float").alias("label")
    )


def build_history_features(ratings: DataFrame) -> DataFrame:
    """For each rating, compute the count and mean of its user's and business's strictly earlier ratings."""
    timed = filter_valid_rows(ratings).filter(col("rated_at").isNotNull())
    timed = materialize(
        timed.select("rating_id", *PAIR, "stars", "rated_at").distinct(), "timed"
    )
    prior_stats = run_in_parallel(
        timed.sparkSession,
        *(partial(_compute_prior_stats, timed, side) for side in ENTITY_ID_COLUMNS),
    )
    for key, side_stats in zip(ENTITY_ID_COLUMNS.values(), prior_stats):
        timed = splittable_join(timed, side_stats, [key, "rated_at"], "left")
    feature_names = [
        f"{side}_prior_{stat}"
        for side in ENTITY_ID_COLUMNS
        for stat in ("count", "mean")
    ]
    return timed.select("rating_id", *feature_names)


def _compute_prior_stats(timed: DataFrame, side: str) -> DataFrame:
    """Compute the count and mean of strictly earlier ratings for each id and rating timestamp."""
    key = ENTITY_ID_COLUMNS[side]
    totals_by_timestamp = timed.groupBy(key, "rated_at").agg(*rating_aggregates())
    sum_columns = {"earlier_count": col("rating_count"), "earlier_sum": col("star_sum")}
    return running_totals(totals_by_timestamp, [key], ["rated_at"], sum_columns).select(
        key,
        "rated_at",
        col("earlier_count").alias(f"{side}_prior_count"),
        try_divide("earlier_sum", "earlier_count").alias(f"{side}_prior_mean"),
    )


def compute_feature_statistics(training: DataFrame) -> DataFrame:
    """Compute each feature's null count, summary statistics and label correlation in one pass."""
    summaries = array(*(_summarize_feature(feature) for feature in FEATURES))
    return training.agg(summaries.alias("summaries")).select(inline("summaries"))


def _summarize_feature(feature: str) -> Column:
    value = col(feature).cast("double")
    label = when(value.isNotNull(), col("label").cast("double"))
    both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    return struct(
        lit(feature).alias("feature"),
        count(value).alias("present_count"),
        (count("*") - count(value)).alias("missing_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        stddev_pop(value).alias("std_value"),
        when(both_vary, correlation).alias("label_correlation"),
    )


def estimate_feature_percentiles(
    training: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate percentiles 1 to 99 of each feature, to within a rank error of 1 / `accuracy`."""
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    sketches = (
        struct(
            lit(feature).alias("feature"),
            count(feature).alias("present_count"),
            percentile_approx(
                col(feature).cast("double"), probabilities, accuracy
            ).alias("estimates"),
        )
        for feature in FEATURES
    )
    return (
        training.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            "feature",
            (col("place") + 1).alias("percentile"),
            "present_count",
            "estimate",
        )
    )


def compute_feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compute each feature's population stability index over exact training deciles and a null bin."""
    feature_window = Window.partitionBy("feature")
    bin_shares = _count_by_decile(training, scoring).withColumns(
        {
            dataset: try_divide(dataset, F.sum(dataset).over(feature_window))
            for dataset in ("train", "score")
        }
    )
    p, q = (
        when(col(dataset).isNotNull(), greatest(dataset, lit(_MIN_BIN_SHARE)))
        for dataset in ("train", "score")
    )
    is_null_bin = col("bin").isNull().cast("int")
    drift = bin_shares.groupBy("feature").agg(
        F.sum((p - q) * ln(p / q)).alias("psi"),
        F.sum(is_null_bin * col("train")).alias("train_missing_share"),
        F.sum(is_null_bin * col("score")).alias("score_missing_share"),
    )
    feature_names = training.sparkSession.tvf.explode(lit(FEATURES)).toDF("feature")
    return feature_names.join(drift, "feature", "left")


def _count_by_decile(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Count the `train` and `score` rows per feature and bin.

    A value is above the k-th decile exactly when at least k tenths of the training values are below
    it, so a running count over the distinct values assigns bins without computing their boundaries.
    """
    combined = training.select(*FEATURES, lit(True).alias("in_training")).unionByName(
        scoring.select(*FEATURES, lit(False).alias("in_training"))
    )
    unpivoted_features = unpivot_rows(
        {"feature": feature, "value": col(feature)} for feature in FEATURES
    )
    in_training = col("in_training")
    counts = (
        combined.select(in_training, unpivoted_features)
        .groupBy("feature", "value")
        .agg(
            count_if(in_training).alias("train"), count_if(~in_training).alias("score")
        )
    )
    has_value = col("value").isNotNull()
    non_null_train_count = when(has_value, col("train"))
    counts = running_totals(
        counts, ["feature"], ["value"], {"below": non_null_train_count}
    )
    train_sizes = counts.groupBy("feature").agg(
        greatest(F.sum(non_null_train_count), lit(1)).alias("size")
    )
    decile = least(expr(f"{_DRIFT_BINS} * below div size"), lit(_DRIFT_BINS - 1))
    return (
        counts.join(broadcast(train_sizes), "feature")
        .groupBy("feature", when(has_value, decile).alias("bin"))
        .agg(F.sum("train").alias("train"), F.sum("score").alias("score"))
    )
