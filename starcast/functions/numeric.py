"""Numeric column expressions for ratings, error metrics and correlations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    when,
)

# Bounds of the rating scale.
MIN_STARS = 1.0
MAX_STARS = 5.0

# A sum of squares, or a product of two, at or below this tolerance is treated as zero variance.
EPSILON = 1e-12


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a number is not NaN or infinite, using range predicates for Parquet pushdown."""
    return (_to_column(value) > -math.inf) & (_to_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), _to_column(value))


def clamp(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clamp a value to a range, by default the rating scale. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimals so that summation order does not affect comparisons or rankings."""
    return F.round(value, 9)


def rmse(prediction: Column | str, label: Column | str = "stars") -> Column:
    """Compute the root mean squared error over rows with a prediction and a finite label."""
    error = _to_column(prediction) - finite_or_null(label)
    return sqrt(avg(error * error))


def co_moments(x: Column, y: Column) -> Column:
    """Aggregate observations into a count, means, and centred sums of squares and products."""
    count = F.count("*").cast("double")
    return _build_moments_struct(
        count, avg(x), avg(y), regr_sxx(y, x), regr_syy(y, x), regr_sxy(y, x)
    )


def merged_moments(moments: Column) -> Column:
    """Merge the partial `co_moments` of a small number of disjoint sets of observations."""
    return aggregate(
        collect_list(moments), _build_moments_struct(*[lit(0.0)] * 6), _merge_moments
    )


def update_co_moments(moments: Column, x: Column, y: Column) -> Column:
    """Update `co_moments` with one new observation."""
    return _merge_moments(
        moments, _build_moments_struct(lit(1.0), x, y, *[lit(0.0)] * 3)
    )


def pearson(moments: Column) -> Column:
    """Compute the Pearson correlation from `co_moments`, or 0 if either variance is zero."""
    sum_sq_product = moments["xx"] * moments["yy"]
    has_variance = (sum_sq_product > EPSILON) & is_finite(sum_sq_product)
    return when(
        has_variance, clamp(moments["xy"] / sqrt(sum_sq_product), -1.0, 1.0)
    ).otherwise(0.0)


def _build_moments_struct(*values: Column) -> Column:
    names = ("count", "x", "y", "xx", "yy", "xy")
    return struct(
        *(value.alias(name) for name, value in zip(names, values, strict=True))
    )


def _merge_moments(first: Column, second: Column) -> Column:
    """Merge moments using Chan, Golub and LeVeque (1979), avoiding catastrophic cancellation."""
    count = first["count"] + second["count"]
    second_fraction = second["count"] / count
    weight = first["count"] * second_fraction
    delta_x = second["x"] - first["x"]
    delta_y = second["y"] - first["y"]
    return _build_moments_struct(
        count,
        first["x"] + second_fraction * delta_x,
        first["y"] + second_fraction * delta_y,
        first["xx"] + second["xx"] + weight * delta_x * delta_x,
        first["yy"] + second["yy"] + weight * delta_y * delta_y,
        first["xy"] + second["xy"] + weight * delta_x * delta_y,
    )
