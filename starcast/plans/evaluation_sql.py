"""DuckDB reference SQL for the queries that evaluate and blend external scorers' predictions."""

from starcast.plans.inputs_sql import BUSINESSES, HAS_IDS, cf_scores, rmse
from starcast.plans.ratings_sql import BUSINESS_MEANS, USER_MEANS

MATCHES = """(
    SELECT *, prediction - stars AS error
    FROM holdout_pairs JOIN outside_predictions USING (user_id, business_id)
    WHERE isfinite(stars) AND isfinite(prediction)
)"""

_SCORERS = "(SELECT DISTINCT scorer FROM outside_predictions)"

_MEAN_PREDICTIONS = f"""(
    SELECT scorer, user_id, business_id, avg(prediction) AS value
    FROM outside_predictions WHERE {HAS_IDS} AND isfinite(prediction) GROUP BY ALL
)"""

_BLEND_INPUTS = f"""(
    SELECT pair_id, scorer, route, stars, prediction AS c, value AS m
    FROM {cf_scores()} JOIN {_MEAN_PREDICTIONS} USING (user_id, business_id)
    WHERE isfinite(stars) AND prediction IS NOT NULL
)"""

SCORER_RMSE = f"""
SELECT scorer, count(error) AS match_count, {rmse("prediction")} AS rmse,
    avg(abs(error)) AS mae, avg(error) AS bias
FROM {_SCORERS} LEFT JOIN {MATCHES} USING (scorer) GROUP BY 1
"""

PREDICTION_COVERAGE = f"""
WITH wanted AS (
    SELECT DISTINCT user_id, business_id, true AS asked FROM holdout_pairs WHERE {HAS_IDS}
),
judged AS (
    SELECT *, coalesce({HAS_IDS} AND isfinite(prediction), false) AS valid FROM outside_predictions
),
row_figures AS (
    SELECT scorer, count(*) AS row_count, count(*) FILTER (NOT valid) AS invalid_rows,
        count(*) FILTER (valid AND prediction NOT BETWEEN 1 AND 5) AS out_of_range_rows
    FROM judged GROUP BY 1
),
pairs AS (
    SELECT scorer, user_id, business_id, asked,
        count(*) AS given, count(DISTINCT prediction) AS kinds
    FROM judged LEFT JOIN wanted USING (user_id, business_id) WHERE valid GROUP BY ALL
)
SELECT row_figures.*, count(asked) AS covered_pairs,
    (SELECT count(*) FROM wanted) - count(asked) AS missing_pairs,
    count(given) - count(asked) AS stray_pairs,
    count(*) FILTER (given > 1) AS repeated_pairs, count(*) FILTER (kinds > 1) AS conflicting_pairs
FROM row_figures LEFT JOIN pairs USING (scorer) GROUP BY 1, 2, 3, 4
"""

ERROR_BANDS = f"""
SELECT scorer, band, count(*) FILTER (within) AS match_count, avg(within::INT) AS match_share,
    sum(within::INT * error * error) / nullif(sum(error * error), 0) AS squared_error_share
FROM (
    SELECT *, least(floor(abs(error)), 4) = band AS within
    FROM (SELECT scorer, error, unnest([0, 1, 2, 3, 4]) AS band FROM {MATCHES})
)
GROUP BY 1, 2
"""


def _band(count_expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN {count_expr} >= {edge} THEN {edge}" for edge in (1000, 100, 10, 1)
    )
    return f"CASE {when_clauses} ELSE 0 END"


RMSE_BY_ACTIVITY = f"""
SELECT scorer, {_band("u.rating_count")} AS user_band, {_band("b.rating_count")} AS business_band,
    count(*) AS match_count, {rmse("prediction")} AS rmse
FROM {MATCHES} LEFT JOIN ({USER_MEANS}) u USING (user_id)
LEFT JOIN ({BUSINESS_MEANS}) b USING (business_id)
GROUP BY 1, 2, 3
"""

RMSE_BY_CITY = f"""
WITH cities AS (
    SELECT scorer, coalesce(city, '') AS city, count(*) AS match_count,
        sqrt(avg(error * error)) AS rmse
    FROM {MATCHES} LEFT JOIN {BUSINESSES} USING (business_id) GROUP BY 1, 2
),
everywhere AS (SELECT scorer, {rmse("prediction")} AS overall FROM {MATCHES} GROUP BY 1)
SELECT cities.*, rmse / nullif(overall, 0) AS rmse_ratio FROM cities JOIN everywhere USING (scorer)
"""

SCORER_COMPARISON = f"""
WITH errors AS (
    SELECT pair_id, scorer, pow(value - stars, 2) AS squared, round(abs(value - stars), 9) AS miss
    FROM holdout_pairs JOIN {_MEAN_PREDICTIONS} USING (user_id, business_id) WHERE isfinite(stars)
)
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS pair_count,
    sqrt(avg(a.squared)) AS rmse_a, sqrt(avg(b.squared)) AS rmse_b,
    count(*) FILTER (a.miss < b.miss) AS a_wins, count(*) FILTER (a.miss > b.miss) AS b_wins,
    count(*) FILTER (a.miss = b.miss) AS ties
FROM errors a JOIN errors b USING (pair_id) WHERE a.scorer < b.scorer GROUP BY 1, 2
"""

PREDICTION_CALIBRATION = f"""
SELECT scorer, least(greatest(floor(2 * prediction + 0.5), 2), 10)::INT AS half_stars,
    count(*) AS match_count, avg(prediction) AS mean_prediction, avg(stars) AS mean_stars
FROM {MATCHES} GROUP BY 1, 2
"""

RANKING_QUALITY = f"""
WITH gains AS (
    SELECT user_id, business_id, greatest(avg(stars), 0) AS gain
    FROM holdout_pairs WHERE isfinite(stars) GROUP BY ALL
),
placed AS (
    SELECT scorer, user_id, gain,
        row_number() OVER (listing ORDER BY round(value, 9) DESC, business_id) AS given,
        row_number() OVER (listing ORDER BY gain DESC) AS ideal
    FROM gains JOIN {_MEAN_PREDICTIONS} USING (user_id, business_id)
    WINDOW listing AS (PARTITION BY scorer, user_id)
),
users AS (
    SELECT scorer, sum(gain / log2(given + 1)) FILTER (given <= 10)
        / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
    FROM placed GROUP BY scorer, user_id HAVING count(*) >= 2 AND max(gain) > 0
)
SELECT scorer, count(*) AS user_count, avg(ndcg) AS mean_ndcg FROM users GROUP BY 1
"""

BLEND_PREDICTIONS = f"""
SELECT pair_id, scorer, s.prediction AS cf_prediction, value AS model_prediction,
    if(value IS NULL, s.prediction, 0.1 * s.prediction + 0.9 * value) AS prediction
FROM (SELECT *, unnest((SELECT list(scorer) FROM {_SCORERS})) AS scorer FROM {cf_scores()}) s
LEFT JOIN {_MEAN_PREDICTIONS} USING (scorer, user_id, business_id)
"""

BLEND_WEIGHT_SEARCH = f"""
WITH errors AS (
    SELECT scorer, cf_percent::INT AS cf_percent, count(*) AS pair_count,
        {rmse("cf_percent / 100 * c + (1 - cf_percent / 100) * m")} AS rmse
    FROM (SELECT *, unnest(range(0, 101, 5)) AS cf_percent FROM {_BLEND_INPUTS}) GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY scorer ORDER BY round(rmse, 9), cf_percent) = 1 AS is_best
FROM errors
"""

LEARNED_BLEND_WEIGHTS = f"""
WITH weighed AS (
    SELECT *, if(
        sum(pow(c - m, 2)) FILTER (fits) OVER rule > 1e-12,
        least(greatest(sum((c - m) * (stars - m)) FILTER (fits) OVER rule
            / sum(pow(c - m, 2)) FILTER (fits) OVER rule, 0), 1),
        0.1
    ) AS w
    FROM (SELECT *, pair_id % 2 = 0 AS fits FROM {_BLEND_INPUTS})
    WINDOW rule AS (PARTITION BY scorer, route)
)
SELECT scorer, route, count(*) FILTER (fits) AS fit_count, count(*) FILTER (NOT fits) AS test_count,
    min(w) AS cf_weight, {rmse("if(fits, NULL, w * c + (1 - w) * m)")} AS learned_rmse,
    {rmse("if(fits, NULL, 0.1 * c + 0.9 * m)")} AS fixed_rmse
FROM weighed GROUP BY 1, 2
"""
