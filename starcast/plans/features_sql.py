"""DuckDB reference SQL for the feature tables, feature statistics and drift report."""

from starcast.plans.inputs_sql import BUSINESSES, VALID_RATINGS, USERS

_FEATURE_SOURCES = {
    "user_review_count": "u.review_count",
    "average_stars": "u.average_stars",
    "useful": "u.useful",
    "funny": "u.funny",
    "cool": "u.cool",
    "fans": "u.fans",
    "business_review_count": "b.review_count",
    "business_stars": "b.stars",
}


def _build_features_sql(columns: str, table: str) -> str:
    float_casts = {
        name: f"try_cast({source} AS FLOAT)"
        for name, source in _FEATURE_SOURCES.items()
    }
    return f"""
    SELECT {columns},
        {", ".join(f"if(isfinite({expr}), {expr}, NULL) AS {name}" for name, expr in float_casts.items())},
        u.profile_id IS NULL AS user_missing, b.profile_id IS NULL AS business_missing
    FROM {table} t LEFT JOIN {USERS} u USING (user_id) LEFT JOIN {BUSINESSES} b USING (business_id)
    """


TRAINING_FEATURES = _build_features_sql(
    "rating_id, user_id, business_id, t.stars::FLOAT AS label", VALID_RATINGS
)

SCORING_FEATURES = _build_features_sql("pair_id, user_id, business_id", "holdout_pairs")

RATING_HISTORY_FEATURES = f"""
SELECT rating_id,
    count(*) OVER of_user AS user_prior_count, avg(stars) OVER of_user AS user_prior_mean,
    count(*) OVER of_business AS business_prior_count,
    avg(stars) OVER of_business AS business_prior_mean
FROM (SELECT DISTINCT * FROM {VALID_RATINGS} WHERE rated_at IS NOT NULL)
WINDOW
    of_user AS (PARTITION BY user_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    of_business AS (
        PARTITION BY business_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    )
"""

FEATURE_STATISTICS = f"WITH training AS ({TRAINING_FEATURES})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(x) AS present_count, count(*) - count(x) AS missing_count,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value,
        if(isfinite(corr(x, y)), corr(x, y), NULL) AS label_correlation
    FROM (SELECT {name}::DOUBLE AS x, label::DOUBLE AS y FROM training)
    """ for name in _FEATURE_SOURCES)


def _build_drift_sql(name: str) -> str:
    return f"""(
    WITH ranked AS (
        SELECT {name} AS x, count(*) OVER (ORDER BY {name}) AS reached, count(*) OVER () AS size
        FROM training WHERE {name} IS NOT NULL
    ),
    cuts AS (
        SELECT min(x) AS cut FROM range(1, 10) tenths(k) JOIN ranked ON reached * 10 >= k * size
        GROUP BY k
    ),
    binned AS (
        SELECT trains, if(x IS NULL, -1, (SELECT count(*) FROM cuts WHERE cut < x)) AS bin
        FROM (
            SELECT {name} AS x, true AS trains FROM training
            UNION ALL SELECT {name}, false FROM scoring
        )
    ),
    shares AS (
        SELECT bin, count(*) FILTER (trains) / nullif((SELECT count(*) FROM training), 0) AS p,
            count(*) FILTER (NOT trains) / nullif((SELECT count(*) FROM scoring), 0) AS q
        FROM binned GROUP BY bin
    )
    SELECT '{name}' AS feature, sum((raised_p - raised_q) * ln(raised_p / raised_q)) AS psi,
        sum(p * (bin < 0)::INT) AS train_missing_share,
        sum(q * (bin < 0)::INT) AS score_missing_share
    FROM (
        SELECT *, if(p < 0.0001, 0.0001, p) AS raised_p, if(q < 0.0001, 0.0001, q) AS raised_q
        FROM shares
    )
    )"""


FEATURE_DRIFT = f"""
WITH training AS ({TRAINING_FEATURES}), scoring AS ({SCORING_FEATURES})
{" UNION ALL ".join(map(_build_drift_sql, _FEATURE_SOURCES))}
"""
