"""DuckDB SQL for the similarity, neighbourhood prediction and recommendation queries."""

from starcast.plans.inputs_sql import (
    BUSINESSES,
    HAS_IDS,
    VALID_RATINGS,
    cf_scores,
    clamp,
    model,
    rmse,
    build_similarity_sql,
)
from starcast.plans.ratings_sql import BUSINESS_MEANS, CURRENT_RATINGS

CO_RATER_SUPPORT = f"""
WITH {model(min_support=1)}
SELECT co_raters, count(*) AS pair_count,
    (sum(count(*)) OVER (ORDER BY co_raters DESC))::BIGINT AS pairs_at_least
FROM similarities WHERE business_a < business_b GROUP BY 1
"""

ITEM_SIMILARITY = build_similarity_sql()

REQUESTED_SIMILARITIES = f"""
SELECT * FROM ({ITEM_SIMILARITY})
WHERE business_a IN (SELECT business_id FROM holdout_pairs)
    OR business_b IN (SELECT business_id FROM holdout_pairs)
"""

TOP_SIMILAR_BUSINESSES = f"""
WITH {model()}
SELECT business_a AS business_id,
    (row_number() OVER (
        PARTITION BY business_a ORDER BY similarity DESC, co_raters DESC, business_b
    ))::INT AS rank,
    business_b AS neighbor_id, similarity, co_raters
FROM similarities WHERE business_a <> business_b AND similarity > 0.1
QUALIFY rank <= 10
"""

APPROX_SHARED_AUDIENCES = f"""
WITH {model()}, audiences AS ({BUSINESS_MEANS})
SELECT business_a, business_b, co_raters,
    co_raters / (a.rater_count + b.rater_count - co_raters) AS jaccard
FROM similarities
JOIN audiences a ON a.business_id = business_a JOIN audiences b ON b.business_id = business_b
WHERE business_a < business_b AND jaccard >= 0.2
"""

ITEM_CF_SCORES = f"""
SELECT pair_id, user_id, business_id, route, neighbor_count, prediction FROM {cf_scores()}
"""

PAIR_NEIGHBORS = f"""
WITH {model()}
SELECT p.user_id, p.business_id, business_b AS neighbor_id, co_raters, similarity, stars,
    similarity / sum(similarity) OVER pair AS weight, count(*) OVER pair >= 4 AS used
FROM (SELECT DISTINCT user_id, business_id FROM holdout_pairs) p
JOIN latest USING (user_id)
JOIN similarities ON business_a = p.business_id AND business_b = latest.business_id
WHERE similarity > 0.1
WINDOW pair AS (PARTITION BY p.user_id, p.business_id)
"""

BASELINE_PREDICTIONS = f"""
SELECT pair_id, user_id, business_id, replace(route, 'weighted', 'baseline') AS route,
    baseline AS prediction
FROM {cf_scores()}
"""

COLD_START_PAIRS = f"""
SELECT pair_id, user_id, business_id,
    CASE WHEN u IS NULL AND b IS NULL THEN 'both' WHEN u IS NULL THEN 'user' ELSE 'business' END
        AS unknown_side,
    prediction,
    EXISTS (FROM user_profiles p WHERE p.user_id = s.user_id) AS has_user_profile,
    EXISTS (FROM business_profiles p WHERE p.business_id = s.business_id) AS has_business_profile
FROM {cf_scores()} s WHERE u IS NULL OR b IS NULL
"""

TOP_RECOMMENDATIONS = f"""
WITH {model()},
candidates AS (
    SELECT user_id, business_b AS business_id, count(*) AS neighbor_count,
        round({clamp("sum(similarity * stars) / sum(similarity)")}, 9) AS prediction
    FROM latest JOIN similarities ON business_a = latest.business_id
    WHERE similarity > 0.1 GROUP BY 1, 2 HAVING count(*) >= 4
)
SELECT user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY prediction DESC, neighbor_count DESC, business_id
    ))::INT AS rank,
    business_id, prediction, neighbor_count
FROM candidates ANTI JOIN latest USING (user_id, business_id)
QUALIFY rank <= 10
"""

RECOMMENDATION_EXPOSURE = f"""
SELECT business_id, rater_count, count(rank) AS list_count,
    count(*) FILTER (rank = 1) AS first_count, avg(prediction) AS mean_prediction
FROM ({BUSINESS_MEANS}) LEFT JOIN ({TOP_RECOMMENDATIONS}) USING (business_id) GROUP BY 1, 2
"""

COLD_START_TOP_BUSINESSES = f"""
WITH entries AS (
    SELECT DISTINCT city, unnest(categories) AS category, business_id, name,
        round(mean_stars, 9) AS prediction, rater_count
    FROM ({BUSINESS_MEANS}) JOIN {BUSINESSES} USING (business_id)
    WHERE rater_count >= 6 AND city IS NOT NULL
)
SELECT city, category,
    (row_number() OVER (
        PARTITION BY city, category ORDER BY prediction DESC, rater_count DESC, business_id
    ))::INT AS rank,
    business_id, name, prediction, rater_count
FROM entries WHERE category IS NOT NULL
QUALIFY rank <= 10
"""

RECOMMENDATION_HIT_RATE = f"""
WITH liked AS (
    SELECT DISTINCT user_id, business_id, rank
    FROM holdout_pairs ANTI JOIN ({CURRENT_RATINGS}) USING (user_id, business_id)
    LEFT JOIN ({TOP_RECOMMENDATIONS}) USING (user_id, business_id)
    WHERE {HAS_IDS} AND isfinite(stars) AND stars >= 4
)
SELECT k::INT AS cutoff, count(DISTINCT user_id) AS user_count, count(user_id) AS liked_count,
    count(*) FILTER (rank <= k) AS hit_count,
    count(DISTINCT user_id) FILTER (rank <= k) AS hit_users,
    hit_users / nullif(user_count, 0) AS hit_rate, hit_count / nullif(liked_count, 0) AS recall
FROM range(1, 11) cutoffs(k) LEFT JOIN liked ON true GROUP BY k
"""

_ROUTE_METRICS = f"""
    count(*) AS pair_count, count(*) FILTER (isfinite(stars)) AS labelled_count,
    {rmse("prediction")} AS cf_rmse, {rmse("baseline")} AS baseline_rmse
"""

RMSE_BY_ROUTE = f"""
WITH scores AS {cf_scores()}
SELECT route, {_ROUTE_METRICS} FROM scores GROUP BY 1
UNION ALL SELECT 'all', {_ROUTE_METRICS} FROM scores
"""

CF_PARAMETER_SWEEP = f"""
WITH {model(min_support=3)},
filters AS (
    SELECT threshold, unnest([3, 6, 12]) AS min_support
    FROM (SELECT unnest([-0.1, 0, 0.1, 0.3]::DOUBLE[]) AS threshold)
),
asked AS (
    SELECT pair_id, user_id, business_id, stars, u + b IS NOT NULL AS known,
        coalesce({clamp("u + b - g")}, u, b, g) AS baseline
    FROM (SELECT *, (SELECT avg(b) FROM businesses) AS g FROM holdout_pairs)
    LEFT JOIN users USING (user_id) LEFT JOIN businesses USING (business_id)
),
evidence AS (
    SELECT pair_id, threshold, min_support, count(*) AS neighbors,
        sum(if(co_raters >= min_support, similarity, 0) * latest.stars) AS total,
        sum(if(co_raters >= min_support, abs(similarity), 0)) AS weight
    FROM asked JOIN latest USING (user_id)
    LEFT JOIN similarities ON business_a = asked.business_id AND business_b = latest.business_id
    JOIN filters ON if(co_raters >= min_support, similarity, 0) > threshold
    GROUP BY 1, 2, 3
),
scores AS (
    SELECT *, coalesce(neighbors >= min_neighbors AND weight > 0, false) AS weighted
    FROM (SELECT *, unnest([2, 4, 8]) AS min_neighbors FROM filters)
    LEFT JOIN asked ON isfinite(stars) LEFT JOIN evidence USING (pair_id, threshold, min_support)
)
SELECT threshold, min_support, min_neighbors, count(pair_id) AS pair_count,
    count(*) FILTER (weighted) AS weighted_count,
    count(*) FILTER (known AND NOT weighted) AS baseline_count,
    {rmse(f"if(weighted, {clamp('total / weight')}, baseline)")} AS rmse
FROM scores GROUP BY 1, 2, 3
"""


def _build_fold_sql(number: int) -> str:
    test_sql = (
        f"(SELECT * FROM ({CURRENT_RATINGS}) WHERE (rating_id % 5 + 5) % 5 = {number})"
    )
    train_sql = f"(SELECT * FROM {VALID_RATINGS} ANTI JOIN {test_sql} USING (user_id, business_id))"
    return f"""
    SELECT {number} AS fold, (SELECT count(*) FROM {train_sql}) AS train_count,
        count(*) AS test_count, count(*) FILTER (route = 'weighted') AS weighted_count,
        {rmse("prediction")} AS cf_rmse, {rmse("baseline")} AS baseline_rmse
    FROM {cf_scores(train_sql, test_sql)}
    """


CF_CROSS_VALIDATION = " UNION ALL ".join(map(_build_fold_sql, range(5)))

BASELINE_BACKTEST = f"""
WITH timed AS (
    SELECT *, date_trunc('month', rated_at)::DATE AS month_start
    FROM {VALID_RATINGS} WHERE rated_at IS NOT NULL
),
past AS (
    SELECT m.month_start, user_id, business_id, stars
    FROM (SELECT DISTINCT month_start FROM timed) m JOIN timed ON timed.month_start < m.month_start
),
users AS (SELECT month_start, user_id, avg(stars) AS u FROM past GROUP BY ALL),
businesses AS (SELECT month_start, business_id, avg(stars) AS b FROM past GROUP BY ALL),
overall AS (SELECT month_start, avg(b) AS g FROM businesses GROUP BY ALL)
SELECT month_start, count(*) AS rating_count,
    count(*) - count(u) AS cold_user_count, count(*) - count(b) AS cold_business_count,
    {rmse(f"coalesce({clamp('u + b - g')}, u, b, g)")} AS rmse
FROM timed LEFT JOIN users USING (month_start, user_id)
LEFT JOIN businesses USING (month_start, business_id) LEFT JOIN overall USING (month_start)
GROUP BY 1
"""
