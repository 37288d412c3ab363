"""DuckDB SQL for the rating history queries."""

from starcast.plans.inputs_sql import BUSINESSES, HAS_IDS, VALID_RATINGS, USERS, model

ENTITY_MEANS = f"""
SELECT 'user' AS side, user_id AS entity_id, count(*) AS rating_count, avg(stars) AS mean_stars
FROM {VALID_RATINGS} GROUP BY user_id
UNION ALL
SELECT 'business', business_id, count(*), avg(stars) FROM {VALID_RATINGS} GROUP BY business_id
"""

RATINGS_QUALITY_REPORT = f"""
SELECT 'total' AS check_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'null_id', count(*) FROM ratings WHERE NOT ({HAS_IDS})
UNION ALL SELECT 'odd_id', count(*) FROM ratings
    WHERE regexp_matches(user_id, '^$|^ | $') OR regexp_matches(business_id, '^$|^ | $')
UNION ALL SELECT 'bad_stars', count(*) FROM ratings WHERE stars IS NULL OR NOT isfinite(stars)
UNION ALL SELECT 'out_of_range', count(*) FROM ratings
    WHERE isfinite(stars) AND stars NOT BETWEEN 1 AND 5
UNION ALL SELECT 'resent', count(*) - count(DISTINCT rating_id) FROM ratings
UNION ALL SELECT 'rated_again', count(DISTINCT rating_id) - count(DISTINCT (user_id, business_id))
    FROM {VALID_RATINGS}
UNION ALL SELECT 'no_user_profile', count(*) FROM {VALID_RATINGS} ANTI JOIN user_profiles USING (user_id)
UNION ALL SELECT 'no_business_profile', count(*)
    FROM {VALID_RATINGS} ANTI JOIN business_profiles USING (business_id)
"""

PROFILE_CONSISTENCY = f"""
WITH profiles AS (
    SELECT 'user' AS side, user_id AS entity_id, profile_id,
        review_count AS profile_count, average_stars AS profile_mean
    FROM {USERS}
    UNION ALL SELECT 'business', business_id, profile_id, review_count, stars FROM {BUSINESSES}
)
SELECT side, entity_id, profile_count, profile_mean,
    coalesce(held.rating_count, 0) AS rating_count, mean_stars AS rating_mean,
    CASE WHEN profile_id IS NULL THEN 'no_profile' WHEN mean_stars IS NULL THEN 'no_ratings'
        WHEN profile_count IS NULL OR profile_mean IS NULL THEN 'incomplete'
        WHEN profile_count < held.rating_count THEN 'stale' ELSE 'ok' END AS status
FROM profiles FULL JOIN ({ENTITY_MEANS}) held USING (side, entity_id)
"""

CURRENT_RATINGS = f"""
SELECT user_id, business_id, max(r.rating_id) AS rating_id, arg_max(r.stars, r.rating_id) AS stars,
    count(*) AS rating_count
FROM {VALID_RATINGS} r GROUP BY 1, 2
"""

USER_MEANS = f"""
SELECT user_id, count(*) AS rating_count, count(DISTINCT business_id) AS business_count,
    avg(stars) AS mean_stars
FROM {VALID_RATINGS} GROUP BY 1
"""

BUSINESS_MEANS = f"""
SELECT business_id, count(*) AS rating_count, count(DISTINCT user_id) AS rater_count,
    avg(stars) AS mean_stars
FROM {VALID_RATINGS} GROUP BY 1
"""

GLOBAL_MEAN = f"""
SELECT (SELECT avg(mean_stars) FROM ({BUSINESS_MEANS})) AS global_mean, avg(stars) AS rating_mean,
    count(DISTINCT business_id) AS business_count, count(*) AS rating_count
FROM {VALID_RATINGS}
"""

CENTERED_RATINGS = f"""
WITH {model()} SELECT user_id, business_id, stars, u AS user_mean, x AS centered FROM centered
"""

USER_RATING_LISTS = f"""
SELECT user_id, count(*) AS business_count, list(business_id ORDER BY business_id) AS business_ids,
    list(stars ORDER BY business_id) AS stars
FROM ({CURRENT_RATINGS}) GROUP BY 1
"""

USER_RATING_PAGES = f"""
SELECT user_id, ((place - 1) // 100 + 1)::INT AS page, count(*)::INT AS business_count,
    list(business_id ORDER BY place) AS business_ids, list(stars ORDER BY place) AS stars
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY business_id) AS place
    FROM ({CURRENT_RATINGS})
)
GROUP BY 1, 2
"""

BUSINESS_RATING_LISTS = f"""
SELECT business_id, ((place - 1) // 1000 + 1)::INT AS page, count(*)::INT AS rater_count,
    list(user_id ORDER BY place) AS user_ids, list(stars ORDER BY place) AS stars,
    list(centered ORDER BY place) AS centered
FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) AS place
    FROM ({CENTERED_RATINGS})
)
GROUP BY 1, 2
"""

_BIAS_ITERATION_CTES = ", ".join(f"""
    businesses_{iteration} AS MATERIALIZED (
        SELECT business_id, count(*) AS rating_count, sum(surplus - u.bias) / (count(*) + 5) AS bias
        FROM surpluses JOIN users_{iteration - 1} u USING (user_id) GROUP BY 1
    ),
    users_{iteration} AS MATERIALIZED (
        SELECT user_id, count(*) AS rating_count, sum(surplus - b.bias) / (count(*) + 5) AS bias
        FROM surpluses JOIN businesses_{iteration} b USING (business_id) GROUP BY 1
    )""" for iteration in range(1, 11))

FITTED_BIASES = f"""
WITH surpluses AS MATERIALIZED (
    SELECT user_id, business_id, stars - (SELECT global_mean FROM ({GLOBAL_MEAN})) AS surplus
    FROM {VALID_RATINGS}
),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM surpluses),
{_BIAS_ITERATION_CTES}
SELECT 'user' AS side, user_id AS entity_id, rating_count, bias FROM users_10
UNION ALL SELECT 'business', * FROM businesses_10
"""

RATING_REVISIONS = f"""
WITH revised AS (
    SELECT first(stars ORDER BY rating_id) AS first_stars, last(stars ORDER BY rating_id) AS stars
    FROM {VALID_RATINGS} GROUP BY user_id, business_id HAVING count(DISTINCT rating_id) > 1
)
SELECT first_stars, count(*) AS pair_count, count(*) FILTER (stars > first_stars) AS raised_count,
    count(*) FILTER (stars < first_stars) AS lowered_count, avg(stars) AS mean_last_stars,
    sqrt(avg(pow(stars - first_stars, 2)) / 2) AS noise_rmse
FROM revised GROUP BY 1
"""
