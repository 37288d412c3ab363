"""DuckDB SQL fragments shared by several reference queries.

The SQL implements each definition as directly as possible and is not optimised for scale, so it
provides an independent check on the Spark implementation.
"""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"

VALID_RATINGS = f"(SELECT * FROM ratings WHERE {HAS_IDS} AND isfinite(stars))"

USERS = """(
    SELECT * REPLACE (if(isfinite(average_stars), average_stars, NULL) AS average_stars)
    FROM user_profiles WHERE user_id IS NOT NULL
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY user_id)
)"""

BUSINESSES = """(
    SELECT * REPLACE (if(isfinite(stars), stars, NULL) AS stars)
    FROM business_profiles WHERE business_id IS NOT NULL
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY business_id)
)"""


def rmse(prediction: str, label: str = "stars") -> str:
    """Return a SQL expression for the root mean squared error over rows with a finite label."""
    return f"sqrt(avg(if(isfinite({label}), pow({prediction} - {label}, 2), NULL)))"


def clamp(value: str) -> str:
    """Return a SQL expression that clamps a value to the rating scale, preserving nulls."""
    return f"CASE WHEN {value} > 5 THEN 5 WHEN {value} < 1 THEN 1 ELSE {value} END"


def model(ratings_sql: str = VALID_RATINGS, min_support: int = 6) -> str:
    """Return the CTEs that define the neighbourhood model over a set of valid ratings."""
    return f"""
    history AS (SELECT * FROM {ratings_sql}),
    users AS (SELECT user_id, avg(stars) AS u FROM history GROUP BY ALL),
    businesses AS (SELECT business_id, avg(stars) AS b FROM history GROUP BY ALL),
    latest AS (
        SELECT user_id, business_id, arg_max(stars, rating_id) AS stars FROM history GROUP BY ALL
    ),
    centered AS (SELECT *, stars - u AS x FROM latest JOIN users USING (user_id)),
    similarities AS (
        SELECT l.business_id AS business_a, r.business_id AS business_b, count(*) AS co_raters,
            CASE WHEN regr_sxx(r.x, l.x) * regr_syy(r.x, l.x) > 1e-12
                THEN round(regr_sxy(r.x, l.x) / sqrt(regr_sxx(r.x, l.x) * regr_syy(r.x, l.x)), 9)
                ELSE 0 END AS similarity
        FROM centered l JOIN centered r USING (user_id)
        GROUP BY 1, 2 HAVING count(*) >= {min_support}
    )"""


def build_similarity_sql(ratings_sql: str = VALID_RATINGS) -> str:
    """Return a query for item similarities, with one row per unordered business pair."""
    return f"WITH {model(ratings_sql)} SELECT * FROM similarities WHERE business_a <= business_b"


def cf_scores(
    ratings_sql: str = VALID_RATINGS,
    pairs_sql: str = "holdout_pairs",
    threshold: float = 0.1,
    min_support: int = 6,
    min_neighbors: int = 4,
) -> str:
    """Return a subquery that adds route, neighbor_count, prediction and baseline to each pair."""
    return f"""(
    WITH {model(ratings_sql, min_support)},
    asked AS (SELECT * FROM {pairs_sql}),
    candidates AS (
        SELECT p.user_id, p.business_id, latest.stars, coalesce(similarity, 0) AS similarity
        FROM (SELECT DISTINCT user_id, business_id FROM asked JOIN businesses USING (business_id)) p
        JOIN latest USING (user_id)
        LEFT JOIN similarities ON business_a = p.business_id AND business_b = latest.business_id
    ),
    evidence AS (
        SELECT user_id, business_id, count(*) AS neighbors,
            sum(similarity * stars) AS total, sum(abs(similarity)) AS weight
        FROM candidates WHERE similarity > {threshold}::DOUBLE GROUP BY ALL
    ),
    known AS (
        SELECT asked.*, u, b, (SELECT avg(b) FROM businesses) AS g,
            coalesce(neighbors, 0) AS neighbor_count, total, weight
        FROM asked LEFT JOIN users USING (user_id) LEFT JOIN businesses USING (business_id)
        LEFT JOIN evidence USING (user_id, business_id)
    )
    SELECT *,
        CASE WHEN u IS NULL THEN 'cold_user' WHEN b IS NULL THEN 'cold_item'
            WHEN neighbor_count < {min_neighbors} OR weight = 0 THEN 'baseline'
            ELSE 'weighted' END AS route,
        CASE WHEN u IS NULL THEN coalesce(b, g) WHEN b IS NULL THEN u
            ELSE {clamp("u + b - g")} END AS baseline,
        if(route = 'weighted', {clamp("total / weight")}, baseline) AS prediction
    FROM known
    )"""
