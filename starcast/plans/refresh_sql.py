"""DuckDB SQL for the incremental merge queries, each expressed as a full recomputation."""

from starcast.plans.files_sql import (
    INGESTED_RATINGS,
    INGEST_BUSINESS_JSON,
    INGEST_USER_JSON,
    accepted,
)
from starcast.plans.inputs_sql import (
    BUSINESSES,
    VALID_RATINGS,
    USERS,
    cf_scores,
    rmse,
    build_similarity_sql,
)
from starcast.schema import BUSINESS_NUMERIC_FIELDS, USER_NUMERIC_FIELDS

ALL_RATINGS = f"""(
    SELECT rating_id::HUGEINT AS rating_id, user_id, business_id, stars, true AS stored
    FROM {VALID_RATINGS}
    UNION ALL
    SELECT rating_id + (1::HUGEINT << 65), user_id, business_id, stars, false
    FROM {INGESTED_RATINGS}
)"""


def _build_upsert_sql(
    target_sql: str,
    source_sql: str,
    keys: str,
    figures: list[str],
    extra_columns: str = "",
) -> str:
    merged_columns = ", ".join(
        f"if(new.here, new.{name}, old.{name}) AS {name}" for name in figures
    )
    change_condition = " OR ".join(
        f"new.{name} IS DISTINCT FROM old.{name}" for name in figures
    )
    return f"""
    SELECT {keys}, {merged_columns}, {extra_columns}
        CASE WHEN old.here IS NULL THEN 'inserted' WHEN new.here IS NULL THEN 'kept'
            WHEN {change_condition} THEN 'updated' ELSE 'unchanged' END AS action
    FROM (SELECT *, true AS here FROM {target_sql}) old
    FULL JOIN (SELECT *, true AS here FROM {source_sql}) new USING ({keys})
    """


def _build_latest_ratings_sql(ratings_sql: str) -> str:
    return f"""(
        SELECT user_id, business_id, arg_max(stars, rating_id) AS stars FROM {ratings_sql} GROUP BY ALL
    )"""


RATINGS_UPSERT = _build_upsert_sql(
    _build_latest_ratings_sql(VALID_RATINGS),
    _build_latest_ratings_sql(INGESTED_RATINGS),
    "user_id, business_id",
    ["stars"],
    "old.stars AS previous_stars,",
)

USER_PROFILES_UPSERT = _build_upsert_sql(
    USERS, accepted(INGEST_USER_JSON), "user_id", list(USER_NUMERIC_FIELDS)
)

BUSINESS_PROFILES_UPSERT = _build_upsert_sql(
    BUSINESSES,
    accepted(INGEST_BUSINESS_JSON),
    "business_id",
    list(BUSINESS_NUMERIC_FIELDS),
    "name, city,",
)

MEANS_REFRESH = f"""
SELECT side, entity_id,
    count(*) FILTER (stored) AS previous_count, avg(stars) FILTER (stored) AS previous_mean,
    count(*) AS rating_count, avg(stars) AS mean_stars
FROM (
    SELECT unnest(['user', 'business']) AS side, unnest([user_id, business_id]) AS entity_id, *
    FROM {ALL_RATINGS}
)
GROUP BY ALL
"""

SIMILARITY_REFRESH = f"""
SELECT new.*, old.co_raters AS previous_co_raters, old.similarity AS previous_similarity
FROM ({build_similarity_sql(ALL_RATINGS)}) new
LEFT JOIN ({build_similarity_sql()}) old USING (business_a, business_b)
"""

CF_REFRESH_IMPACT = f"""
SELECT old.route AS route_before, new.route AS route_after, count(*) AS pair_count,
    count(*) FILTER (round(abs(new.prediction - old.prediction), 9) > 0.1) AS moved_count,
    {rmse("old.prediction", "old.stars")} AS rmse_before,
    {rmse("new.prediction", "old.stars")} AS rmse_after
FROM {cf_scores()} old JOIN {cf_scores(ALL_RATINGS)} new USING (pair_id)
GROUP BY 1, 2
"""

RATING_VERSIONS_JOB = f"""
WITH files AS (
    SELECT file_name, row_number() OVER (ORDER BY min(line_id))::INT AS from_delivery
    FROM train_lines GROUP BY 1
),
delivered AS (
    SELECT user_id, business_id, from_delivery, file_name, arg_max(stars, rating_id) AS stars
    FROM {INGESTED_RATINGS} JOIN train_lines ON line_id = rating_id JOIN files USING (file_name)
    GROUP BY ALL
    UNION ALL SELECT user_id, business_id, 0, NULL, stars FROM {_build_latest_ratings_sql(VALID_RATINGS)}
),
changes AS (
    FROM delivered
    QUALIFY stars IS DISTINCT FROM
        lag(stars) OVER (PARTITION BY user_id, business_id ORDER BY from_delivery)
)
SELECT user_id, business_id, from_delivery,
    lead(from_delivery) OVER (PARTITION BY user_id, business_id ORDER BY from_delivery)
        AS to_delivery,
    stars, file_name
FROM changes
"""
