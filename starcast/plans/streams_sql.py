"""DuckDB SQL for the expected output of each streaming query after all input is processed."""

from starcast.plans.evaluation_sql import MATCHES
from starcast.plans.files_sql import INGEST_RATINGS_CSV
from starcast.plans.inputs_sql import (
    VALID_RATINGS,
    cf_scores,
    rmse,
    build_similarity_sql,
)
from starcast.plans.ratings_sql import CURRENT_RATINGS, ENTITY_MEANS, GLOBAL_MEAN

STREAM_RATINGS_INGEST = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'ok') AS ok_count,
    count(*) FILTER (status IN ('header', 'blank')) AS skipped_count,
    count(*) FILTER (status IN ('too_few_fields', 'bad_stars')) AS rejected_count,
    avg(stars) AS mean_stars
FROM train_lines JOIN ({INGEST_RATINGS_CSV}) USING (line_id) GROUP BY 1
"""

STREAM_CURRENT_RATINGS = (
    f"SELECT user_id, business_id, rating_id, stars FROM ({CURRENT_RATINGS})"
)

STREAM_RATING_MEANS = f"""
{ENTITY_MEANS}
UNION ALL SELECT 'global', '', rating_count, global_mean FROM ({GLOBAL_MEAN}) WHERE rating_count > 0
"""

STREAM_ITEM_SIMILARITY = build_similarity_sql()

STREAM_WEEKLY_BUSINESS_RATINGS = f"""
SELECT business_id, date_trunc('week', rated_at)::DATE AS week_start,
    count(*) AS rating_count, avg(stars) AS mean_stars
FROM (SELECT DISTINCT * FROM {VALID_RATINGS} WHERE rated_at IS NOT NULL) GROUP BY 1, 2
"""

STREAM_SCORE_PAIRS = f"""
SELECT pair_id, user_id, business_id, route, prediction FROM {cf_scores(threshold=0)}
"""

STREAM_DAILY_RMSE = f"""
SELECT scorer, asked_at::DATE AS asked_on, count(*) AS match_count, {rmse("prediction")} AS rmse
FROM {MATCHES} WHERE asked_at IS NOT NULL GROUP BY 1, 2
"""
