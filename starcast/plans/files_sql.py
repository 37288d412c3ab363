"""DuckDB reference SQL for the file-based jobs."""

from starcast.plans.inputs_sql import cf_scores, rmse
from starcast.schema import BUSINESS_NUMERIC_FIELDS, USER_NUMERIC_FIELDS


def _parse_number_sql(expr: str) -> str:
    is_numeric = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def _field_by_name_sql(name: str) -> str:
    return f"fields[list_position(string_split(header, ','), '{name}')]"


def _build_csv_ingest_sql(
    table: str, column_exprs: dict[str, str], rejection_clauses: str
) -> str:
    return f"""
    WITH split AS (
        SELECT *, string_split(line, ',') AS fields,
            first(line) OVER (PARTITION BY file_name ORDER BY line_id) AS header
        FROM {table}
    ),
    judged AS (
        SELECT line_id, {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())},
            CASE WHEN line = header THEN 'header' WHEN line = '' THEN 'blank'
                {rejection_clauses} ELSE 'ok' END AS status
        FROM split
    )
    SELECT line_id, status,
        {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in column_exprs)}
    FROM judged
    """


def _build_header_csv_ingest_sql(table: str, number: str) -> str:
    id_exprs = {name: _field_by_name_sql(name) for name in ("user_id", "business_id")}
    rejection_clauses = f"""
        WHEN user_id IS NULL OR business_id IS NULL OR {_field_by_name_sql(number)} IS NULL THEN 'missing_field'
        WHEN {number} IS NULL THEN 'bad_number'"""
    return _build_csv_ingest_sql(
        table,
        id_exprs | {number: _parse_number_sql(_field_by_name_sql(number))},
        rejection_clauses,
    )


def _build_json_ingest_sql(table: str, key: str, figures: dict[str, str]) -> str:
    allowed_json_types = {
        "bigint": "('BIGINT', 'UBIGINT')",
        "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    }
    numeric_columns = ", ".join(
        f"""if({key} IS NOT NULL AND json_type(record, '$.{name}') IN {allowed_json_types[data_type]},
            try_cast(json_extract_string(record, '$.{name}') AS {data_type}), NULL) AS {name}"""
        for name, data_type in figures.items()
    )
    return f"""
    WITH parsed AS (SELECT line_id, try_cast(nullif(line, '') AS JSON) AS record FROM {table}),
    named AS (
        SELECT *, if(json_type(record, '$.{key}') = 'VARCHAR',
            json_extract_string(record, '$.{key}'), NULL) AS {key}
        FROM parsed
    )
    SELECT line_id,
        CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN {key} IS NULL THEN 'no_id'
            WHEN line_id < max(line_id) OVER (PARTITION BY {key}) THEN 'superseded'
            ELSE 'ok' END AS status,
        {key}, {numeric_columns}
    FROM named
    """


def accepted(ingest_sql: str) -> str:
    """Return a subquery that selects the accepted lines from one of the ingest queries below."""
    return f"(SELECT * EXCLUDE (status) FROM ({ingest_sql}) WHERE status = 'ok')"


_POSITIONAL_ID_FIELDS = {"user_id": "fields[1]", "business_id": "fields[2]"}

INGEST_RATINGS_CSV = _build_csv_ingest_sql(
    "train_lines",
    _POSITIONAL_ID_FIELDS | {"stars": _parse_number_sql("fields[3]")},
    "WHEN len(fields) < 3 THEN 'too_few_fields' WHEN stars IS NULL THEN 'bad_stars'",
)

INGEST_PAIRS_CSV = _build_csv_ingest_sql(
    "pair_lines",
    _POSITIONAL_ID_FIELDS | {"stars": _parse_number_sql(_field_by_name_sql("stars"))},
    "WHEN len(fields) < 2 THEN 'too_few_fields'",
)

INGEST_PREDICTIONS_CSV = _build_header_csv_ingest_sql("prediction_lines", "prediction")

INGEST_USER_JSON = _build_json_ingest_sql("user_lines", "user_id", USER_NUMERIC_FIELDS)

INGEST_BUSINESS_JSON = _build_json_ingest_sql(
    "business_lines", "business_id", BUSINESS_NUMERIC_FIELDS
)

INGESTED_RATINGS = (
    f"(SELECT * RENAME (line_id AS rating_id) FROM {accepted(INGEST_RATINGS_CSV)})"
)

INGESTED_PAIRS = accepted(INGEST_PAIRS_CSV)

ITEM_CF_JOB = f"""
SELECT line_id, user_id, business_id, prediction
FROM {cf_scores(INGESTED_RATINGS, INGESTED_PAIRS, threshold=0)}
"""

RMSE_EVALUATION_JOB = f"""
SELECT count(*) AS match_count, {rmse("prediction")} AS rmse
FROM {accepted(_build_header_csv_ingest_sql("pair_lines", "stars"))}
JOIN {accepted(INGEST_PREDICTIONS_CSV)} USING (user_id, business_id)
"""
