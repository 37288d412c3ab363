"""Column names and table schemas shared by the whole library."""

USER = "user_id"
BUSINESS = "business_id"
PAIR = [USER, BUSINESS]

# Reports that combine users and businesses store the entity type in a `side` column.
ENTITY_ID_COLUMNS = {"user": USER, "business": BUSINESS}
ENTITY_KEY = ["side", "entity_id"]

# Numeric profile fields used as features by the boosted trees, with their data types.
USER_NUMERIC_FIELDS = {
    "review_count": "bigint",
    "average_stars": "double",
    "useful": "bigint",
    "funny": "bigint",
    "cool": "bigint",
    "fans": "bigint",
}
BUSINESS_NUMERIC_FIELDS = {"review_count": "bigint", "stars": "double"}


def to_ddl(columns: dict[str, str]) -> str:
    """Format a mapping of column names to data types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


PAIR_DDL = "user_id string, business_id string"
LINES_DDL = "line_id bigint, file_name string, line string"

TABLES = {
    "ratings": f"rating_id bigint, {PAIR_DDL}, stars double, rated_at timestamp_ntz",
    "holdout_pairs": f"pair_id bigint, {PAIR_DDL}, stars double, asked_at timestamp_ntz",
    "user_profiles": f"profile_id bigint, user_id string, {to_ddl(USER_NUMERIC_FIELDS)}",
    "business_profiles": (
        f"profile_id bigint, business_id string, {to_ddl(BUSINESS_NUMERIC_FIELDS)}, "
        "name string, city string, categories array<string>"
    ),
    "outside_predictions": f"scorer string, {PAIR_DDL}, prediction double",
    "train_lines": LINES_DDL,
    "pair_lines": LINES_DDL,
    "prediction_lines": LINES_DDL,
    "user_lines": LINES_DDL,
    "business_lines": LINES_DDL,
}
