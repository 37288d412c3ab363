"""Input file formats, each of which parses and validates a lines table.

The result, called a ledger, has one row per input line. In addition to `line_id`, `file_name` and
the format's typed columns, it has a `status`, the raw text of rejected lines in `rejected_line`,
and the reason a line would fail a strict load in `fault`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    min_by,
    octet_length,
    sha2,
    size,
    when,
)

from starcast.functions.numeric import finite_or_null
from starcast.functions.text import (
    parse_decimal,
    parse_json_record,
    cast_json_value,
    split_fields,
)
from starcast.operators.skew import small_lookup_join, splittable_join
from starcast.schema import (
    BUSINESS,
    BUSINESS_NUMERIC_FIELDS,
    PAIR,
    USER,
    USER_NUMERIC_FIELDS,
)
from starcast.sources.lines import number_lines, assign_provisional_line_ids
from starcast.sources.scratch import materialize

OK = "ok"
SKIPPED_STATUSES = ["header", "blank"]
QUARANTINE_DDL = "line_id bigint, file_name string, line string, reason string"


@dataclass(frozen=True)
class LineFormat:
    """A file format's line classifier and the typed columns it produces.

    If `key` is set, lines are deduplicated on it: all but the last per key are marked superseded.
    """

    classify: Callable[[DataFrame], DataFrame]
    columns: list[str]
    key: str | None = None

    def ledger(self, lines: DataFrame) -> DataFrame:
        """Classify a lines table and materialize it so downstream filters do not re-parse lines."""
        return self._with_superseded(materialize(self.classify(lines), "ledger"))

    def ledger_of_text(self, text_df: DataFrame) -> DataFrame:
        """Build the `ledger` from scanned text files, with one row per input line."""
        classified_df = materialize(
            self.classify(assign_provisional_line_ids(text_df)), "ledger"
        )
        return self._with_superseded(number_lines(classified_df))

    def accepted(self, ledger: DataFrame) -> DataFrame:
        """Return `line_id` and the typed columns for the accepted lines."""
        return ledger.filter(col("status") == OK).select("line_id", *self.columns)

    def _with_superseded(self, ledger: DataFrame) -> DataFrame:
        if self.key is None:
            return ledger
        last_lines = ledger.groupBy(self.key).agg(F.max("line_id").alias("last_line"))
        joined_df = splittable_join(ledger, last_lines, [self.key], "left")
        status = coalesce(
            when(col("line_id") < col("last_line"), "superseded"), "status"
        )
        return materialize(
            joined_df.withColumn("status", status).select(ledger.columns), "profiles"
        )


def get_rejected_lines(ledger: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, raw text and rejection reason."""
    rejected_df = ledger.filter(col("rejected_line").isNotNull())
    return rejected_df.selectExpr(
        "line_id", "file_name", "rejected_line AS line", "status AS reason"
    )


def _classify_ratings(lines: DataFrame) -> DataFrame:
    """Parse user, business and stars by position, ignoring extra fields."""
    col_exprs = {
        USER: _get_field(0),
        BUSINESS: _get_field(1),
        "stars": parse_decimal(_get_field(2)),
    }
    rejection_rules = {
        "too_few_fields": size("fields") < 3,
        "bad_stars": col("stars").isNull(),
    }
    return _classify_csv_lines(
        _split_csv_lines(lines), col_exprs, "stars", rejection_rules
    )


def _classify_pairs(lines: DataFrame) -> DataFrame:
    """Parse user and business by position, plus ground-truth `stars` if it is in the header."""
    col_exprs = {
        USER: _get_field(0),
        BUSINESS: _get_field(1),
        "stars": parse_decimal(_get_field_by_name("stars")),
    }
    rejection_rules = {"too_few_fields": size("fields") < 2}
    return _classify_csv_lines(
        _split_csv_lines(lines, ["stars"]), col_exprs, "stars", rejection_rules
    )


def _classify_by_header(lines: DataFrame, number: str) -> DataFrame:
    """Parse user, business and the numeric column `number` by name, using each file's header."""
    col_names = [*PAIR, number]
    col_exprs = {name: _get_field_by_name(name) for name in PAIR}
    col_exprs[number] = parse_decimal(_get_field_by_name(number))
    rejection_rules = {
        "missing_field": reduce(
            or_, (_get_field_by_name(name).isNull() for name in col_names)
        ),
        "bad_number": col(number).isNull(),
    }
    return _classify_csv_lines(
        _split_csv_lines(lines, col_names), col_exprs, number, rejection_rules
    )


def _split_csv_lines(lines: DataFrame, col_names: Sequence[str] = ()) -> DataFrame:
    """Add `fields`, `is_header` and the header index of each column in `col_names`.

    Only the header's length and digest are joined, so lookup rows stay small even for long headers.
    """
    header = min_by("line", "line_id")
    headers = lines.groupBy("file_name").agg(
        octet_length(header).alias("header_bytes"),
        sha2(header, 256).alias("header_digest"),
        *(
            (array_position(split_fields(header), name) - 1)
            .cast("int")
            .alias(f"place_of_{name}")
            for name in col_names
        ),
    )
    length_matches = octet_length("line") == col("header_bytes")
    is_header = length_matches & (sha2("line", 256) == col("header_digest"))
    with_header = small_lookup_join(lines, headers, ["file_name"])
    return with_header.withColumns(
        {"is_header": is_header, "fields": split_fields("line")}
    )


def _get_field(index: Column | int) -> Column:
    return get("fields", index)


def _get_field_by_name(name: str) -> Column:
    return _get_field(col(f"place_of_{name}"))


def _classify_csv_lines(
    fields_df: DataFrame,
    col_exprs: dict[str, Column],
    number: str,
    rejection_rules: dict[str, Column],
) -> DataFrame:
    status = when(col("is_header"), "header").when(col("line") == "", "blank")
    for reason, condition in rejection_rules.items():
        status = status.when(condition, reason)
    is_rejected = col("status").isin(*rejection_rules)
    return (
        fields_df.withColumns(col_exprs)
        .withColumn(number, finite_or_null(number))
        .withColumn("status", status.otherwise(OK))
        .select(
            "line_id",
            "file_name",
            "status",
            *(when(col("status") == OK, col(name)).alias(name) for name in col_exprs),
            when(is_rejected, col("line")).alias("rejected_line"),
            when(is_rejected, col("status")).alias("fault"),
        )
    )


def _classify_profiles(
    lines: DataFrame, key: str, figures: dict[str, str]
) -> DataFrame:
    """Parse and validate JSON Lines profiles. `figures` maps numeric fields to their SQL types."""
    line, record = col("line"), col("record")
    has_id = col(key).isNotNull()
    error_reason = (
        when(record.isNull(), "malformed")
        .when(~has_id, "no_id")
        .when(reduce(or_, (record[name].isNull() for name in figures)), "absent_key")
    )
    typed_cols = {
        name: when(has_id, cast_json_value(record[name], dtype))
        for name, dtype in figures.items()
    }
    double_cols = [name for name, dtype in figures.items() if dtype == "double"]
    return (
        lines.withColumn("record", parse_json_record(line, {key: "string"} | figures))
        .withColumn(key, cast_json_value(record[key], "string"))
        .withColumns(
            typed_cols | {"rejected_line": when(~has_id, line), "fault": error_reason}
        )
        .withColumns({name: finite_or_null(name) for name in double_cols})
        .withColumn("status", when(has_id, OK).otherwise(col("fault")))
        .select(
            "line_id", "file_name", "status", key, *figures, "rejected_line", "fault"
        )
    )


RATINGS_CSV = LineFormat(_classify_ratings, [*PAIR, "stars"])
PAIRS_CSV = LineFormat(_classify_pairs, [*PAIR, "stars"])
TRUTH_CSV = LineFormat(partial(_classify_by_header, number="stars"), [*PAIR, "stars"])
PREDICTIONS_CSV = LineFormat(
    partial(_classify_by_header, number="prediction"), [*PAIR, "prediction"]
)
USERS_JSON = LineFormat(
    partial(_classify_profiles, key=USER, figures=USER_NUMERIC_FIELDS),
    [USER, *USER_NUMERIC_FIELDS],
    USER,
)
BUSINESSES_JSON = LineFormat(
    partial(_classify_profiles, key=BUSINESS, figures=BUSINESS_NUMERIC_FIELDS),
    [BUSINESS, *BUSINESS_NUMERIC_FIELDS],
    BUSINESS,
)
