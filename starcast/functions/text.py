"""Strict parsers for delimited text and JSON, for cases where Spark's casts are too permissive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    schema_of_variant,
    split,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from starcast.schema import to_ddl

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# JSON value types accepted for each column type, as reported by `schema_of_variant`.
_JSON_TYPE_PATTERNS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def split_fields(line: Column | str) -> Column:
    """Split a line on every comma, treating quotes as literal characters."""
    return split(line, ",", -1)


def parse_decimal(text: Column) -> Column:
    """Parse a number with optional sign, point, exponent and space padding; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_json_record(line: Column, column_types: dict[str, str]) -> Column:
    """Parse the given top-level keys as variants; null unless the line is one valid JSON object.

    A variant cannot hold an object with duplicate keys. The rare valid line containing one falls
    back to parsing by column type, which yields null for that value.
    """
    variant_ddl = to_ddl(dict.fromkeys(column_types, "variant"))
    fallback_types = {
        name: "variant" if dtype == "string" else dtype
        for name, dtype in column_types.items()
    }
    typed_record = from_json(
        line, f"{to_ddl(fallback_types)}, seal string", _STRICT_JSON_OPTIONS
    )
    is_valid = _parse_single_object(
        line, to_ddl(dict.fromkeys(column_types, "string"))
    ).isNotNull()
    fallback_record = when(
        is_valid, typed_record.cast(f"struct<{variant_ddl}, seal string>")
    )
    return coalesce(_parse_single_object(line, variant_ddl), fallback_record)


def _parse_single_object(line: Column, fields_ddl: str) -> Column:
    """Parse a line that consists of exactly one JSON object; return null for any other line.

    Spark ignores anything after the first JSON value. To detect trailing content, the line is
    wrapped in an array between two sentinels holding its hash, and must parse as the only element
    between them.
    """
    digest = xxhash64(line).cast("string")
    sentinel = concat(lit('{"seal":"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"items":['), concat_ws(",", sentinel, line, sentinel), lit("]}")
    )
    schema = f"items array<struct<{fields_ddl}, seal string>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        first, record, last = (get(parsed["items"], index) for index in range(3))
        sentinels_match = (first["seal"] == digest) & (last["seal"] == first["seal"])
        return when(parsed["corrupt"].isNull() & sentinels_match, record)

    # Bind the result to a lambda variable so that repeated references parse the line only once.
    return transform(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)[0]


def cast_json_value(value: Column, column_type: str) -> Column:
    """Cast a variant only if its JSON type matches the column type, so "7" is not a number."""
    type_matches = schema_of_variant(value).rlike(_JSON_TYPE_PATTERNS[column_type])
    return when(type_matches, try_variant_get(value, "$", column_type))
