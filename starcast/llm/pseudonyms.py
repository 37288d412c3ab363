"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A pseudonym is a keyed permutation of the value, so equal values map to the same pseudonym across
documents and runs, distinct values never collide, and no lookup table is stored or shuffled. Anyone
who can read the query plan, for example in Spark's event log, can invert the permutation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starcast.llm.columns import let
from starcast.llm.feistel import permute
from starcast.llm.personal_formats import FORMATS, PiiFormat
from starcast.operators.skew import unique_column_name


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace all valid PII values in `text` with pseudonyms and list their kinds in `pii_kinds`.

    Matches that fail validation, such as a card number with a wrong check digit or February 30, are
    left unchanged. Null and empty texts are also unchanged and get an empty list. Rows are
    processed independently, so ids may be null or duplicated. Other columns pass through, and empty
    input returns no rows.
    """
    return _replace_pii(docs, secret, formats, inverse=False)


def depseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse `pseudonymize`, given the same secret and formats."""
    return _replace_pii(docs, secret, formats, inverse=True)


def _replace_pii(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    text = col("text")
    temp_col = unique_column_name("_values", docs)
    values = col(temp_col)
    matches = regexp_extract_all(text, lit(pattern), 0)
    replacements = transform(
        matches, lambda match: _build_replacement(match, secret, formats, inverse)
    )
    segments = zip_with(
        split(text, pattern),
        values["text"],
        lambda prefix, value: concat_ws("", prefix, value),
    )
    output_columns = {
        "text": when(size(values) > 0, array_join(segments, "")).otherwise(text),
        "pii_kinds": coalesce(array_compact(values["kind"]), array()),
    }
    return (
        docs.withColumn(temp_col, replacements)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _build_replacement(
    match: Column, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Build a (`text`, `kind`) struct. Invalid matches keep their text and get a null kind."""

    def replace_match(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            cases = (
                when(format_index == i, build_expr(fmt))
                for i, fmt in enumerate(formats)
            )
            return coalesce(*cases)

        def permute_and_format(symbols: Column) -> Column:
            kind = dispatch_by_format(lambda fmt: lit(fmt.kind))
            radices = dispatch_by_format(lambda fmt: fmt.radices(match))
            permuted = let(
                radices, lambda bound: permute(symbols, bound, secret, kind, inverse)
            )
            text = let(
                permuted,
                lambda bound: dispatch_by_format(lambda fmt: fmt.write(match, bound)),
            )
            is_valid = symbols.isNotNull()
            return struct(
                when(is_valid, text).otherwise(match).alias("text"),
                when(is_valid, kind).alias("kind"),
            )

        return let(dispatch_by_format(lambda fmt: fmt.read(match)), permute_and_format)

    conditions = (match.rlike(rf"\A(?:{fmt.pattern})\z") for fmt in formats)
    return let(
        coalesce(*(when(cond, i) for i, cond in enumerate(conditions))), replace_match
    )
