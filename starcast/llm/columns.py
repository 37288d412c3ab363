"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sha2,
    shiftrightunsigned,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it in `body`, even inside higher-order array functions."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is all ASCII."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace; return 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def fingerprint(text: Column | str) -> Column:
    """Return a 16-byte hash to shuffle in place of the full text. Nulls are preserved."""
    return unhex(substring(sha2(text, 256), 1, 32))


def uniform_hash(*values: Column) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)
