"""PII formats: how each value is detected, validated, parsed into symbols and formatted again.

A format parses a valid value into an array of symbols, each less than its radix, such that every
array in that range also represents a valid value. Permutation is therefore format-preserving.
"""

import datetime
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    day,
    format_string,
    lit,
    month,
    overlay,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
    year,
    zip_with,
)

from starcast.llm.columns import let

# Dates are permuted among the 73,049 = 17 * 4,297 days of the years 1900 to 2099.
_MIN_DATE = datetime.date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
_YEAR_PATTERN = r"(?:19|20)\d\d"

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. Equal values of the same kind get the same pseudonym.

    `read` parses a match into symbols, returning null if it is invalid. `radices` returns the radix
    of each symbol in a match. `write` builds the replacement from the match and the new symbols.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _bounded_number_pattern(pattern: str) -> str:
    """Add boundaries so `pattern` cannot match inside a word or a longer dotted number."""
    return rf"(?=[\d+(])(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?![0-9A-Za-z]|\.\d)"


def _extract_integers(match: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(match, lit(pattern), 0).cast("array<int>")


def _extract_inner_digits(
    match: Column, prefix_len: int, suffix_len: int = 0
) -> Column:
    return let(
        _extract_integers(match),
        lambda digits: F.slice(
            digits, prefix_len + 1, size(digits) - prefix_len - suffix_len
        ),
    )


def _decimal_radices(symbols: Column) -> Column:
    return array_repeat(lit(10), size(symbols))


def _replace_last_digits(match: Column, digits: Column) -> Column:
    """Replace the trailing digits of `match` with `digits`, preserving all other characters."""
    old = _extract_integers(match)
    new = concat(F.slice(old, 1, size(old) - size(digits)), digits)
    parts = zip_with(
        split(match, r"\d"), new, lambda sep, digit: concat_ws("", sep, digit)
    )
    return array_join(parts, "")


def _luhn_remainder(digits: Column) -> Column:
    def compute_term(digit: Column, idx: Column) -> Column:
        return when(idx % 2 == 0, digit).otherwise(
            lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit]
        )

    terms = transform(reverse(digits), compute_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _read_card(match: Column) -> Column:
    return when(
        _luhn_remainder(_extract_integers(match)) == 0,
        _extract_inner_digits(match, 1, 1),
    )


def _write_card(match: Column, symbols: Column) -> Column:
    padded_digits = concat(F.slice(_extract_integers(match), 1, 1), symbols, lit([0]))
    return _replace_last_digits(
        match, array_append(symbols, (10 - _luhn_remainder(padded_digits)) % 10)
    )


def _read_ssn(match: Column) -> Column:
    area, group, serial = (_extract_integers(match, r"\d+")[idx] for idx in range(3))
    return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)


def _write_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which keeps the country and letters and recomputes check digits."""

    def compute_checksum(iban: Column) -> Column:
        def update_remainder(acc: Column, symbol: Column) -> Column:
            return concat(acc.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

        rotated = concat(substr(iban, lit(5)), substring(iban, 1, 2), lit("00"))
        symbols = regexp_extract_all(rotated, lit(r"\w"), 0)
        return format_string("%02d", 98 - aggregate(symbols, lit(0), update_remainder))

    def read(match: Column) -> Column:
        return when(
            substring(match, 3, 2) == compute_checksum(match),
            _extract_inner_digits(match, 2),
        )

    def write(match: Column, symbols: Column) -> Column:
        replaced = _replace_last_digits(match, symbols)
        return let(replaced, lambda iban: overlay(iban, compute_checksum(iban), 3))

    country_patterns = "|".join(
        rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    pattern = (
        rf"(?=[A-Z][A-Z]\d)(?<![0-9A-Za-z])(?:{country_patterns})(?![0-9A-Za-z]|\.\d)"
    )
    return PiiFormat(
        "iban",
        pattern,
        read,
        lambda match: _decimal_radices(_extract_inner_digits(match, 2)),
        write,
    )


def _north_american_phone_format() -> PiiFormat:
    """Build the North American phone format, whose area code and exchange start with 2 to 9."""
    min_digits = [2, 0, 0, 2, 0, 0, 0, 0, 0, 0]

    def shift_digits(digits: Column, sign: int) -> Column:
        return zip_with(
            digits, lit(min_digits), lambda digit, offset: digit + sign * offset
        )

    return PiiFormat(
        "phone",
        _bounded_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
            r"|\+1 ?[2-9]\d\d[2-9]\d{6}"
        ),
        read=lambda match: shift_digits(F.slice(_extract_integers(match), -10, 10), -1),
        radices=lambda _: lit([10 - min_digit for min_digit in min_digits]),
        write=lambda match, symbols: _replace_last_digits(
            match, shift_digits(symbols, 1)
        ),
    )


def _date_format(pattern: str, field_order: str, template: str) -> PiiFormat:
    """Build a format for valid calendar dates with the year, month and day in `field_order`."""
    low_radix = _DAY_RADICES[1]

    def read(match: Column) -> Column:
        parts = (
            _extract_integers(match, r"\d+")[field_order.index(field)]
            for field in "ymd"
        )
        days = date_diff(concat_ws("-", *parts).try_cast("date"), lit(_MIN_DATE))
        return when(
            days.isNotNull(), array((days / low_radix).cast("int"), days % low_radix)
        )

    def write(_: Column, symbols: Column) -> Column:
        date = date_add(lit(_MIN_DATE), symbols[0] * low_radix + symbols[1])
        parts = {"y": year(date), "m": month(date), "d": day(date)}
        return format_string(template, *(parts[field] for field in field_order))

    return PiiFormat(
        "date",
        _bounded_number_pattern(pattern),
        read,
        lambda _: lit(_DAY_RADICES),
        write,
    )


def _email_format() -> PiiFormat:
    """Build the email format, which preserves character classes, punctuation and the domain."""
    alphabets = [string.digits, string.ascii_lowercase, string.ascii_uppercase]

    def encode_local_part(match: Column) -> Column:
        return transform(
            split(substring_index(match, "@", 1), ""), lambda c: F.ascii(c)
        )

    def map_alphabet(
        code: Column, func: Callable[[str], int], default: Column
    ) -> Column:
        cases = (
            when(code.between(ord(alphabet[0]), ord(alphabet[-1])), func(alphabet))
            for alphabet in alphabets
        )
        return coalesce(*cases, default)

    def get_base_code(code: Column) -> Column:
        return map_alphabet(code, lambda alphabet: ord(alphabet[0]), code)

    def write(match: Column, symbols: Column) -> Column:
        local_part = zip_with(
            encode_local_part(match),
            symbols,
            lambda code, symbol: char(get_base_code(code) + symbol),
        )
        return concat_ws(
            "@", array_join(local_part, ""), substring_index(match, "@", -1)
        )

    return PiiFormat(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        read=lambda match: transform(
            encode_local_part(match), lambda code: code - get_base_code(code)
        ),
        radices=lambda match: transform(
            encode_local_part(match), lambda c: map_alphabet(c, len, lit(1))
        ),
        write=write,
    )


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# If several formats match at the same position, the first takes precedence.
FORMATS = (
    _email_format(),
    _iban_format(),
    # Card numbers must pass the Luhn check. The first digit identifies the network and is kept.
    PiiFormat(
        "card",
        _bounded_number_pattern(
            r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}"
        ),
        read=_read_card,
        radices=lambda match: _decimal_radices(_extract_inner_digits(match, 1, 1)),
        write=_write_card,
    ),
    # A valid SSN has no all-zero field, and its area number is neither 666 nor above 899.
    PiiFormat(
        "ssn",
        _bounded_number_pattern(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        read=_read_ssn,
        radices=lambda _: lit([898, 99, 9999]),
        write=_write_ssn,
    ),
    _north_american_phone_format(),
    # Other numbers with a + prefix have 8 to 15 digits; the first three are kept to preserve the
    # country code. This also covers +1 numbers with an invalid area code.
    PiiFormat(
        "phone",
        _bounded_number_pattern(
            r"\+(?:[2-9]|1(?=[ (-]{0,2}[01]))(?:[ ()-]{0,2}\d){7,14}"
        ),
        read=lambda match: _extract_inner_digits(match, 3),
        radices=lambda match: _decimal_radices(_extract_inner_digits(match, 3)),
        write=_replace_last_digits,
    ),
    PiiFormat(
        "ip",
        _bounded_number_pattern(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        read=lambda match: _extract_integers(match, r"\d+"),
        radices=lambda _: lit([256] * 4),
        write=lambda _, symbols: array_join(symbols.cast("array<string>"), "."),
    ),
    _date_format(rf"{_YEAR_PATTERN}-\d\d-\d\d", "ymd", "%04d-%02d-%02d"),
    _date_format(rf"\d\d/\d\d/{_YEAR_PATTERN}", "mdy", "%02d/%02d/%04d"),
    _date_format(rf"\d\d\.\d\d\.{_YEAR_PATTERN}", "dmy", "%02d.%02d.%04d"),
)
