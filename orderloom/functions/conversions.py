"""Strict type conversions from raw strings. Each returns null for invalid input.

Spark's casts are too permissive for ingestion (they accept ``2023`` as a date, non-ASCII digits
and control characters as padding), so values are validated with a regex before casting. The
results are the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    rtrim,
    substring,
    trim,
    when,
)

# Accepted boolean strings, matched case-insensitively.
TRUE_STRINGS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_STRINGS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")

_INTEGER = r"[+-]?\d++"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL = _MANTISSA + r"(?:[eE][+-]?0*\d{1,5})?"
# Numbers that equal or round to zero but whose exponent is too large for the cast to evaluate.
_ZERO_OR_UNDERFLOW = (
    rf"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{6,}}"
)
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def _is_plain_number(text: Column, without: str) -> Column:
    """Check that ``text`` starts and ends with an ASCII digit and has no character in ``without``.

    The casts strictly validate the characters in between. This fast path covers nearly every
    number, and comparing bytes is much cheaper than matching a regex.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_plain = (text >= "0") & (text < ":") & last_byte.between(lit(b"0"), lit(b"9"))
    for char in without:
        is_plain &= ~text.contains(char)
    return is_plain


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign as an integer within the range of ``data_type``."""
    return when(
        _is_plain_number(text, without=".-") | _matches_pattern(text, _INTEGER),
        text.try_cast(data_type),
    )


def to_decimal(text: Column, data_type: str) -> Column:
    """Parse plain or scientific notation as ``data_type``, rounding half away from zero."""
    is_plain = _is_plain_number(text, without="eE-") & (
        length(text) == octet_length(text)
    )
    return coalesce(
        when(is_plain | _matches_pattern(text, _DECIMAL), text.try_cast(data_type)),
        when(_matches_pattern(text, _ZERO_OR_UNDERFLOW), lit(0).cast(data_type)),
    )


def to_boolean(text: Column) -> Column:
    """Parse a value in ``TRUE_STRINGS`` or ``FALSE_STRINGS`` as a boolean, ignoring case."""
    is_true = _matches_pattern(text, "(?i)" + "|".join(TRUE_STRINGS))
    is_false = _matches_pattern(text, "(?i)" + "|".join(FALSE_STRINGS))
    return when(is_true, True).when(is_false, False)


def to_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, from year 1 onward."""
    return when(_matches_pattern(text, _DATE), text.try_cast("date"))


def convert(text: Column, data_type: str) -> Column:
    """Convert ``text`` to the SQL type ``data_type``, ignoring surrounding ASCII whitespace."""
    if data_type in ("int", "bigint"):
        return to_integer(text, data_type)
    if data_type.startswith("decimal("):
        return to_decimal(text, data_type)
    if data_type == "boolean":
        return to_boolean(text)
    if data_type == "date":
        return to_date(text)
    raise ValueError(f"No conversion from text to {data_type}")


def significant_length(text: Column) -> Column:
    """Return the length used for column width checks, which excludes trailing spaces."""
    return length(rtrim(text))


def fit(text: Column, width: int) -> Column:
    """Truncate ``text`` to ``width``, or return null if more than trailing spaces would be lost."""
    return when(significant_length(text) <= width, substring(text, 1, width))


def blank_to_null(text: Column) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def is_year_month(text: Column) -> Column:
    """Check whether a trimmed date string has the length of ``yyyy-MM``."""
    return length(trim(text)) == 7


def repair_day(text: Column) -> Column:
    """Default a date string with no day to the first of the month."""
    trimmed = trim(text)
    return when(is_year_month(text), concat(trimmed, lit("-01"))).otherwise(trimmed)
