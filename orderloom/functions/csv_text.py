"""Validate and parse CSV text with built-in string functions.

Spark's CSV reader is too permissive for ingestion: it skips empty lines, accepts stray quotes,
misses ragged rows after column pruning, and cannot reject one file while reading the others.
The strict format is simple enough to express as a few regexes instead. They use possessive
quantifiers throughout, so they run in linear time and constant stack space on input of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

# Either quoted with embedded quotes doubled, or unquoted with no quotes, commas or line breaks.
_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_BYTE_ORDER_MARK = r"\x{FEFF}"
_TERMINATED_RECORD = r'((?:"[^"]*+"|[^"\r\n]++)*+)(?:\r?\n|\z)'


def _record_pattern(field_count: int | None = None) -> str:
    quantifier = "*" if field_count is None else f"{{{field_count - 1}}}"
    return f"{_FIELD}(?:,{_FIELD}){quantifier}+"


def is_well_formed(content: Column, field_count: int) -> Column:
    """Check that a file has a header of any width followed by records of ``field_count`` fields.

    A byte order mark and a trailing line break are optional. Null or empty content is valid.
    """
    pattern = rf"\A{_BYTE_ORDER_MARK}?+{_record_pattern()}(?:\r?\n{_record_pattern(field_count)})*+(?:\r?\n)?\z"
    return content.isNull() | (is_valid_utf8(content) & content.rlike(pattern))


def is_record(text: Column, field_count: int | None = None) -> Column:
    """Check that ``text`` is one record with no terminator, and ``field_count`` fields if given."""
    return is_valid_utf8(text) & text.rlike(rf"\A{_record_pattern(field_count)}\z")


def count_separators(record: Column) -> Column:
    """Count the unquoted commas in a record."""
    return length(regexp_replace(record, r'"[^"]*+"|[^",]++', ""))


def split_records(content: Column) -> Column:
    """Split a well-formed file into records, header first, with trailing empty strings."""
    return regexp_extract_all(content, lit(_TERMINATED_RECORD))


def split_fields(
    df: DataFrame, record_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Replace ``record_col`` with one string column per field, named by position in ``field_names``.

    An empty field becomes null unless it is quoted.
    """
    text = col(record_col)
    quoted_fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD})"))
    fields = when(text.contains('"'), quoted_fields).otherwise(split(text, ","))
    field_cols = [
        expr(f"""CASE WHEN startswith(_fields[{i}], '"')
                     THEN replace(substr(_fields[{i}], 2, length(_fields[{i}]) - 2), '""', '"')
                     WHEN _fields[{i}] <> '' THEN _fields[{i}] END""").alias(name)
        for i, name in enumerate(field_names)
    ]
    other_cols = [name for name in df.columns if name != record_col]
    return df.withColumn("_fields", fields).select(*other_cols, *field_cols)
