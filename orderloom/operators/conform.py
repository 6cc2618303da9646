"""Clean, cast and validate raw string rows against their feed's schema."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, length, struct, trim, when

from orderloom.feeds import Feed, Field
from orderloom.functions.conversions import blank_to_null, convert, fit, repair_day
from orderloom.operators.rules import first_match


@cache
def cleaned(field: Field) -> Column:
    """Return the field's raw value with its declared cleaning rules applied."""
    raw_value = col(field.raw)
    if field.repair_day:
        return repair_day(raw_value)
    return blank_to_null(raw_value) if field.optional else raw_value


@cache
def typed(field: Field) -> Column:
    """Cast the field to its declared type; missing, malformed or oversized values become null."""
    if field.type != "string":
        # No trim is needed: casts ignore surrounding spaces, and blank strings become null.
        return convert(
            cleaned(field) if field.repair_day else col(field.raw), field.type
        )
    if field.optional:
        trimmed = trim(field.raw)
        return when(length(trimmed).between(1, field.width), trimmed)
    return fit(col(field.raw), field.width)


def validate_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``typed`` struct and each row's first validation error in source column order.

    The error is reported in ``column_name`` and ``raw_value``, which are null for valid rows.
    """
    cases = " ".join(f"WHEN '{name}' THEN `{name}`" for name in feed.raw_columns)
    return _cast_and_validate(raw_df, feed).selectExpr(
        "*", f"CASE column_name {cases} END AS raw_value"
    )


def conform(raw_df: DataFrame, feed: Feed, *passthrough_cols: str) -> DataFrame:
    """Return the valid rows' typed columns, followed by ``passthrough_cols`` from the input."""
    return (
        _cast_and_validate(raw_df, feed)
        .filter("column_name IS NULL")
        .selectExpr("typed.*", *passthrough_cols)
    )


def _cast_and_validate(raw_df: DataFrame, feed: Feed) -> DataFrame:
    typed_df = raw_df.withColumn("typed", _typed_row(feed))
    return typed_df.withColumn("column_name", _first_invalid_column(feed))


@cache
def _typed_row(feed: Feed) -> Column:
    return struct(*(typed(field).alias(field.name) for field in feed.fields))


@cache
def _first_invalid_column(feed: Feed) -> Column:
    def is_invalid(field: Field) -> Column:
        is_null = col(f"typed.{field.name}").isNull()
        return is_null & (trim(field.raw) != "") if field.optional else is_null

    # Use explode to block predicate pushdown, which would re-evaluate every cast in the filter.
    # A filter on generator output stays above the casts, still within whole-stage codegen.
    return explode(
        array(first_match((is_invalid(field), field.raw) for field in feed.fields))
    )
