"""Trace rejected rows back to their raw text, so that the source can be corrected.

Invalid and duplicate rows are rejected permanently. Orphans and lines whose amount overflows are
only held, and stay quarantined for exactly as long as they are in ``held_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from orderloom.feeds import FEEDS, LINES, Feed
from orderloom.operators.conform import validate_rows
from orderloom.operators.joins import lookup_join, union_all
from orderloom.sources.warehouse import Snapshot
from orderloom.tables import (
    HELD_LINE_TEXT,
    HELD_LINES,
    LANDED_FILES,
    FILE_POSITION_TYPES,
    REJECTED_RUN_KEY,
    REJECTED_ROWS,
)

_REPORT_COLUMNS = ["table_name", "source_row", "reason", "column_name", "raw_value"]


def raw_to_quarantine_rows(rejected_df: DataFrame, feed: Feed) -> DataFrame:
    """Map raw rows to the quarantine schema; rows with no ``reason`` are invalid or duplicates."""
    existing_reason = "reason" if "reason" in rejected_df.columns else "NULL"
    reason = f"coalesce({existing_reason}, IF(column_name IS NULL, 'duplicate_key', 'invalid_value'))"
    return _align_to_quarantine_schema(
        validate_rows(rejected_df, feed).withColumn("reason", expr(reason)), feed
    )


def typed_to_quarantine_rows(
    typed_df: DataFrame, feed: Feed, reason: Column
) -> DataFrame:
    """Map typed rows to the quarantine schema, casting values to strings in place of raw text."""
    string_columns = (
        col(field.name).cast("string").alias(field.raw) for field in feed.fields
    )
    return _align_to_quarantine_schema(
        typed_df.select("source_row", *string_columns, reason.alias("reason")), feed
    )


def read_quarantined_rows(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Read the feed's rejected and held rows, with all their columns and the reason.

    A held line from a change feed has no ``source_row``, so it is identified by its key instead.
    """
    rejected_df = snapshot.read(REJECTED_ROWS[feed])
    if feed is not LINES:
        return rejected_df
    held_df = snapshot.read(HELD_LINES)
    raw_text_df = snapshot.read(HELD_LINE_TEXT).drop("reason")
    held_raw_df = raw_text_df.join(held_df.select("source_row", "reason"), "source_row")
    key = LINES.key_field.raw
    is_from_cdc = col("source_row").isNull()
    held_typed_df = typed_to_quarantine_rows(
        held_df.join(raw_text_df, "source_row", "left_anti"), LINES, col("reason")
    )
    identified_df = held_typed_df.withColumns(
        {
            "column_name": when(is_from_cdc, key),
            "raw_value": when(is_from_cdc, col(key)),
        }
    )
    return union_all([rejected_df, held_raw_df, identified_df])


def quarantine_report(snapshot: Snapshot) -> DataFrame:
    """Return the raw table, position and error details of each quarantined row in all feeds."""
    return _read_all_quarantined_rows(snapshot).select(_REPORT_COLUMNS)


def quarantine_report_with_lineage(snapshot: Snapshot) -> DataFrame:
    """Return the ``quarantine_report`` with the source file and record number of CSV rows."""
    file_names_df = snapshot.read(LANDED_FILES).select("file_id", "file_name")
    lineage_df = lookup_join(
        _read_all_quarantined_rows(snapshot), file_names_df, "file_id", "left"
    )
    return lineage_df.select(*_REPORT_COLUMNS, "file_name", *FILE_POSITION_TYPES)


def violation_report(snapshot: Snapshot) -> DataFrame:
    """Return ``quarantine_report_with_lineage`` for the last rejected strict refresh.

    The report is cleared by the next successful refresh.
    """
    return quarantine_report_with_lineage(
        Snapshot(snapshot.warehouse, 0, snapshot.notes.get(REJECTED_RUN_KEY, {}), {})
    )


def _read_all_quarantined_rows(snapshot: Snapshot) -> DataFrame:
    return union_all(
        read_quarantined_rows(snapshot, feed)
        .withColumn("table_name", lit(feed.raw_table))
        .select(*_REPORT_COLUMNS, *FILE_POSITION_TYPES)
        for feed in FEEDS
    )


def _align_to_quarantine_schema(df: DataFrame, feed: Feed) -> DataFrame:
    existing_columns = set(df.columns)
    types = REJECTED_ROWS[feed].types
    return df.selectExpr(
        [
            (
                name
                if name in existing_columns
                else f"CAST(NULL AS {types[name]}) AS {name}"
            )
            for name in types
        ]
    )
