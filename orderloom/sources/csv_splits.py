"""Validate and number the records of CSV files read in parallel as input splits.

A task cannot know whether its split starts inside a quoted field or how many records precede
it. Both are derived from one summary row per split. Most splits are regular: they start outside
quotes and every line is a valid record, so their lines are numbered without a shuffle. Only
lines from irregular splits are shuffled, to track the quote state in line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
)

from orderloom.feeds import DELIVERY_TYPES, FEEDS
from orderloom.functions.csv_text import is_record, count_separators
from orderloom.operators.rules import first_match
from orderloom.runtime.scratch import materialize, materialize_measuring
from orderloom.sources.deliveries import Deliveries

_SPLIT_KEY = ["file_name", "split"]
# Fits the summaries of about a million splits. Larger inputs fall back to a shuffle join.
_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
_BYTES_PER_SUMMARY = 128

# Strip the CR from a CRLF record terminator. A CR before a quoted line break is kept as data.
_LINE_TEXT_EXPR = (
    "IF(ends_in_cr AND NOT unfinished, left(line, length(line) - 1), line)"
)


def parse_split_files(listing: DataFrame, lines: DataFrame) -> Deliveries:
    """Validate the files in ``listing`` and assemble their records from ``lines``.

    ``listing`` has the columns file_id, feed, file_name, is_packed and is_hidden. ``lines`` has
    the file's file_name, feed and length, plus ``split`` (the split's byte offset), ``place``
    (an index that is consecutive within a split) and ``line`` (the text without its LF).
    Rejected files remain at their source path, so their content is not copied.
    """
    lines = materialize(_with_line_metadata(lines))
    splits = _materialize_for_join(_summarize_splits(lines))
    lines = lines.drop("length")
    irregular_lines = materialize(
        _with_quote_state(lines.join(splits.filter("NOT is_regular"), _SPLIT_KEY))
    )
    splits = _materialize_for_join(_with_record_offsets(splits, irregular_lines))
    irregular_lines = irregular_lines.join(
        splits.select(*_SPLIT_KEY, "offset"), _SPLIT_KEY
    ).withColumn("record_no", F.expr("offset + place - continuations"))
    files = materialize(_compute_file_statuses(listing, splits, irregular_lines))

    landed_files = files.filter("status = 'landed'").select("file_name", "file_id")
    valid_splits = _materialize_for_join(splits.join(landed_files, "file_name"))
    regular_lines = lines.join(
        valid_splits.filter("is_regular"), _SPLIT_KEY
    ).withColumns(
        {
            "record_no": F.expr("offset + place"),
            "continued": lit(False),
            "unfinished": lit(False),
        }
    )
    irregular_lines = irregular_lines.join(
        valid_splits.select(*_SPLIT_KEY, "file_id"), _SPLIT_KEY
    )
    return Deliveries(
        files,
        _assemble_records(
            regular_lines.unionByName(irregular_lines, allowMissingColumns=True)
        ),
    )


def _with_line_metadata(lines: DataFrame) -> DataFrame:
    lines = lines.selectExpr(
        "*",
        r"endswith(line, '\r') AS ends_in_cr",
        """(octet_length(line) - octet_length(replace(line, '"', ''))) % 2 AS open_quotes""",
        "octet_length(line) + 1 AS line_bytes",
    )
    text = F.expr("IF(ends_in_cr, left(line, length(line) - 1), line)")
    record_checks = [
        (col("feed") == feed.name, is_record(text, len(feed.fields))) for feed in FEEDS
    ]
    return lines.withColumn("fits", first_match(record_checks))


def _summarize_splits(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(_SPLIT_KEY)
        .agg(
            F.expr("max(length) AS length"),
            F.expr("min(place) AS first_place"),
            F.expr("count(*) AS line_count"),
            F.expr("sum(line_bytes) AS bytes"),
            F.expr("sum(open_quotes) AS quotes"),
            F.expr("bool_and(fits) AS all_fit"),
            F.expr("max_by(ends_in_cr, place) AS last_ends_in_cr"),
        )
        .withColumn("quotes_before", _sum_over_preceding_splits("quotes"))
        .withColumn("is_regular", F.expr("all_fit AND quotes_before % 2 = 0"))
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag lines that start or end inside a quoted field.

    Also adds a running count per split of continuation lines, which start inside quotes.
    """
    running_window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    quote_count = col("quotes_before") + F.sum("open_quotes").over(running_window)
    return (
        lines.withColumn("unfinished", quote_count % 2 == 1)
        .withColumn("continued", F.expr("unfinished <> (open_quotes = 1)"))
        .withColumn("continuations", count_if("continued").over(running_window))
    )


def _with_record_offsets(splits: DataFrame, irregular_lines: DataFrame) -> DataFrame:
    """Add the ``offset`` that maps a split's first ``place`` to a record number (header is 0)."""
    continuation_counts = irregular_lines.groupBy(_SPLIT_KEY).agg(
        count_if("continued").alias("continued_lines")
    )
    records_before = _sum_over_preceding_splits(
        "line_count - coalesce(continued_lines, 0)"
    )
    return splits.join(continuation_counts, _SPLIT_KEY, "left").select(
        *splits.columns, (records_before - col("first_place")).alias("offset")
    )


def _compute_file_statuses(
    listing: DataFrame, splits: DataFrame, irregular_lines: DataFrame
) -> DataFrame:
    """Derive file statuses from line aggregates to avoid assembling records of malformed files."""
    # Once its quotes are balanced, every line of a well-formed file is a valid record on its own.
    balanced_line = F.expr(
        f"""concat(IF(continued, '"', ''), {_LINE_TEXT_EXPR}, IF(unfinished, '"', ''))"""
    )
    expected_width = first_match(
        (col("feed") == feed.name, len(feed.fields)) for feed in FEEDS
    )
    has_valid_width = (col("record_no") == 0) | (
        F.sum(count_separators(balanced_line)) + 1 == expected_width
    )
    file_validity = (
        irregular_lines.groupBy("file_name", "feed", "record_no")
        .agg((bool_and(is_record(balanced_line)) & has_valid_width).alias("is_sound"))
        .groupBy("file_name")
        .agg(bool_and("is_sound").alias("is_sound"))
    )
    file_stats = splits.groupBy("file_name").agg(
        F.expr("max(length) AS length"),
        F.expr("sum(bytes) AS bytes"),
        F.expr("sum(quotes) % 2 = 1 AS ends_in_quotes"),
        F.expr("max_by(last_ends_in_cr, split) AS ends_in_cr"),
    )
    # The reader strips each LF and any 3-byte UTF-8 BOM. If the line sizes, counting one LF each,
    # exceed the file size (excluding the BOM) by one byte, the last line had no trailing LF.
    status_expr = f"""
        CASE WHEN (feed IN {tuple(feed.name for feed in FEEDS)}) IS NOT TRUE THEN 'unknown_feed'
             WHEN is_hidden THEN 'hidden'
             WHEN NOT is_sound OR ends_in_quotes THEN 'malformed'
             WHEN ends_in_cr AND NOT is_packed AND bytes - length IN (1, -2) THEN 'malformed'
             ELSE 'landed' END AS status"""
    return (
        listing.join(file_stats, "file_name", "left")
        .join(file_validity, "file_name", "left")
        .withColumn("content", lit(None).cast("string"))
        .selectExpr(*DELIVERY_TYPES, status_expr)
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of multiline records and pass single-line records through."""
    record_key = ["file_id", "feed", "record_no"]
    is_multiline = F.expr("continued OR unfinished")
    lines = lines.filter("record_no > 0").withColumn("record", F.expr(_LINE_TEXT_EXPR))
    sorted_lines = sort_array(collect_list(struct("split", "place", "record")))
    merged_record = array_join(sorted_lines["record"], "\n").alias("record")
    single_line_records = lines.filter(~is_multiline).select(*record_key, "record")
    return single_line_records.unionByName(
        lines.filter(is_multiline).groupBy(record_key).agg(merged_record)
    )


def _sum_over_preceding_splits(expr: str) -> Column:
    file_window = Window.partitionBy("file_name").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(F.expr(expr)).over(preceding_window), lit(0))


def _materialize_for_join(splits: DataFrame) -> DataFrame:
    """Materialize the split summaries and add a broadcast hint if they fit the size limit."""
    size_bytes = F.sum(octet_length("file_name") + _BYTES_PER_SUMMARY)
    materialized, metrics = materialize_measuring(splits, bytes=size_bytes)
    return (
        broadcast(materialized)
        if (metrics["bytes"] or 0) <= _MAX_BROADCAST_BYTES
        else materialized
    )
