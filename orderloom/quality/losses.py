"""Reconcile raw rows with the fact table and measure the impact of dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, when

from orderloom.feeds import HEADERS, LINES, Feed
from orderloom.functions.money import MONEY, line_amount
from orderloom.operators.conform import conform, validate_rows, typed
from orderloom.operators.diff import differing_fields
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.ranking import first_per_key
from orderloom.plans.sales import first_valid_per_key, flag_orphan_lines
from orderloom.runtime.scratch import materialize
from orderloom.sources.extracts import ByFeed


def summarize_line_outcomes(
    raw_lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Total raw ``line_count`` and ``amount`` by ``outcome``; invalid lines get a null amount.

    Duplicate totals are computed by subtracting the first line per id from all valid lines, so
    the duplicates themselves never have to be grouped by key.
    """
    aggregations = [
        count("*").alias("line_count"),
        expr(
            f"sum(CAST(order_qty * (unit_price - unit_price_discount) AS {MONEY})) AS amount"
        ),
    ]
    default_outcome = (
        "IF(column_name IS NULL, 'duplicate_key', 'invalid_value') AS outcome"
    )
    raw_by_outcome = (
        validate_rows(raw_lines, LINES)
        .selectExpr("typed.*", default_outcome)
        .groupBy("outcome")
    )
    outcome = coalesce(
        "reason", when(line_amount().isNull(), "amount_overflow"), lit("published")
    )
    adjustments = (
        flag_orphan_lines(first_valid_per_key(raw_lines, LINES), headers, products)
        .groupBy(outcome.alias("outcome"))
        .agg(*aggregations)
        .selectExpr(
            """stack(2, outcome, line_count, amount, 'duplicate_key', -line_count, -amount)
               AS (outcome, line_count, amount)"""
        )
    )
    return (
        adjustments.unionByName(raw_by_outcome.agg(*aggregations))
        .groupBy("outcome")
        .agg(
            F.sum("line_count").alias("line_count"),
            expr("sum(amount) FILTER (WHERE outcome <> 'invalid_value') AS amount"),
        )
        .filter("line_count > 0")
    )


def summarize_duplicate_differences(extract: ByFeed) -> DataFrame:
    """Count valid rows dropped as duplicates, by the columns that differ from the retained row.

    Exact duplicates have an empty ``differing_columns``; the others may have been corrections.
    """
    return union_all(
        _feed_duplicate_differences(raw, feed) for feed, raw in extract.items()
    )


def unpublished_orders(
    headers: DataFrame, orders: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Return stored orders that have no lines in the fact table, with their raw line counts."""
    order_key = HEADERS.key
    raw_line_counts = raw_lines.groupBy(
        typed(HEADERS.key_field).alias(order_key)
    ).count()
    return (
        headers.join(orders.select(order_key).distinct(), order_key, "left_anti")
        .join(raw_line_counts, order_key, "left")
        .selectExpr(
            order_key, "order_date", "freight", "coalesce(count, 0) AS rejected_lines"
        )
    )


def _feed_duplicate_differences(raw: DataFrame, feed: Feed) -> DataFrame:
    duplicate_keys = (
        raw.groupBy(typed(feed.key_field).alias(feed.key)).count().filter("count > 1")
    )
    valid_rows = conform(raw, feed, "source_row")
    versions = materialize(
        lookup_join(
            valid_rows, duplicate_keys.select(feed.key), feed.key, "left_semi"
        ).select(feed.key, "source_row", struct(*feed.types).alias("resent"))
    )
    first_versions = first_per_key(versions, [feed.key], "source_row").toDF(
        feed.key, "kept_row", "kept"
    )
    differing_columns = differing_fields("kept", "resent", sorted(feed.types))
    return (
        lookup_join(versions, first_versions, feed.key)
        .filter("source_row > kept_row")
        .groupBy(
            lit(feed.raw_table).alias("table_name"),
            differing_columns.alias("differing_columns"),
        )
        .agg(
            count("*").alias("row_count"), F.min("source_row").alias("first_source_row")
        )
    )
