"""Validate and apply change feed (CDC) events, tolerating duplicate and out-of-order delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from orderloom.feeds import CHANGE_METADATA_TYPES, HEADERS, LINES, PRODUCTS, Feed
from orderloom.operators.conform import validate_rows, typed
from orderloom.operators.joins import mark_present
from orderloom.operators.ranking import first_per_key
from orderloom.operators.sieve import split_by_bloom_filter
from orderloom.plans.product_rules import DEFAULT_PRODUCT_RULES, ProductRules
from orderloom.plans.sales import Sales, first_valid_per_key, build_store_products
from orderloom.runtime.scratch import materialize
from orderloom.sources.extracts import ByFeed
from orderloom.tables import REJECTED_CHANGES


def get_valid_changes(changes_df: DataFrame, feed: Feed) -> DataFrame:
    """Return typed events that have a timestamp and a valid row (upserts) or key (deletes)."""
    return (
        _validate_changes(changes_df, feed)
        .filter("reason IS NULL")
        .select("typed.*", *CHANGE_METADATA_TYPES)
    )


def get_invalid_changes(changes_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct rejected events in raw form, with the reason and any invalid value."""
    is_invalid = col("reason") == "invalid_value"
    error_cols = {
        name: when(is_invalid, col(name)) for name in ("column_name", "raw_value")
    }
    rejected_df = (
        _validate_changes(changes_df, feed)
        .filter("reason IS NOT NULL")
        .withColumns(error_cols)
    )
    return REJECTED_CHANGES[feed].project(rejected_df).distinct()


def get_latest_changes(changes_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid change per key by timestamp, breaking ties by sequence number."""
    order_by = "changed_at DESC, change_seq DESC"
    return first_per_key(get_valid_changes(changes_df, feed), [feed.key], order_by)


def get_upserted_rows(latest_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the upserts from typed changes, projected to the store table schema."""
    null_source_row = "CAST(NULL AS bigint) AS source_row"
    return latest_df.filter("change_type = 'upsert'").selectExpr(
        *feed.types, null_source_row
    )


def with_changes(df: DataFrame, changes_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply upserts and deletes to the typed rows in ``df``. Changes always override loaded rows."""
    latest_df = get_latest_changes(changes_df, feed)
    return df.join(latest_df, feed.key, "left_anti").unionByName(
        get_upserted_rows(latest_df, feed)
    )


def build_corrected_sales(
    extract: ByFeed, changes: ByFeed, rules: ProductRules = DEFAULT_PRODUCT_RULES
) -> Sales:
    """Recompute the sales tables with all changes applied, without writing them to a warehouse."""
    products_df = with_changes(
        build_store_products(extract[PRODUCTS], rules), changes[PRODUCTS], PRODUCTS
    )
    headers_df, lines_df = (
        with_changes(first_valid_per_key(extract[feed], feed), changes[feed], feed)
        for feed in (HEADERS, LINES)
    )
    return Sales.assemble(rules.correct(products_df), headers_df, lines_df, rules)


def filter_affected_lines(extract: ByFeed, changes: ByFeed) -> ByFeed:
    """Filter the extract's lines to all raw rows of the line IDs that the changes can affect.

    A line's fact row changes only if the line or its header changes, or its product is inserted
    or deleted. The Bloom filters may let a few false positives through.
    """

    def with_typed_keys(df: DataFrame, *feeds: Feed) -> DataFrame:
        return df.withColumns({feed.key: typed(feed.key_field) for feed in feeds})

    latest_df = get_latest_changes(changes[PRODUCTS], PRODUCTS)
    existing_df = build_store_products(extract[PRODUCTS])
    product_changes_df = mark_present(latest_df, existing_df, PRODUCTS.key, "existed")
    changed_parents = {
        HEADERS.key: with_typed_keys(changes[HEADERS], HEADERS),
        PRODUCTS.key: product_changes_df.filter("existed = (change_type = 'delete')"),
    }
    lines_df = with_typed_keys(extract[LINES], LINES, HEADERS, PRODUCTS)
    child_lines_df, _ = split_by_bloom_filter(lines_df, changed_parents)
    affected_ids_df = child_lines_df.select(LINES.key).union(
        with_typed_keys(changes[LINES], LINES).select(LINES.key)
    )
    affected_df, _ = split_by_bloom_filter(
        lines_df, {LINES.key: materialize(affected_ids_df)}
    )
    return extract | {LINES: affected_df.select(extract[LINES].columns)}


def _validate_changes(changes_df: DataFrame, feed: Feed) -> DataFrame:
    reason_expr = f"""
        CASE WHEN changed_at IS NULL THEN 'missing_time'
             WHEN change_type = 'upsert' THEN IF(column_name IS NULL, NULL, 'invalid_value')
             WHEN change_type = 'delete' THEN IF(typed.{feed.key} IS NULL, 'invalid_key', NULL)
             ELSE 'unknown_type' END"""
    return validate_rows(changes_df, feed).withColumn("reason", expr(reason_expr))
