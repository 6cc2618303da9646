"""Merge change feeds into a loaded warehouse, writing only the affected rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderloom.feeds import HEADERS, LINES, PRODUCTS, Feed
from orderloom.incremental.changes import (
    get_latest_changes,
    get_invalid_changes,
    get_upserted_rows,
)
from orderloom.incremental.republish import Delta, republish
from orderloom.operators.conform import typed
from orderloom.operators.joins import mark_present
from orderloom.plans.product_rules import DEFAULT_PRODUCT_RULES, ProductRules
from orderloom.plans.sales import build_product_dimension
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.extracts import ByFeed
from orderloom.sources.warehouse import Transaction, Warehouse
from orderloom.tables import (
    APPLIED_CHANGES,
    PUBLISH_PRODUCT,
    REJECTED_CHANGES,
    STORE_HEADERS,
    STORE_PRODUCTS,
    Table,
)


def merge_changes(
    warehouse: Warehouse, changes: ByFeed, rules: ProductRules = DEFAULT_PRODUCT_RULES
) -> Delta:
    """Apply any of the three change feeds in one commit and return the fact table delta.

    The merge is atomic: on failure, readers still see the previous tables. It is also idempotent:
    replaying a feed, or an older part of it, has no effect.
    """
    with warehouse.transaction() as change:
        return apply_changes(change, changes, rules)


def apply_changes(
    change: Transaction, changes: ByFeed, rules: ProductRules = DEFAULT_PRODUCT_RULES
) -> Delta:
    """Apply change feeds like ``merge_changes``, within a transaction that the caller commits."""
    warehouse = change.warehouse
    results = run_concurrently(
        warehouse.spark,
        *(
            partial(_record_new_changes, change, feed, messages)
            for feed, messages in changes.items()
        ),
        *(
            partial(quarantine_changes, change, feed, rows)
            for feed, rows in changes.items()
        ),
    )
    new_changes = {
        feed: rows for feed, rows in zip(changes, results) if rows is not None
    }

    affected_keys, updates = dict(new_changes), []
    if PRODUCTS in new_changes:
        products = rules.correct(get_upserted_rows(new_changes[PRODUCTS], PRODUCTS))
        updates.append((STORE_PRODUCTS, new_changes[PRODUCTS], products))
        updates.append(
            (
                PUBLISH_PRODUCT,
                new_changes[PRODUCTS],
                build_product_dimension(products, rules),
            )
        )
        # The fact table has no product attributes, so only product inserts and deletes affect it.
        flagged = mark_present(
            new_changes[PRODUCTS], change.read(STORE_PRODUCTS), PRODUCTS.key, "existed"
        )
        affected_keys[PRODUCTS] = flagged.filter("existed = (change_type = 'delete')")
    if HEADERS in new_changes:
        updates.append(
            (
                STORE_HEADERS,
                new_changes[HEADERS],
                get_upserted_rows(new_changes[HEADERS], HEADERS),
            )
        )
    run_concurrently(
        warehouse.spark,
        *(partial(_replace_keys, change, *update) for update in updates),
    )

    new_lines = (
        get_upserted_rows(new_changes[LINES], LINES) if LINES in new_changes else None
    )
    return republish(change, affected_keys, affected_keys, new_lines)


def quarantine_changes(change: Transaction, feed: Feed, messages: DataFrame) -> None:
    """Append invalid messages to the quarantine table, skipping those already in it."""
    table = REJECTED_CHANGES[feed]
    invalid = get_invalid_changes(messages, feed)
    quarantined = change.read_near(table, messages, "change_seq")
    change.append(table, invalid.join(quarantined, "change_seq", "left_anti"))


def _record_new_changes(
    change: Transaction, feed: Feed, messages: DataFrame
) -> DataFrame | None:
    """Record and return the changes that are newer than the last one applied to their key."""
    applied_table = APPLIED_CHANGES[feed]
    version_expr = "struct(changed_at, change_seq)"
    keys = messages.select(typed(feed.key_field).alias(feed.key))
    applied = change.read_near(applied_table, keys).selectExpr(
        feed.key, f"{version_expr} AS applied"
    )
    new_changes = (
        get_latest_changes(messages, feed)
        .join(applied, feed.key, "left")
        .filter(f"applied IS NULL OR {version_expr} > applied")
    )
    staged = change.warehouse.stage(applied_table, new_changes)
    change.upsert(applied_table, staged)
    return (
        change.warehouse.scan(applied_table, staged.folders) if staged.folders else None
    )


def _replace_keys(
    change: Transaction, table: Table, keys: DataFrame, rows: DataFrame
) -> None:
    staged, _ = run_concurrently(
        change.warehouse.spark,
        partial(change.warehouse.stage, table, rows),
        partial(change.delete, table, keys),
    )
    change.attach(table, staged)
