"""Recompute only the fact table rows affected by a set of changes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from orderloom.feeds import LINES
from orderloom.operators.constraints import ConstraintError
from orderloom.operators.joins import mark_present, union_all
from orderloom.operators.pruning import near
from orderloom.operators.sieve import split_by_bloom_filter
from orderloom.plans.loads import Written, stage_fact, stage_lines
from orderloom.runtime.scratch import materialize, materialize_measuring
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.extracts import ByFeed
from orderloom.sources.warehouse import Snapshot, Transaction
from orderloom.tables import (
    HELD_LINES,
    PUBLISH_ORDERS,
    STORE_HEADERS,
    STORE_LINES,
    STORE_PRODUCTS,
    Table,
)


@dataclass(frozen=True)
class Delta:
    """Rows added to and removed from a table. An updated row appears in both."""

    added: DataFrame
    removed: DataFrame


def republish(
    txn: Transaction,
    replaced_keys: ByFeed,
    affected_keys: ByFeed,
    new_lines: DataFrame | None,
) -> Delta:
    """Sync the stored lines, held lines and fact table with their parent headers and products.

    ``replaced_keys`` covers, per feed, the distinct keys whose previous row was replaced or
    deleted. ``affected_keys`` covers those plus the keys of new parents. Header and product
    changes must already be applied; ``new_lines`` are the lines to add.

    Each line matching one of these keys is deleted and, unless it is itself superseded, goes
    through the referential integrity check and pricing again. This releases orphans whose parent
    has arrived and holds the lines of deleted orders. If ``replaced_keys`` is empty, the stored
    lines are not scanned.
    """
    _require_fact_in_sync(txn)
    warehouse = txn.warehouse
    is_first_load = not txn.folders(STORE_LINES)
    pending = [] if new_lines is None else [new_lines]
    delete_tasks = {}
    if stale_result := _find_stale_lines(txn, replaced_keys, affected_keys):
        stale_lines, tables = stale_result
        pending.append(stale_lines.filter("NOT is_superseded"))
        delete_tasks = {
            table: partial(txn.delete, table, stale_lines) for table in tables
        }
    empty_df = warehouse.scan(PUBLISH_ORDERS, [])
    if not pending:
        return Delta(empty_df, empty_df)

    lines = union_all(STORE_LINES.project(df) for df in pending)
    (stored, published), *deleted_rows = run_concurrently(
        warehouse.spark,
        partial(_stage_lines_and_fact, txn, lines, is_first_load),
        *delete_tasks.values(),
    )
    for table, written in ((STORE_LINES, stored), (PUBLISH_ORDERS, published)):
        txn.attach(table, written.loaded)
        txn.attach(HELD_LINES, written.held)
    return Delta(
        added=warehouse.scan(PUBLISH_ORDERS, published.loaded.folders),
        removed=dict(zip(delete_tasks, deleted_rows)).get(PUBLISH_ORDERS, empty_df),
    )


def _require_fact_in_sync(snapshot: Snapshot) -> None:
    """Raise ``ConstraintError`` if the stored lines or the fact table was emptied, but not both."""
    if snapshot.folders(PUBLISH_ORDERS):
        in_sync = (
            bool(snapshot.folders(STORE_LINES))
            or snapshot.read(PUBLISH_ORDERS).isEmpty()
        )
    elif snapshot.folders(STORE_LINES):
        held_lines = snapshot.read(HELD_LINES)
        in_sync = (
            snapshot.read(STORE_LINES)
            .join(held_lines, LINES.key, "left_anti")
            .isEmpty()
        )
    else:
        in_sync = True
    if not in_sync:
        raise ConstraintError(
            "The fact does not reflect the stored lines; run a full refresh."
        )


def _find_stale_lines(
    snapshot: Snapshot, replaced_keys: ByFeed, affected_keys: ByFeed
) -> tuple[DataFrame, list[Table]] | None:
    """Return the stored and held lines matching the keys and their tables, or None if no match."""
    matches = []
    if replaced_keys and snapshot.folders(STORE_LINES):
        matches.append(
            _reached(snapshot.read(STORE_LINES), replaced_keys, was_stored=True)
        )
    if affected_keys and snapshot.folders(HELD_LINES):
        # Lines with an amount overflow are both held and stored; skip them to avoid duplicates.
        orphans = snapshot.read(HELD_LINES).filter("reason <> 'amount_overflow'")
        matches.append(_reached(orphans, affected_keys, was_stored=False))
    if not matches:
        return None
    stale_lines, counts = materialize_measuring(
        union_all(matches), all=count("*"), stored=count_if("was_stored")
    )
    if not counts["all"]:
        return None
    return stale_lines, (
        [HELD_LINES, STORE_LINES, PUBLISH_ORDERS] if counts["stored"] else [HELD_LINES]
    )


def _reached(lines: DataFrame, keys: ByFeed, was_stored: bool) -> DataFrame:
    flag_cols = {feed: f"by_{feed.key}" for feed in keys}
    range_filters = run_concurrently(
        lines.sparkSession, *(partial(near, keys[feed], feed.key) for feed in keys)
    )
    lines, _ = split_by_bloom_filter(
        lines.filter(reduce(or_, range_filters)),
        {feed.key: keys[feed] for feed in keys},
    )
    for feed, flag_col in flag_cols.items():
        lines = mark_present(lines, keys[feed], feed.key, flag_col)
    return lines.filter(" OR ".join(flag_cols.values())).selectExpr(
        *STORE_LINES.columns,
        f"{flag_cols.get(LINES, False)} AS is_superseded",
        f"{was_stored} AS was_stored",
    )


def _stage_lines_and_fact(
    snapshot: Snapshot, lines: DataFrame, is_first_load: bool
) -> tuple[Written, Written]:
    warehouse = snapshot.warehouse

    def read_parents(table: Table, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the lines' distinct foreign keys to ``table`` and the matching parent rows."""
        foreign_keys = materialize(lines.select(table.key).distinct())
        candidates = snapshot.read_near(table, foreign_keys).select(*columns)
        # A small key set can be broadcast in this semi join, but not in the later outer join.
        return foreign_keys, materialize(
            candidates.join(foreign_keys, table.key, "left_semi")
        )

    if is_first_load:
        headers = snapshot.read(STORE_HEADERS)
        products = snapshot.read(STORE_PRODUCTS)
        keys = None
    else:
        (order_ids, headers), (product_ids, products) = run_concurrently(
            warehouse.spark,
            partial(read_parents, STORE_HEADERS, *STORE_HEADERS.columns),
            partial(read_parents, STORE_PRODUCTS, STORE_PRODUCTS.key),
        )
        keys = order_ids.unionByName(product_ids, allowMissingColumns=True)
    stored = stage_lines(warehouse, lines, headers, products, keys)
    stored_lines = warehouse.scan(STORE_LINES, stored.loaded.folders)
    return stored, stage_fact(warehouse, stored_lines, headers)
