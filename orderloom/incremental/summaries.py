"""Maintain summary tables incrementally by adding inserted rows and subtracting deleted rows."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.functions.money import MONEY
from orderloom.incremental.merge import apply_changes
from orderloom.incremental.republish import Delta
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.sieve import filter_by_keys
from orderloom.plans.product_rules import DEFAULT_PRODUCT_RULES, ProductRules
from orderloom.reports.revenue import color_revenue
from orderloom.runtime.scratch import materialize
from orderloom.sources.extracts import ByFeed
from orderloom.sources.warehouse import Transaction, Warehouse
from orderloom.tables import PUBLISH_ORDERS, PUBLISH_PRODUCT, Table

COLOR_REVENUE = Table(
    "publish",
    "color_revenue",
    {"year": "int", "color": "string", "line_count": "bigint", "revenue": MONEY},
)
_YEAR_AND_COLOR = ["year", "color"]
_SUMMARY_SOURCES_KEY = "color_revenue_sources"


def adjust_summary(
    txn: Transaction, table: Table, keys: Sequence[str], count_col: str, delta: Delta
) -> None:
    """Add and subtract partial sums, dropping groups whose ``count_col`` falls to zero."""
    measures = [name for name in table.columns if name not in keys]
    negated = delta.removed.select(
        *keys, *((-col(name)).alias(name) for name in measures)
    )
    totals = (
        union_all([txn.read(table), delta.added.select(table.columns), negated])
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    txn.replace(table, totals.filter(col(count_col) > 0))


def ensure_color_revenue(txn: Transaction) -> None:
    """Recompute the summary if it is missing or another job has changed its source tables."""
    if txn.notes.get(_SUMMARY_SOURCES_KEY) != _hash_summary_sources(txn):
        summary = color_revenue(txn.read(PUBLISH_ORDERS), txn.read(PUBLISH_PRODUCT))
        txn.replace(COLOR_REVENUE, summary)
        txn.notes[_SUMMARY_SOURCES_KEY] = _hash_summary_sources(txn)


def adjust_color_revenue(txn: Transaction, delta: Delta) -> None:
    """Apply the ``color_revenue`` aggregates of the rows changed since ``ensure_color_revenue``."""
    adjust_summary(txn, COLOR_REVENUE, _YEAR_AND_COLOR, "line_count", delta)
    txn.notes[_SUMMARY_SOURCES_KEY] = _hash_summary_sources(txn)


def restate_colors(
    warehouse: Warehouse, changes: ByFeed, rules: ProductRules = DEFAULT_PRODUCT_RULES
) -> DataFrame:
    """Merge ``changes``, update the stored summary, and return its before and after comparison.

    Only changed lines and the lines of recolored or deleted products are re-aggregated.
    """
    with warehouse.transaction() as txn:
        ensure_color_revenue(txn)
    before = warehouse.snapshot()
    old_colors = before.read(PUBLISH_PRODUCT).select("product_id", "color")
    with warehouse.transaction() as txn:
        fact_delta = apply_changes(txn, changes, rules)
        new_colors = txn.read(PUBLISH_PRODUCT).select("product_id", "color")
        recolored_ids = old_colors.join(
            new_colors, old_colors.columns, "left_anti"
        ).drop("color")
        recolored_lines = filter_by_keys(
            before.read(PUBLISH_ORDERS), materialize(recolored_ids), "product_id"
        )
        # Reassign existing fact rows to the new colors, then apply the delta using those colors.
        added = color_revenue(recolored_lines.unionByName(fact_delta.added), new_colors)
        removed = color_revenue(recolored_lines, old_colors).union(
            color_revenue(fact_delta.removed, new_colors)
        )
        adjust_color_revenue(txn, Delta(added, removed))
    return compare_colors(before.read(COLOR_REVENUE), warehouse.read(COLOR_REVENUE))


def compare_colors(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two versions of the summary and flag the highest-revenue colors per year in each."""
    old = before.selectExpr(*_YEAR_AND_COLOR, "revenue AS revenue_before")
    new = after.selectExpr(*_YEAR_AND_COLOR, "revenue AS revenue_after")
    joined = old.join(new, _YEAR_AND_COLOR, "full")
    yearly_max = joined.groupBy("year").agg(
        F.max("revenue_before").alias("best_before"),
        F.max("revenue_after").alias("best_after"),
    )
    return lookup_join(joined, yearly_max, "year").selectExpr(
        *joined.columns,
        "(revenue_before = best_before) IS TRUE AS was_top",
        "(revenue_after = best_after) IS TRUE AS is_top",
    )


def _hash_summary_sources(txn: Transaction) -> str:
    sources = (
        PUBLISH_ORDERS,
        PUBLISH_ORDERS.removals,
        PUBLISH_PRODUCT,
        PUBLISH_PRODUCT.removals,
    )
    folders = (folder for table in sources for folder in txn.folders(table))
    return sha256(" ".join(folders).encode()).hexdigest()
