"""Keep the raw, store and publish layers up to date as files, rows and changes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.feeds import HEADERS, PRODUCTS
from orderloom.incremental.arrivals import ingest_batch
from orderloom.incremental.merge import apply_changes
from orderloom.plans.landing import delivered_files, land
from orderloom.plans.product_rules import DEFAULT_PRODUCT_RULES, ProductRules
from orderloom.sources.deliveries import parse_whole_files
from orderloom.sources.warehouse import Transaction, Warehouse
from orderloom.streaming.sink import union_order_streams, split_by_feed, write_batches


def land_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each delivered file to its raw table, skipping any ``file_id`` already seen."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        duplicates = delivered_files(txn).join(
            batch.select("file_id"), "file_id", "left_semi"
        )
        land(txn, parse_whole_files(batch.join(duplicates, "file_id", "left_anti")))

    return write_batches(deliveries, warehouse, "deliveries", process_batch, interval)


def store_headers(
    headers: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Cast, validate and deduplicate raw headers into the store layer."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        ingest_batch(txn, {HEADERS: batch})

    return write_batches(headers, warehouse, "headers", process_batch, interval)


def publish_lines(
    headers: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Join raw headers and lines into the fact table, regardless of which arrives first.

    Products must already be loaded.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        ingest_batch(txn, split_by_feed(batch))

    return write_batches(
        union_order_streams(headers, lines),
        warehouse,
        "orders",
        process_batch,
        interval,
    )


def upsert_products(
    changes: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    rules: ProductRules = DEFAULT_PRODUCT_RULES,
) -> StreamingQuery:
    """Merge product changes into the dimension table, ignoring stale changes."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        apply_changes(txn, {PRODUCTS: batch}, rules)

    return write_batches(changes, warehouse, "product_changes", process_batch, interval)
