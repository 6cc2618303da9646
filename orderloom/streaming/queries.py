"""Backfill the streaming jobs from a folder of extracts, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from orderloom.feeds import HEADERS, LINES, PRODUCTS, Feed
from orderloom.plans.landing import delivery_report
from orderloom.plans.refresh import build_temp_warehouse
from orderloom.sources.extracts import read_changes, read_packed_deliveries, read_raw
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import alerts, loads, monitors
from orderloom.streaming.replay import backfill
from orderloom.tables import PUBLISH_ORDERS, PUBLISH_PRODUCT, STORE_HEADERS


def stream_land_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV deliveries into the raw layer and return each file's status and row count."""
    warehouse = Warehouse.temporary(spark)
    deliveries = read_packed_deliveries(spark, data_dir)
    backfill(
        partial(loads.land_deliveries, warehouse=warehouse),
        [deliveries],
        col("file_id"),
    )
    return delivery_report(warehouse.snapshot())


def stream_store_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw headers into the store layer and return the typed table."""
    warehouse = Warehouse.temporary(spark)
    _backfill_raw(loads.store_headers, warehouse, data_dir, HEADERS)
    return warehouse.read(STORE_HEADERS).drop("source_row")


def stream_publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the header and line streams into the fact table and return it."""
    warehouse = build_temp_warehouse(spark, data_dir, PUBLISH_PRODUCT)
    _backfill_raw(loads.publish_lines, warehouse, data_dir, HEADERS, LINES)
    return warehouse.read(PUBLISH_ORDERS)


def stream_product_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the product changes into the published dimension table and return it."""
    warehouse = build_temp_warehouse(spark, data_dir, PUBLISH_PRODUCT)
    changes = read_changes(spark, data_dir, PRODUCTS)
    backfill(
        partial(loads.upsert_products, warehouse=warehouse),
        [changes],
        col("change_seq"),
    )
    return warehouse.read(PUBLISH_PRODUCT)


def stream_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for lines whose header did not arrive within 24 hours of them."""
    warehouse = Warehouse.temporary(spark)
    _backfill_raw(alerts.watch_unmatched_lines, warehouse, data_dir, HEADERS, LINES)
    alerts.flush_pending_alerts(warehouse)
    return warehouse.read(alerts.UNMATCHED_LINES)


def stream_top_color_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines and return each year's top color by revenue."""
    warehouse = build_temp_warehouse(spark, data_dir, PUBLISH_PRODUCT, STORE_HEADERS)
    _backfill_raw(monitors.track_top_colors, warehouse, data_dir, LINES)
    return warehouse.read(monitors.TOP_COLORS).orderBy("year")


def stream_lead_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead times and late header counts by sales channel over four-week sliding windows."""
    warehouse = Warehouse.temporary(spark)
    _backfill_raw(monitors.track_lead_times, warehouse, data_dir, HEADERS)
    return monitors.lead_time_windows(warehouse.snapshot())


def stream_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, price rule violations and returns in each day's incoming lines."""
    warehouse = Warehouse.temporary(spark)
    _backfill_raw(monitors.track_line_quality, warehouse, data_dir, LINES)
    return warehouse.read(monitors.LINE_QUALITY)


def _backfill_raw(
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    data_dir: str,
    *feeds: Feed,
) -> None:
    sources = [read_raw(warehouse.spark, data_dir, feed) for feed in feeds]
    backfill(
        partial(job, warehouse=warehouse), sources, unix_date(to_date("loaded_at"))
    )
