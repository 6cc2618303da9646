"""Incremental jobs that run on a folder of extracts, each against a new temporary warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from orderloom.feeds import HEADERS, LINES, PRODUCTS
from orderloom.functions.dates import month_start
from orderloom.functions.money import AMOUNT, MONEY, null_to_zero, revenue
from orderloom.incremental.arrivals import load_arrivals
from orderloom.incremental.changes import build_corrected_sales, filter_affected_lines
from orderloom.incremental.compaction import compact_months, list_fact_files
from orderloom.incremental.history import (
    build_product_versions,
    publish_history,
    revenue_by_color_as_of_order,
)
from orderloom.incremental.holds import compare_holds
from orderloom.incremental.merge import merge_changes
from orderloom.incremental.summaries import restate_colors
from orderloom.operators.diff import diff_rows
from orderloom.operators.joins import lookup_join
from orderloom.plans.refresh import build_temp_warehouse
from orderloom.plans.sales import (
    Sales,
    first_valid_per_key,
    enrich_order_lines,
    build_product_dimension,
    read_headers,
    read_sales,
    read_stored_products,
)
from orderloom.runtime.scratch import materialize
from orderloom.sources.extracts import (
    read_all_changes,
    read_changes,
    read_extract,
    read_raw,
)
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import PUBLISH_ORDERS, PUBLISH_PRODUCT, STORE_HEADERS

FIRST_LOAD_CUTOFF = datetime(2025, 7, 1)


def merge_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension, merge its change feed, and return the result."""
    warehouse = build_temp_warehouse(spark, data_dir, PUBLISH_PRODUCT)
    merge_changes(warehouse, {PRODUCTS: read_changes(spark, data_dir, PRODUCTS)})
    return warehouse.read(PUBLISH_PRODUCT)


def merge_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order headers, merge corrections and cancellations, and return the result."""
    warehouse = build_temp_warehouse(spark, data_dir, STORE_HEADERS)
    merge_changes(warehouse, {HEADERS: read_changes(spark, data_dir, HEADERS)})
    return warehouse.read(STORE_HEADERS).drop("source_row")


def merge_publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table, merge the line, header and product changes, and return the result."""
    warehouse = build_temp_warehouse(spark, data_dir, PUBLISH_ORDERS)
    merge_changes(warehouse, read_all_changes(spark, data_dir))
    return warehouse.read(PUBLISH_ORDERS)


def quarantine_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes and report which lines were released, are still held or are newly held."""
    warehouse = build_temp_warehouse(spark, data_dir, PUBLISH_ORDERS)
    before = warehouse.snapshot()
    fact_delta = merge_changes(warehouse, read_all_changes(spark, data_dir))
    return compare_holds(before, warehouse.snapshot(), fact_delta)


def compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by load and order month, compact it, and count files per month."""
    warehouse = Warehouse.temporary(spark, by_month=True)
    month = month_start("order_date")
    lines = first_valid_per_key(read_raw(spark, data_dir, LINES), LINES, "loaded_at")
    priced = enrich_order_lines(lines, read_headers(spark, data_dir)).filter(
        f"{AMOUNT} IS NOT NULL"
    )
    fact = lookup_join(
        priced, read_stored_products(spark, data_dir), PRODUCTS.key, "left_semi"
    )
    partition_cols = {"load_month": month_start("loaded_at"), "month": month}
    rebalanced = fact.withColumns(partition_cols).hint("rebalance", *partition_cols)
    with warehouse.transaction() as txn:
        txn.attach(
            PUBLISH_ORDERS,
            warehouse.stage_apart(PUBLISH_ORDERS, rebalanced, **partition_cols),
        )

    def get_monthly_file_stats(*agg_exprs: str) -> DataFrame:
        files = list_fact_files(warehouse.snapshot())
        return materialize(files.groupBy("order_month").agg(*map(expr, agg_exprs)))

    load_month = "regexp_extract(file, 'load_month=([^/]+)')"
    before = get_monthly_file_stats(
        f"count(DISTINCT {load_month}) AS load_months", "count(*) AS files_before"
    )
    compact_months(warehouse)
    after = get_monthly_file_stats(
        "count(*) AS files_after", "sum(bytes) AS bytes_after"
    )
    monthly_totals = (
        warehouse.read(PUBLISH_ORDERS)
        .groupBy(month.alias("order_month"))
        .agg(count("*").alias("row_count"), revenue())
    )
    metrics = [
        "load_months",
        "row_count",
        "revenue",
        "files_before",
        "files_after",
        "bytes_after",
    ]
    file_stats = before.join(after, "order_month")
    return monthly_totals.join(file_stats, "order_month").select(
        "order_month", *metrics
    )


def append_new_arrivals(
    spark: SparkSession, data_dir: str, first_load_cutoff: datetime = FIRST_LOAD_CUTOFF
) -> DataFrame:
    """Load the fact table in two increments and return line counts per order month after each."""
    warehouse = build_temp_warehouse(spark, data_dir, PUBLISH_PRODUCT, by_month=True)
    extract = read_extract(spark, data_dir)
    month = month_start("order_date").alias("order_month")

    load_arrivals(warehouse, extract, before=first_load_cutoff)
    before = (
        warehouse.read(PUBLISH_ORDERS)
        .groupBy(month)
        .agg(count("*").alias("rows_before"))
    )
    load_arrivals(warehouse, extract)
    after = (
        warehouse.read(PUBLISH_ORDERS)
        .groupBy(month)
        .agg(count("*").alias("rows_after"), revenue().alias("revenue_after"))
    )
    metrics = [
        null_to_zero(name).alias(name)
        for name in ("rows_before", "rows_after", "revenue_after")
    ]
    return before.join(after, "order_month", "full").select("order_month", *metrics)


def fact_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the original and corrected fact table."""
    changes = read_all_changes(spark, data_dir)
    extract = filter_affected_lines(read_extract(spark, data_dir), changes)
    corrected = build_corrected_sales(extract, changes)
    delta = (null_to_zero(f"new.{AMOUNT}") - null_to_zero(f"old.{AMOUNT}")).cast(MONEY)
    return diff_rows(Sales.derive(extract).orders, corrected.orders, LINES.key).select(
        LINES.key, "change_kind", "changed_columns", delta.alias("amount_delta")
    )


def restate_color_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate stored revenue by year and color, flagging each year's top color before and after."""
    warehouse = build_temp_warehouse(spark, data_dir, PUBLISH_ORDERS)
    return restate_colors(warehouse, read_all_changes(spark, data_dir))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's color, category and list price."""
    dimension = build_product_dimension(read_stored_products(spark, data_dir))
    changes = read_changes(spark, data_dir, PRODUCTS)
    return publish_history(Warehouse.temporary(spark), dimension, changes)


def color_revenue_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue by product color as of the order date."""
    sales = read_sales(spark, data_dir)
    versions = build_product_versions(
        sales.products, read_changes(spark, data_dir, PRODUCTS)
    )
    return revenue_by_color_as_of_order(sales.orders, versions)
