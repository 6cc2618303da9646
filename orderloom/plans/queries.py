"""Batch jobs that run on a folder of extracts. Each builds a new temporary warehouse."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.feeds import HEADERS, LINES, PRODUCTS, Feed
from orderloom.operators.joins import union_all
from orderloom.operators.profiling import table_counts
from orderloom.plans.job import read_deliveries, run_job
from orderloom.plans.landing import delivery_report, extract, land, read_landed_extract
from orderloom.plans.layers import write_reports, describe_layers, refresh_layers
from orderloom.plans.quarantine import quarantine_report
from orderloom.plans.refresh import Refresh, build_temp_warehouse, refresh
from orderloom.sources.extracts import read_extract
from orderloom.sources.warehouse import Snapshot, Warehouse
from orderloom.tables import (
    LANDED_TABLES,
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    SALES_TABLES,
    STORE_HEADERS,
    STORE_LINES,
    STORE_PRODUCTS,
    Table,
)

# The layers' catalog views are shared across the whole Spark application.
_catalog_lock = threading.Lock()


def extract_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the layers, land the CSV deliveries, and return each file's status and row count."""
    return delivery_report(
        extract(Warehouse.temporary(spark), read_deliveries(spark, data_dir))
    )


def land_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the product files and return the raw table."""
    return _land_feed(spark, data_dir, PRODUCTS)


def land_order_headers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order header files and return the raw table."""
    return _land_feed(spark, data_dir, HEADERS)


def land_order_details_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order line files and return the raw table."""
    return _land_feed(spark, data_dir, LINES)


def store_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed products, deduplicated, validated and corrected."""
    return _load_table(spark, data_dir, STORE_PRODUCTS)


def store_sales_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed order headers, repairing order dates that are missing the day."""
    return _load_table(spark, data_dir, STORE_HEADERS)


def store_sales_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed order lines whose order and product exist."""
    return _load_table(spark, data_dir, STORE_LINES)


def publish_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the product dimension, with every color and category filled."""
    return _load_table(spark, data_dir, PUBLISH_PRODUCT)


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the order line fact table, with lead times and exact amounts."""
    return _load_table(spark, data_dir, PUBLISH_ORDERS)


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the CSV deliveries through all three layers and return both headline reports."""
    return run_job(spark, data_dir, Warehouse.temporary(spark).root)


def refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five tables, quarantining bad rows, and return reconciled counts per step."""
    audit_df = refresh(Warehouse.temporary(spark), read_extract(spark, data_dir))
    count_columns = ["rows_in", "rows_superseded", "rows_quarantined", "row_count"]
    return audit_df.select("step", "table_name", *count_columns).orderBy("step")


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five tables and list each rejected raw row with its reason."""
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, read_extract(spark, data_dir))
    return quarantine_report(warehouse.snapshot())


def refresh_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict refreshes from the deliveries, then the raw tables; report visible row counts."""
    warehouse = Warehouse.temporary(spark)
    landed_extract = read_landed_extract(
        extract(warehouse, read_deliveries(spark, data_dir))
    )
    run_results = []
    for run_no, raw_extract in enumerate(
        [landed_extract, read_extract(spark, data_dir)], 1
    ):
        audit_df = refresh(warehouse, raw_extract, strict=True)
        visible_counts_df = _visible_row_counts(warehouse.snapshot(), "visible_rows")
        run_results.append(
            audit_df.join(visible_counts_df, "table_name").selectExpr(
                f"{run_no} AS run_no",
                "step",
                "table_name",
                "rows_quarantined AS violating_rows",
                "committed",
                "visible_rows",
            )
        )
    return union_all(run_results).orderBy("run_no", "step")


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the store layer; report visible row counts before and after resuming."""
    warehouse = Warehouse.temporary(spark)
    run_id = "nightly"
    Refresh(warehouse, read_extract(spark, data_dir), run_id).load(STORE_LINES)
    counts_after_stop_df = _visible_row_counts(
        warehouse.snapshot(), "rows_visible_after_stop"
    )
    audit_df = refresh(warehouse, read_extract(spark, data_dir), run_id=run_id)
    return (
        audit_df.select("step", "table_name", "loaded_in_attempt")
        .join(counts_after_stop_df, "table_name")
        .join(_visible_row_counts(warehouse.snapshot(), "row_count"), "table_name")
        .select(
            "step",
            "table_name",
            "loaded_in_attempt",
            "rows_visible_after_stop",
            "row_count",
        )
        .orderBy("step")
    )


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all eight tables as layer.name, write both reports, and profile their columns."""
    warehouse = Warehouse.temporary(spark)
    with _catalog_lock:
        refresh_layers(warehouse, read_extract(spark, data_dir))
        write_reports(spark, f"{warehouse.root}/reports")
        return describe_layers(spark)


def truncate_with_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts after loading, truncating the headers, and truncating the dimension."""
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, read_extract(spark, data_dir))
    snapshots = [warehouse.snapshot()]
    for table in (STORE_HEADERS, PUBLISH_PRODUCT):
        with warehouse.transaction() as txn:
            txn.truncate(table)
        snapshots.append(warehouse.snapshot())
    return union_all(
        _visible_row_counts(snapshot, "row_count").select(
            lit(stage).alias("stage"), "*"
        )
        for stage, snapshot in enumerate(snapshots)
    )


def _land_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as txn:
        land(txn, read_deliveries(spark, data_dir).only(feed), [feed])
    return warehouse.read(LANDED_TABLES[feed])


def _load_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return build_temp_warehouse(spark, data_dir, table).read(table).drop("source_row")


def _visible_row_counts(snapshot: Snapshot, output_col: str) -> DataFrame:
    counts_df = table_counts(
        {table.name: snapshot.read(table) for table in SALES_TABLES}
    )
    return counts_df.withColumnRenamed("row_count", output_col)
