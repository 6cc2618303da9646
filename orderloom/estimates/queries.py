"""Approximate and sampling queries over an extract directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.estimates import sketches
from orderloom.estimates.sampling import sample_by_key
from orderloom.feeds import HEADERS, LINES
from orderloom.plans.sales import read_sales
from orderloom.sources.extracts import raw_columns, read_extract
from orderloom.sources.warehouse import Warehouse

JOIN_AND_GROUPING_KEYS = {LINES: ["productid", "salesorderid"], HEADERS: ["customerid"]}


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, empty counts and approximate distinct counts for all raw columns."""
    return sketches.column_profile(raw_columns(read_extract(spark, data_dir)))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among the product, order and customer keys of the raw tables."""
    return sketches.find_heavy_hitters(
        raw_columns(read_extract(spark, data_dir), JOIN_AND_GROUPING_KEYS)
    )


def approx_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly customer sketches, and estimate distinct customers per period from them."""
    sales = read_sales(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as txn:
        sketches_df = sketches.build_monthly_customer_sketches(
            sales.priced_lines, sales.products
        )
        txn.replace(sketches.CUSTOMER_SKETCHES, sketches_df)
    return sketches.estimate_customers_by_period(
        warehouse.read(sketches.CUSTOMER_SKETCHES)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts by year and category."""
    sales = read_sales(spark, data_dir)
    return sketches.estimate_amount_quantiles(sales.priced_lines, sales.products)


def sample_whole_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of orders, each with all its published lines."""
    return sample_by_key(read_sales(spark, data_dir).orders, "sales_order_id", 0.1)
