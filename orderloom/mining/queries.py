"""Graph and market basket analyses over a directory of source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.mining.accounts import billing_groups
from orderloom.plans.sales import read_headers, read_sales


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's billing group, based on shared account numbers."""
    return billing_groups(read_headers(spark, data_dir))
