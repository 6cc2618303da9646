"""Entry points that train and apply each model on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.models.anomalies import score_orders
from orderloom.models.categories import predict_categories
from orderloom.models.forecast import forecast_orders
from orderloom.models.lead_times import predict_lead_times
from orderloom.models.recommendations import recommend
from orderloom.models.segments import segment_customers
from orderloom.plans.sales import read_sales, read_stored_products

# Orders on or after this date are held out of training and used to evaluate predictions.
HOLDOUT_START = date(2025, 1, 1)


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's predicted category alongside its source category, if any."""
    return predict_categories(read_stored_products(spark, data_dir))


def predict_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual lead time of each order in the holdout period."""
    sales = read_sales(spark, data_dir)
    return predict_lead_times(sales.headers, sales.orders, HOLDOUT_START)


def forecast_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly orders per category for the holdout year."""
    sales = read_sales(spark, data_dir)
    return forecast_orders(sales.priced_lines, sales.products, HOLDOUT_START.year)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, order count, revenue and segment (one of five)."""
    return segment_customers(read_sales(spark, data_dir).orders)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, based on purchases before the holdout period."""
    return recommend(read_sales(spark, data_dir).orders, HOLDOUT_START)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published order's anomaly score within its sales channel and the main driver."""
    sales = read_sales(spark, data_dir)
    return score_orders(sales.priced_lines, sales.products)
