"""Product reports: margins, ABC classification and peak demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, unix_date, when

from orderloom.functions.money import MONEY, null_to_zero, ratio, revenue
from orderloom.operators.ranking import first_per_key
from orderloom.operators.rules import first_match
from orderloom.operators.slices import assign_range_slices, running_totals
from orderloom.reports.revenue import CATEGORY

# A product gets the first class whose limit exceeds the revenue share (%) of all products above it.
ABC_LIMITS = {"A": 80, "B": 95}


def margins(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue minus standard cost for every product, sold or not. Freight is excluded."""
    product_sales = orders.groupBy("product_id").agg(
        F.sum("order_qty").alias("net_units"),
        revenue(),
        F.max("order_date").alias("last_order_date"),
    )
    net_units = null_to_zero("net_units")
    product_revenue = null_to_zero("revenue")
    cost = (net_units * col("standard_cost")).cast(MONEY)
    return products.join(product_sales, "product_id", "left").select(
        "product_id",
        CATEGORY,
        net_units.alias("net_units"),
        product_revenue.alias("revenue"),
        cost.alias("total_cost"),
        (product_revenue - cost).alias("margin"),
        when(product_revenue > 0, ratio(product_revenue - cost, product_revenue)).alias(
            "margin_rate"
        ),
        "last_order_date",
    )


def abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = orders.groupBy("product_id").agg(revenue()).filter("revenue > 0")
    order_by = [desc("revenue"), asc("product_id")]
    measures = {"cumulative_revenue": col("revenue"), "revenue_position": lit(1)}
    ranked = running_totals(
        assign_range_slices(product_revenue, [], order_by),
        [],
        order_by,
        measures,
        grand_total="total",
    )
    class_rules = [
        (expr(f"(cumulative_revenue - revenue) * 100 < total * {percent}"), name)
        for name, percent in ABC_LIMITS.items()
    ]
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_position",
        "cumulative_revenue",
        first_match(class_rules, "C").alias("abc_class"),
    )


def peak_demand(
    orders: DataFrame, products: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare each product's peak ``window_days`` demand to its reorder point, ignoring returns.

    The rolling window runs over daily totals, so even a best seller has at most one row per day.
    """
    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - window_days, 0)
    )
    demand = (
        orders.filter("order_qty > 0")
        .groupBy("product_id", "order_date")
        .agg(F.sum("order_qty").alias("units"))
        .withColumn("peak_units", F.sum("units").over(rolling_window))
    )
    peaks = first_per_key(demand, ["product_id"], "peak_units DESC, order_date")
    return peaks.join(products, "product_id").selectExpr(
        "product_id",
        "peak_units",
        "order_date AS peak_end_date",
        "reorder_point",
        "peak_units > reorder_point AS exceeds_reorder_point",
    )
