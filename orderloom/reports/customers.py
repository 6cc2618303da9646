"""Customer reports: product returns and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from orderloom.functions.dates import month_number, month_start
from orderloom.functions.money import revenue
from orderloom.operators.joins import as_of_join, lookup_join
from orderloom.runtime.scratch import materialize


def returns_with_purchases(orders: DataFrame) -> DataFrame:
    """Match each return line to the customer's latest purchase of the product on an earlier day.

    Only the last purchase of each day can match, so both purchases and returns are reduced to one
    row per customer, product and day before the as-of join.
    """
    line_key = "sales_order_detail_id"
    join_keys = ["customer_id", "product_id"]
    daily_keys = [*join_keys, "order_date"]
    lines = materialize(orders.select(line_key, *daily_keys, "order_qty", "unit_price"))
    returns = lines.filter("order_qty < 0")
    purchases = (
        lookup_join(
            lines.filter("order_qty > 0"),
            returns.select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(daily_keys)
        .agg(
            F.max(line_key).alias("purchase_detail_id"),
            max_by("unit_price", line_key).alias("paid"),
        )
        .withColumn("purchase_date", col("order_date"))
    )
    return_days = returns.select(daily_keys).distinct()
    matches = as_of_join(
        return_days, purchases, join_keys, "order_date", inclusive=False
    )
    return lookup_join(returns, matches, daily_keys).selectExpr(
        f"{line_key} AS return_detail_id",
        *join_keys,
        "purchase_detail_id",
        "datediff(order_date, purchase_date) AS days_since_purchase",
        "unit_price - paid AS price_difference",
    )


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month.

    Both windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since_first = month_number("order_month") - month_number("cohort_month")
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(revenue())
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since_first.alias("months_since_first"))
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since_first",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )
