"""Revenue by color, category, month and salesperson."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    lag,
    when,
    year,
)

from orderloom.functions.dates import month_start
from orderloom.functions.money import null_to_zero, ratio, revenue
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import top_ranked, with_rank
from orderloom.operators.spans import expand_months
from orderloom.runtime.scratch import materialize

CATEGORY = "product_category_name"
SUBCATEGORY = "product_sub_category_name"


def order_year() -> Column:
    return year("order_date").alias("year")


def yearly_product_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by year and product."""
    return orders.groupBy(order_year(), "product_id").agg(
        count("*").alias("line_count"), revenue()
    )


def color_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by year and color."""
    colors = products.select("product_id", "color")
    return sum_by_color(yearly_product_revenue(orders).join(colors, "product_id"))


def sum_by_color(partial_aggregates: DataFrame) -> DataFrame:
    """Sum partial ``line_count`` and ``revenue`` aggregates by year and color."""
    return partial_aggregates.groupBy("year", "color").agg(
        F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue")
    )


def top_colors(by_color: DataFrame) -> DataFrame:
    """Return each year's highest-revenue color from ``color_revenue`` output, including ties."""
    return top_ranked(by_color, ["year"], "revenue").select("year", "color", "revenue")


def rank_colors(by_color: DataFrame) -> DataFrame:
    """Add each color's yearly rank and revenue share to ``color_revenue`` output."""
    by_color = materialize(by_color)
    totals = by_color.groupBy("year").agg(F.sum("revenue").alias("total"))
    return lookup_join(
        with_rank(by_color, ["year"], "revenue", "color"), totals, "year"
    ).select(
        *by_color.columns,
        "revenue_rank",
        ratio(col("revenue"), col("total")).alias("revenue_share"),
    )


def best_sellers(orders: DataFrame, products: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by revenue per year and category, including ties."""
    product_revenue = yearly_product_revenue(orders).join(products, "product_id")
    return top_ranked(product_revenue, ["year", CATEGORY], "revenue", top_n).select(
        "year", CATEGORY, "product_id", "product_desc", "revenue", "revenue_rank"
    )


def rollup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up revenue, units and distinct orders by year, category and subcategory.

    ``depth`` is the number of these levels that a row is grouped by.
    """
    levels = ["year", CATEGORY, SUBCATEGORY]
    lines = lookup_join(
        orders, products.select("product_id", CATEGORY, SUBCATEGORY), "product_id"
    )
    # Count each order once per subcategory. To avoid double counting in subtotals, count only
    # its first row within the category or year.
    order_window = Window.partitionBy("sales_order_id").orderBy(CATEGORY)
    previous_category = lag(CATEGORY).over(order_window)
    base_agg = (
        lines.groupBy("sales_order_id", order_year(), CATEGORY, SUBCATEGORY)
        .agg(revenue(), F.sum("order_qty").alias("net_units"))
        .withColumn("before", previous_category)
        .groupBy(levels)
        .agg(
            *(F.sum(c).alias(c) for c in ("revenue", "net_units")),
            expr("count(*) AS in_subcategory"),
            expr(f"count_if(before IS DISTINCT FROM {CATEGORY}) AS in_category"),
            expr("count_if(before IS NULL) AS in_year"),
        )
    )
    depth = len(levels) - bit_count(grouping_id())
    return (
        base_agg.rollup(levels)
        .agg(
            depth.alias("depth"),
            *(F.sum(c).alias(c) for c in base_agg.columns[len(levels) :]),
        )
        .selectExpr(
            "depth",
            *levels,
            "revenue",
            "net_units",
            "CASE depth WHEN 3 THEN in_subcategory WHEN 2 THEN in_category ELSE in_year END"
            " AS order_count",
        )
    )


def monthly_growth(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly revenue, year-to-date revenue and year-over-year growth per category.

    Gaps between a category's first and last month are filled with zero revenue.
    """
    monthly_revenue = materialize(
        orders.groupBy("product_id", month_start("order_date").alias("order_month"))
        .agg(revenue())
        .join(products.select("product_id", CATEGORY), "product_id")
        .groupBy(CATEGORY, "order_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    month_ranges = monthly_revenue.groupBy(CATEGORY).agg(
        F.min("order_month").alias("first"), F.max("order_month").alias("last")
    )
    category_window = Window.partitionBy(CATEGORY).orderBy("order_month")
    ytd_window = Window.partitionBy(CATEGORY, year("order_month")).orderBy(
        "order_month"
    )
    current = col("revenue")
    prior = col("prior_year_revenue")
    return (
        expand_months(month_ranges, "first", "last", "order_month")
        .join(monthly_revenue, [CATEGORY, "order_month"], "left")
        .select(CATEGORY, "order_month", null_to_zero("revenue").alias("revenue"))
        .withColumn("year_to_date", F.sum(current).over(ytd_window))
        .withColumn("prior_year_revenue", lag(current, 12).over(category_window))
        .withColumn("growth", when(prior > 0, ratio(current - prior, prior)))
    )


def sales_person_performance(orders: DataFrame) -> DataFrame:
    """Return order count, customer count, revenue and rank per salesperson and year.

    Sales without a salesperson are grouped into one unranked row per year.
    """
    yearly_sales = materialize(
        orders.groupBy(order_year(), "sales_person_id", "customer_id", "sales_order_id")
        .agg(revenue())
        .groupBy("year", "sales_person_id")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    assisted_sales = yearly_sales.filter("sales_person_id IS NOT NULL")
    ranked = with_rank(assisted_sales, ["year"], "revenue", "sales_person_id")
    return ranked.unionByName(
        yearly_sales.filter("sales_person_id IS NULL"), allowMissingColumns=True
    )
