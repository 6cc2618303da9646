"""Validate load assumptions against the accepted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr

from orderloom.feeds import HEADERS
from orderloom.functions.conversions import is_year_month
from orderloom.functions.dates import lead_time
from orderloom.functions.money import AMOUNT, MONEY, null_to_zero, revenue
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import exact_percentiles
from orderloom.plans.product_rules import DEFAULT_PRODUCT_RULES, ProductRules
from orderloom.plans.sales import first_valid_per_key
from orderloom.reports.revenue import CATEGORY, SUBCATEGORY, order_year
from orderloom.runtime.scratch import materialize


def rule_coverage(
    stored_products: DataFrame,
    orders: DataFrame,
    rules: ProductRules = DEFAULT_PRODUCT_RULES,
) -> DataFrame:
    """Return the product count and revenue covered by each category rule, by subcategory."""
    product_revenue = orders.groupBy("product_id").agg(revenue())
    return (
        rules.complete(stored_products.withColumn("rule_no", rules.deciding_rule()))
        .join(product_revenue, "product_id", "left")
        .groupBy("rule_no", CATEGORY, SUBCATEGORY)
        .agg(
            count("*").alias("product_count"),
            null_to_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def rule_conflicts(
    stored_products: DataFrame, rules: ProductRules = DEFAULT_PRODUCT_RULES
) -> DataFrame:
    """Find subcategories whose derived category differs from their most common source category.

    Similar products then get different categories depending on whether the field was populated.
    """
    category_counts = stored_products.groupBy(
        SUBCATEGORY, col(CATEGORY).alias("given")
    ).count()
    most_common = category_counts.groupBy(SUBCATEGORY).agg(
        expr(
            "min(struct(-count AS lack, given)) FILTER (WHERE given IS NOT NULL) AS usual"
        ),
        expr("sum(IF(given IS NULL, count, 0)) AS filled_products"),
    )
    return most_common.select(
        SUBCATEGORY,
        col("usual.given").alias("source_category"),
        (-col("usual.lack")).alias("source_products"),
        rules.derived_category.alias("rule_category"),
        "filled_products",
    ).filter("source_category <> rule_category AND filled_products > 0")


def compare_discount_interpretations(orders: DataFrame) -> DataFrame:
    """Compare yearly revenue with discounts treated as amounts (as published) and as rates.

    Only a discount in (0, 1] could be a rate; other lines contribute equally to both totals.
    """
    is_ambiguous = "unit_price_discount > 0 AND unit_price_discount <= 1"
    amount_if_rate = "round(order_qty * unit_price * (1 - unit_price_discount), 4)"
    return (
        orders.groupBy(order_year())
        .agg(
            expr(f"count_if({is_ambiguous}) AS ambiguous_lines"),
            revenue(),
            F.sum(
                expr(f"IF({is_ambiguous}, {amount_if_rate}, {AMOUNT})").cast(MONEY)
            ).alias("revenue_if_rate"),
        )
        .withColumn("difference", expr("revenue_if_rate - revenue"))
    )


def negative_amounts(orders: DataFrame) -> DataFrame:
    """Summarize lines with a negative amount by cause; only single-unit returns are expected."""
    cause = expr("""CASE WHEN order_qty = -1 THEN 'single_return'
                WHEN order_qty < -1 THEN 'larger_return'
                WHEN unit_price < 0 THEN 'negative_price'
                ELSE 'discount_above_price' END""")
    return (
        orders.filter(col(AMOUNT) < 0)
        .groupBy(cause.alias("cause"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("sales_order_id").alias("order_count"),
            revenue().alias("amount"),
        )
    )


def repaired_lead_times(raw_headers: DataFrame) -> DataFrame:
    """Compare lead times by whether the order date was defaulted to the first of the month."""
    flagged = raw_headers.withColumn("was_repaired", is_year_month(col("orderdate")))
    return (
        first_valid_per_key(flagged, HEADERS, "was_repaired")
        .groupBy(order_year(), "was_repaired")
        .agg(
            count("*").alias("order_count"),
            count_if(expr("ship_date < order_date")).alias("reversed_count"),
            avg(lead_time()).alias("avg_lead_time_in_business_days"),
        )
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's exact median."""
    priced_lines = materialize(
        orders.filter("unit_price > 0").select(
            "sales_order_detail_id", "product_id", "unit_price"
        )
    )
    # A bucket width of 10 caps both the distinct prices per bucket and the bucket count at 100,000.
    price_bucket = expr("unit_price DIV 10")
    medians = exact_percentiles(
        priced_lines, ["product_id"], "unit_price", {"median_price": 50}, price_bucket
    )
    price = col("unit_price")
    median = col("median_price")
    return (
        lookup_join(
            priced_lines, medians.filter(col("row_count") >= min_lines), "product_id"
        )
        .filter((price > median * factor) | (price * factor < median))
        .select(*priced_lines.columns, median)
    )
