"""Business reports computed directly from a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from orderloom.plans.sales import read_headers, read_sales
from orderloom.reports import customers, lead_time, orders, products, revenue
from orderloom.sources.extracts import read_closure_days


def top_color_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue color for each year, including ties."""
    sales = read_sales(spark, data_dir)
    revenue_by_color = revenue.color_revenue(sales.priced_lines, sales.products)
    return revenue.top_colors(revenue_by_color).orderBy("year")


def avg_lead_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average lead time in business days per category, longest first."""
    sales = read_sales(spark, data_dir)
    avg_lead_times = lead_time.average_by_category(sales.priced_lines, sales.products)
    return avg_lead_times.orderBy(desc("avg_lead_time_in_business_days"))


def revenue_by_year_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, rank and revenue share by year and color."""
    sales = read_sales(spark, data_dir)
    return revenue.rank_colors(
        revenue.color_revenue(sales.priced_lines, sales.products)
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per category and year, including ties."""
    sales = read_sales(spark, data_dir)
    return revenue.best_sellers(sales.priced_lines, sales.products)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and orders by year, category and subcategory, with all subtotals."""
    sales = read_sales(spark, data_dir)
    return revenue.rollup(sales.priced_lines, sales.products)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, year-to-date revenue and year-over-year growth per category."""
    sales = read_sales(spark, data_dir)
    return revenue.monthly_growth(sales.priced_lines, sales.products)


def sales_person_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by revenue per year, with a separate row for unassisted sales."""
    return revenue.sales_person_performance(read_sales(spark, data_dir).orders)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each order, counting freight once per order."""
    sales = read_sales(spark, data_dir)
    return orders.totals(sales.headers, sales.orders)


def freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's freight across its order lines."""
    return orders.allocate_freight(read_sales(spark, data_dir).orders)


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost and margin per product."""
    sales = read_sales(spark, data_dir)
    return products.margins(sales.priced_lines, sales.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign each an ABC class."""
    return products.abc_classes(read_sales(spark, data_dir).orders)


def peak_demand_vs_reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's peak 28-day demand with its reorder point."""
    sales = read_sales(spark, data_dir)
    return products.peak_demand(sales.priced_lines, sales.products)


def order_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per calendar day between each order's order date and ship date."""
    return lead_time.calendar_days(read_headers(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day backlog of unshipped orders and revenue for each date."""
    sales = read_sales(spark, data_dir)
    return lead_time.backlog(sales.headers, sales.orders)


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of lead time by category and sales channel."""
    sales = read_sales(spark, data_dir)
    return lead_time.percentiles(sales.priced_lines, sales.products)


def lead_time_with_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's lead time, excluding shipping closure days."""
    closures = read_closure_days(spark, data_dir)
    return lead_time.net_of_closures(read_headers(spark, data_dir), closures)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original purchase."""
    return customers.returns_with_purchases(read_sales(spark, data_dir).orders)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention and revenue by first-order month and months since first order."""
    return customers.cohorts(read_sales(spark, data_dir).orders)
