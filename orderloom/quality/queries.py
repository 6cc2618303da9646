"""Profiling and data quality queries over a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.feeds import HEADERS, LINES
from orderloom.plans.job import read_deliveries
from orderloom.plans.landing import extract
from orderloom.plans.sales import read_headers, read_sales, read_stored_products
from orderloom.quality import assumptions, losses
from orderloom.quality.raw_profiles import PROFILES, profile_raw_layer
from orderloom.sources.extracts import read_extract, read_raw
from orderloom.sources.warehouse import Warehouse


def profile_landed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV deliveries and summarize the main check results for each column."""
    warehouse = Warehouse.temporary(spark)
    extract(warehouse, read_deliveries(spark, data_dir))
    return profile_raw_layer(warehouse)


def raw_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table for reconciliation with the source."""
    return PROFILES["raw_table_counts"](read_extract(spark, data_dir))


def preview_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten product rows, exactly as landed."""
    return PROFILES["preview_raw_products"](read_extract(spark, data_dir))


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the id columns to identify candidate primary keys."""
    return PROFILES["key_profile"](read_extract(spark, data_dir))


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum value length of each raw column."""
    return PROFILES["column_widths"](read_extract(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw ids, most frequent first."""
    return PROFILES["duplicate_keys"](read_extract(spark, data_dir))


def duplicate_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for each duplicate product id, flagging the one deduplication keeps."""
    return PROFILES["duplicate_product_rows"](read_extract(spark, data_dir))


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for categories, flags, order dates and discounts."""
    return PROFILES["value_domains"](read_extract(spark, data_dir))


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of ids, numbers and dates."""
    return PROFILES["value_shapes"](read_extract(spark, data_dir))


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and nullability of each raw column from all of its values."""
    return PROFILES["suggest_column_types"](read_extract(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cannot be cast to their declared type."""
    return PROFILES["cast_failures"](read_extract(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required raw columns."""
    return PROFILES["null_violations"](read_extract(spark, data_dir))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw strings that exceed their column's maximum length."""
    return PROFILES["length_violations"](read_extract(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that cannot be parsed or are not unique after casting."""
    return PROFILES["primary_key_violations"](read_extract(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw lines whose order or product is missing from the store layer."""
    return PROFILES["foreign_key_violations"](read_extract(spark, data_dir))


def header_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the join from raw lines to raw headers for fan-out and unmatched lines."""
    return PROFILES["header_join_check"](read_extract(spark, data_dir))


def product_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the join from raw lines to typed products and count unmatched lines."""
    return PROFILES["product_join_check"](read_extract(spark, data_dir))


def price_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative prices, negative discounts and discounts above the price."""
    return PROFILES["price_rule_violations"](read_extract(spark, data_dir))


def category_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rule assigns each subcategory's category and the revenue it covers."""
    sales = read_sales(spark, data_dir)
    return assumptions.rule_coverage(sales.stored_products, sales.priced_lines)


def negative_amount_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize published lines with negative amounts by cause."""
    return assumptions.negative_amounts(read_sales(spark, data_dir).orders)


def date_repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputing the missing day in order dates distorts lead times."""
    return assumptions.repaired_lead_times(read_raw(spark, data_dir, HEADERS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published lines priced far from their product's median, e.g. misplaced decimals."""
    return assumptions.find_price_outliers(read_sales(spark, data_dir).orders)


def category_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subcategories whose rule conflicts with their most common source category."""
    return assumptions.rule_conflicts(read_stored_products(spark, data_dir))


def discount_reading_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how yearly revenue would change if discounts were rates instead of amounts."""
    return assumptions.compare_discount_interpretations(
        read_sales(spark, data_dir).orders
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down raw line counts and amounts by outcome: published or the rejection reason."""
    return losses.summarize_line_outcomes(
        read_raw(spark, data_dir, LINES),
        read_headers(spark, data_dir),
        read_stored_products(spark, data_dir),
    )


def resent_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how duplicate headers and lines differ from the retained rows."""
    raw_rows = {feed: read_raw(spark, data_dir, feed) for feed in (HEADERS, LINES)}
    return losses.summarize_duplicate_differences(raw_rows)


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders missing from the fact table, with their raw line counts."""
    sales = read_sales(spark, data_dir)
    return losses.unpublished_orders(
        sales.headers, sales.orders, read_raw(spark, data_dir, LINES)
    )
