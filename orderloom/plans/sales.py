"""Lazy transformations that define the five sales tables. Nothing here writes data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.feeds import HEADERS, LINES, PRODUCTS, Feed
from orderloom.functions.dates import lead_time
from orderloom.functions.money import AMOUNT, line_amount
from orderloom.operators.conform import conform
from orderloom.operators.joins import lookup_join, mark_present
from orderloom.operators.ranking import first_per_key
from orderloom.plans.product_rules import DEFAULT_PRODUCT_RULES, ProductRules
from orderloom.sources.extracts import ByFeed, read_extract, read_raw
from orderloom.sources.warehouse import Snapshot
from orderloom.tables import (
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    STORE_HEADERS,
    STORE_PRODUCTS,
)


def first_valid_per_key(raw: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Return the earliest loaded valid row for each typed key, including its ``source_row``."""
    return first_per_key(
        conform(raw, feed, "source_row", *extra_columns), [feed.key], "source_row"
    )


def deduplicate_raw_products(raw_products: DataFrame) -> DataFrame:
    """Deduplicate by raw product id, preferring rows with a category, then the earliest row.

    This runs before type casting, so invalid values in discarded rows have no effect.
    """
    order_by = "(trim(productcategoryname) <> '') IS TRUE DESC, source_row"
    return first_per_key(raw_products, ["productid"], order_by)


def build_store_products(
    raw_products: DataFrame, rules: ProductRules = DEFAULT_PRODUCT_RULES
) -> DataFrame:
    """Build ``store_products`` from the raw products."""
    return rules.correct(
        first_valid_per_key(deduplicate_raw_products(raw_products), PRODUCTS)
    )


def build_product_dimension(
    stored_products: DataFrame, rules: ProductRules = DEFAULT_PRODUCT_RULES
) -> DataFrame:
    """Build ``publish_product`` from the stored products."""
    return PUBLISH_PRODUCT.project(rules.complete(stored_products))


def flag_orphan_lines(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``reason``: 'missing_order' or 'missing_product' for an orphan, otherwise null."""
    flagged = mark_present(lines, headers, HEADERS.key, "has_order")
    flagged = mark_present(flagged, products, PRODUCTS.key, "has_product")
    return flagged.selectExpr(
        *lines.columns,
        """CASE WHEN NOT has_order THEN 'missing_order'
                WHEN NOT has_product THEN 'missing_product' END AS reason""",
    )


def enrich_order_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add header fields, lead time and amount to each line; the amount is null on overflow."""
    enriched_headers = (
        headers.drop("source_row")
        .withColumn("lead_time_in_business_days", lead_time())
        .withColumnRenamed("freight", "total_order_freight")
    )
    return lookup_join(
        lines.withColumn(AMOUNT, line_amount()), enriched_headers, HEADERS.key
    )


@dataclass(frozen=True)
class Sales:
    """Input tables for analyses, read from a warehouse or derived on the fly.

    ``orders`` is the fact table and ``products`` the dimension. ``priced_lines`` is the fact table
    before the product foreign key check: an analysis that joins ``products`` applies that check
    implicitly, so it can start from ``priced_lines`` and save a join.
    """

    stored_products: DataFrame
    headers: DataFrame
    products: DataFrame
    priced_lines: DataFrame
    orders: DataFrame

    @classmethod
    def derive(
        cls, extract: ByFeed, rules: ProductRules = DEFAULT_PRODUCT_RULES
    ) -> Sales:
        """Derive the tables a refresh would build from the raw rows, dropping invalid rows."""
        return cls.assemble(
            build_store_products(extract[PRODUCTS], rules),
            first_valid_per_key(extract[HEADERS], HEADERS),
            first_valid_per_key(extract[LINES], LINES),
            rules,
        )

    @classmethod
    def assemble(
        cls,
        products: DataFrame,
        headers: DataFrame,
        lines: DataFrame,
        rules: ProductRules,
    ) -> Sales:
        """Build the tables from typed, deduplicated rows; ``lines`` may include orphans."""
        priced_lines = enrich_order_lines(lines, headers).filter(
            f"{AMOUNT} IS NOT NULL"
        )
        matched_lines = lookup_join(
            priced_lines, products.select(PRODUCTS.key), PRODUCTS.key, "left_semi"
        )
        return cls(
            stored_products=products,
            headers=headers,
            products=build_product_dimension(products, rules),
            priced_lines=PUBLISH_ORDERS.project(priced_lines),
            orders=PUBLISH_ORDERS.project(matched_lines),
        )

    @classmethod
    def published(cls, snapshot: Snapshot) -> Sales:
        """Read the tables from a warehouse snapshot."""
        fact = snapshot.read(PUBLISH_ORDERS)
        return cls(
            stored_products=snapshot.read(STORE_PRODUCTS),
            headers=snapshot.read(STORE_HEADERS),
            products=snapshot.read(PUBLISH_PRODUCT),
            priced_lines=fact,
            orders=fact,
        )


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Derive the sales tables from a directory of extracts."""
    return Sales.derive(read_extract(spark, data_dir))


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ``store_sales_order_header`` from a directory of extracts."""
    return first_valid_per_key(read_raw(spark, data_dir, HEADERS), HEADERS)


def read_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ``store_products`` from a directory of extracts."""
    return build_store_products(read_raw(spark, data_dir, PRODUCTS))
