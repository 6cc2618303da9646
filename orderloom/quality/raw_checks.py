"""Validate raw rows, including duplicate and superseded rows, against their feed schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from orderloom.feeds import HEADERS, PRODUCTS, Field
from orderloom.functions.conversions import convert, repair_day, to_date, to_decimal
from orderloom.functions.money import PRICE_RULES
from orderloom.operators import constraints, profiling
from orderloom.operators.conform import cleaned, typed
from orderloom.operators.joins import mark_present, union_all
from orderloom.plans.sales import deduplicate_raw_products
from orderloom.sources.extracts import ByFeed


def unconvertible_values(extract: ByFeed) -> DataFrame:
    """Find values that cannot be cast to their column's type, flagging repairable dates."""

    def get_invalid_value(field: Field) -> Column:
        raw_value = col(field.raw)
        text = raw_value if field.repair_day else cleaned(field)
        cast_failed = text.isNotNull() & convert(text, field.type).isNull()
        return when(cast_failed, raw_value).alias(field.raw)

    failures = {
        feed.raw_table: raw.select(
            [get_invalid_value(f) for f in feed.fields if f.type != "string"]
        )
        for feed, raw in extract.items()
    }
    repairable_columns = [
        field.raw for feed in extract for field in feed.fields if field.repair_day
    ]
    is_repairable = to_date(repair_day(col("raw_value"))).isNotNull()
    return (
        profiling.value_counts(failures)
        .filter("raw_value IS NOT NULL")
        .withColumn(
            "is_repairable", col("column_name").isin(repairable_columns) & is_repairable
        )
    )


def missing_values(extract: ByFeed) -> DataFrame:
    """Find nulls in required columns."""
    return _union_with_table_name(
        {
            feed: constraints.null_violations(
                raw,
                "source_row",
                [field.raw for field in feed.fields if not field.optional],
            )
            for feed, raw in extract.items()
        }
    )


def overlong_values(extract: ByFeed) -> DataFrame:
    """Find strings that exceed their column's maximum length after cleaning."""
    violations = {}
    for feed, raw in extract.items():
        bounded_fields = [field for field in feed.fields if field.width]
        if bounded_fields:
            cleaned_rows = raw.select(
                "source_row", *(cleaned(f).alias(f.raw) for f in bounded_fields)
            )
            max_lengths = {field.raw: field.width for field in bounded_fields}
            violations[feed] = constraints.length_violations(
                cleaned_rows, "source_row", max_lengths
            )
    return _union_with_table_name(violations)


def colliding_keys(extract: ByFeed) -> DataFrame:
    """Find business keys that are duplicated after casting, and count unparseable keys."""
    violations = {}
    for feed, raw in extract.items():
        keys = raw.select(feed.key_field.raw)
        if feed is PRODUCTS:
            # The load deduplicates products by raw id, so only distinct raw ids can collide.
            keys = keys.distinct()
        typed_keys = keys.select(typed(feed.key_field).alias(feed.key))
        violations[feed] = constraints.primary_key_violations(typed_keys, feed.key)
    return _union_with_table_name(violations)


def find_orphan_lines(
    raw_lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find raw lines that reference an order or product missing from the store layer."""
    foreign_keys = {
        "fk_detail_to_header": (HEADERS, headers),
        "fk_detail_to_product": (PRODUCTS, products),
    }
    return union_all(
        constraints.foreign_key_violations(
            raw_lines.select("source_row", typed(feed.key_field).alias(feed.key)),
            parents,
            feed.key,
        ).selectExpr(
            "source_row", f"'{name}' AS constraint_name", f"{feed.key} AS missing_key"
        )
        for name, (feed, parents) in foreign_keys.items()
    )


def find_duplicate_products(raw_products: DataFrame) -> DataFrame:
    """Return all rows for each duplicate product id, flagging the one deduplication keeps."""
    products = raw_products.select("source_row", *PRODUCTS.raw_columns)
    duplicates = profiling.find_duplicate_key_rows(products, "productid")
    flagged = mark_present(
        duplicates, deduplicate_raw_products(products), "source_row", "is_chosen"
    )
    return flagged.orderBy(desc("productid"), "source_row")


def check_header_join(raw_lines: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Check the join on the raw order id for fan-out and unmatched lines."""
    join_key = col("salesorderid")
    return profiling.profile_join(
        raw_lines, join_key, raw_headers, join_key
    ).selectExpr(
        "left_rows AS line_rows",
        "joined_rows",
        "keyless_rows + orphaned_rows AS unmatched_rows",
        "multiplied_rows",
    )


def check_product_join(raw_lines: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Check whether each raw line matches exactly one stored product on the typed product id."""
    join_profile = profiling.profile_join(
        raw_lines, typed(PRODUCTS.key_field), stored_products, col(PRODUCTS.key)
    )
    return join_profile.selectExpr(
        "left_rows AS line_rows",
        "joined_rows",
        "keyless_rows AS unreadable_rows",
        "orphaned_rows AS unmatched_rows",
        "orphaned_keys AS unmatched_products",
    )


def count_price_rule_violations(raw_lines: DataFrame) -> DataFrame:
    """Count implausible prices and discounts, parsed at much higher precision than is stored."""
    prices = raw_lines.select(
        to_decimal(col("unitprice"), "decimal(38,18)").alias("unit_price"),
        to_decimal(col("unitpricediscount"), "decimal(38,18)").alias(
            "unit_price_discount"
        ),
    )
    rules = {name: expr(condition) for name, condition in PRICE_RULES.items()}
    return profiling.rule_violations(prices, rules)


def _union_with_table_name(violations: ByFeed) -> DataFrame:
    return union_all(
        df.select(lit(feed.raw_table).alias("table_name"), "*")
        for feed, df in violations.items()
    )
