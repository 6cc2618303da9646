"""Profiles and checks for the three raw tables, independent of their source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, length

from orderloom.feeds import FEEDS, HEADERS, LINES, PRODUCTS
from orderloom.operators import profiling
from orderloom.operators.joins import union_all
from orderloom.plans.landing import read_landed_extract
from orderloom.plans.sales import first_valid_per_key, build_store_products
from orderloom.quality import raw_checks
from orderloom.sources.extracts import ByFeed, raw_columns
from orderloom.sources.warehouse import Warehouse

ID_COLUMNS = {
    PRODUCTS: ["productid"],
    HEADERS: ["salesorderid"],
    LINES: ["salesorderid", "salesorderdetailid", "productid"],
}
DUPLICATE_CHECK_COLUMNS = {
    PRODUCTS: ["productid"],
    HEADERS: ["salesorderid", "salespersonid"],
    LINES: ["salesorderdetailid"],
}
LOW_CARDINALITY_COLUMNS = {
    PRODUCTS: ["productcategoryname", "makeflag"],
    HEADERS: ["orderdate", "onlineorderflag"],
    LINES: ["unitpricediscount"],
}
NUMERIC_AND_DATE_COLUMNS = {
    feed: [
        field.raw for field in feed.fields if field.type not in ("string", "boolean")
    ]
    for feed in FEEDS
}


def overview(raw: ByFeed) -> DataFrame:
    """Summarize the main check results in one row per business column."""
    tables = raw_columns(raw)
    column_key = profiling.COLUMN_KEY
    count_exprs = {
        "row_count": "sum(row_count)",
        "empty_count": "sum(IF(raw_value <> '', 0, row_count))",
        "distinct_count": "count_if(raw_value <> '')",
        "repeated_values": "count_if(raw_value <> '' AND row_count > 1)",
    }
    aggregations = [F.expr(expr).alias(name) for name, expr in count_exprs.items()]
    max_length = F.max(length("raw_value")).alias("max_length")
    column_stats = (
        profiling.value_counts(tables)
        .groupBy(column_key)
        .agg(*aggregations, max_length)
    )
    cast_failures = PROFILES["cast_failures"](raw).groupBy(column_key)
    table_name_expr = f"'{LINES.raw_table}' AS table_name"
    join_checks = {
        "salesorderid": "header_join_check",
        "productid": "product_join_check",
    }
    unmatched = union_all(
        PROFILES[check](raw).selectExpr(
            table_name_expr, f"'{name}' AS column_name", "unmatched_rows"
        )
        for name, check in join_checks.items()
    )
    column_name_expr = "IF(rule_name = 'negative_price', 'unitprice', 'unitpricediscount') AS column_name"
    violations = PROFILES["price_rule_violations"](raw)
    price_violations = violations.selectExpr(
        table_name_expr, column_name_expr, "violation_count"
    ).groupBy(column_key)
    return (
        profiling.include_all_columns(tables, column_stats)
        .join(
            cast_failures.agg(F.sum("row_count").alias("cast_failure_rows")),
            column_key,
            "left",
        )
        .join(unmatched, column_key, "left")
        .join(
            price_violations.agg(F.sum("violation_count").alias("price_violations")),
            column_key,
            "left",
        )
        .fillna(0, [*count_exprs, "cast_failure_rows"])
    )


def profile_raw_layer(warehouse: Warehouse, check: str = "overview") -> DataFrame:
    """Run one of the ``PROFILES`` against a warehouse's raw layer without modifying it."""
    return PROFILES[check](read_landed_extract(warehouse.snapshot()))


# Except for the overview, each profile is documented on the query of the same name.
PROFILES: dict[str, Callable[[ByFeed], DataFrame]] = {
    "overview": overview,
    "raw_table_counts": lambda raw: profiling.table_counts(raw_columns(raw)),
    "preview_raw_products": lambda raw: profiling.preview(
        raw[PRODUCTS].drop("loaded_at"), "source_row"
    ),
    "key_profile": lambda raw: profiling.candidate_keys(raw_columns(raw, ID_COLUMNS)),
    "column_widths": lambda raw: profiling.max_value_lengths(raw_columns(raw)),
    "duplicate_keys": lambda raw: profiling.repeated_values(
        raw_columns(raw, DUPLICATE_CHECK_COLUMNS)
    ),
    "duplicate_product_rows": lambda raw: raw_checks.find_duplicate_products(
        raw[PRODUCTS]
    ),
    "value_domains": lambda raw: profiling.value_counts(
        raw_columns(raw, LOW_CARDINALITY_COLUMNS)
    ).orderBy(*profiling.COLUMN_KEY, asc_nulls_last("raw_value")),
    "value_shapes": lambda raw: profiling.profile_value_patterns(
        raw_columns(raw, NUMERIC_AND_DATE_COLUMNS)
    ),
    "suggest_column_types": lambda raw: profiling.suggested_types(raw_columns(raw)),
    "cast_failures": raw_checks.unconvertible_values,
    "null_violations": raw_checks.missing_values,
    "length_violations": lambda raw: raw_checks.overlong_values(
        {feed: raw[feed] for feed in (PRODUCTS, HEADERS)}
    ),
    "primary_key_violations": raw_checks.colliding_keys,
    "foreign_key_violations": lambda raw: raw_checks.find_orphan_lines(
        raw[LINES],
        first_valid_per_key(raw[HEADERS], HEADERS),
        build_store_products(raw[PRODUCTS]),
    ),
    "header_join_check": lambda raw: raw_checks.check_header_join(
        raw[LINES], raw[HEADERS]
    ),
    "product_join_check": lambda raw: raw_checks.check_product_join(
        raw[LINES], build_store_products(raw[PRODUCTS])
    ),
    "price_rule_violations": lambda raw: raw_checks.count_price_rule_violations(
        raw[LINES]
    ),
}
