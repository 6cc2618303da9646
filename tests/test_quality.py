"""Test profiles and quality checks against hand-counted synthetic errors, and verify row order."""

from __future__ import annotations

from datetime import date

import pytest

from orderloom.catalog import get_all_queries
from orderloom.feeds import FEEDS
from orderloom.quality.raw_profiles import overview
from orderloom.sources.extracts import read_extract
from tests.builders import header, line, product, write_extracts

P, H, L = (feed.raw_table for feed in FEEDS)

EXPECTED_ROWS = {
    "raw_table_counts": [(P, 6), (H, 5), (L, 10)],
    "preview_raw_products": [
        (1, "1"),
        (2, "1"),
        (3, "01"),
        (4, "2"),
        (5, "10"),
        (6, "10"),
    ],
    "key_profile": [
        (P, "productid", 6, 0, 4, 2, False),
        (H, "salesorderid", 5, 0, 3, 1, False),
        (L, "salesorderid", 10, 0, 4, 1, False),
        (L, "salesorderdetailid", 10, 1, 8, 1, False),
        (L, "productid", 10, 0, 4, 2, False),
    ],
    "column_widths": [(P, "productdesc", 11), (P, "size", 7), (P, "weight", None)],
    "duplicate_keys": [
        (H, "salesorderid", "1", 3),
        (P, "productid", "1", 2),
        (P, "productid", "10", 2),
        (L, "salesorderdetailid", "8", 2),
    ],
    "duplicate_product_rows": [(5, True), (6, False), (1, False), (2, True)],
    "value_domains": [
        (P, "productcategoryname", "Bikes", 1),
        (P, "productcategoryname", None, 5),
    ],
    "value_shapes": [
        (H, "orderdate", "9999-99", 1, "2024-01"),
        (H, "orderdate", "9999-99-99", 4, "2024-01-08"),
    ],
    "suggest_column_types": [
        (P, "makeflag", "boolean", False, 0, 0),
        (P, "size", "string", True, 5, 0),
        (H, "shipdate", "date", False, 0, 0),
        (H, "freight", "bigint", False, 0, 0),
    ],
    "cast_failures": [
        (P, "listprice", "ten", 1, False),
        (H, "orderdate", "2024-01", 1, True),
        (L, "salesorderdetailid", "", 1, False),
        (L, "productid", "x", 1, False),
    ],
    "null_violations": [(P, 6, "productdesc")],
    "length_violations": [(P, 5, "size", 5, 7)],
    "primary_key_violations": [(P, 1, 2), (H, 1, 3), (L, 8, 2), (L, None, 1)],
    "foreign_key_violations": [
        (7, "fk_detail_to_header", 9),
        (8, "fk_detail_to_product", 10),
    ],
    "header_join_check": [(10, 20, 1, 5)],
    "product_join_check": [(10, 10, 1, 1, 1)],
    "price_rule_violations": [
        ("negative_price", 10, 1),
        ("negative_discount", 10, 0),
        ("discount_above_price", 10, 1),
    ],
    "category_rule_coverage": [
        (1, "Bikes", "Gloves", 1, 140),
        (2, "Clothing", "Gloves", 1, -9.5),
    ],
    "negative_amount_causes": [("single_return", 1, 1, -9.5)],
    "date_repair_effect": [(2024, False, 2, 0, 3.0), (2024, True, 1, 0, 8.0)],
    "price_outliers": [(5, 1, 100, 10)],
    "category_rule_conflicts": [("Gloves", "Bikes", 1, "Clothing", 1)],
    "discount_reading_effect": [(2024, 1, 130.5, 135, 4.5)],
    "revenue_reconciliation": [
        ("published", 6, 130.5),
        ("missing_order", 1, 10),
        ("missing_product", 1, 10),
        ("duplicate_key", 1, -1),
        ("invalid_value", 1, None),
    ],
    "resent_row_conflicts": [
        (H, "freight", 1, 2),
        (H, "", 1, 5),
        (L, "product_id,unit_price", 1, 9),
    ],
    "orders_without_lines": [(3, date(2024, 1, 8), 2, 1)],
}
# Expected rows cover only some output columns (wide results) or profiled columns (long results).
COMPARED_COLUMNS = {
    "preview_raw_products": ["source_row", "productid"],
    "duplicate_product_rows": ["source_row", "is_chosen"],
}
PER_COLUMN_QUERIES = (
    "column_widths",
    "value_domains",
    "value_shapes",
    "suggest_column_types",
)

SORT_KEYS = {
    "top_color_by_year": lambda row: row.year,
    "avg_lead_time_by_category": lambda row: -row.avg_lead_time_in_business_days,
    "duplicate_keys": lambda row: -row.occurrences,
    "duplicate_product_rows": lambda row: (
        [*(-ord(c) for c in row.productid), 1],
        row.source_row,
    ),
    "value_domains": lambda row: (*row[:2], row.raw_value is None, row.raw_value),
    "preview_raw_products": lambda row: row.source_row,
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("faulty"),
        products=[
            product(1),
            product(1, productcategoryname="Bikes"),
            product("01"),
            product(2),
            product(10, size="XXLARGE", listprice="ten"),
            product(10, productdesc=None),
        ],
        headers=[
            header(1),
            header(1, freight="3"),
            header(2, orderdate="2024-01"),
            header(3),
            header(1),
        ],
        lines=[
            *(line(n, 1, 1) for n in range(1, 5)),
            line(5, 1, 1, unitprice="100"),
            line(6, 2, 2, orderqty="-1", unitpricediscount="0.5"),
            line(7, 9, 2),
            line(8, 2, 10),
            line(8, 2, 2, unitprice="-1"),
            line("", 3, "x"),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_quality_query_returns_expected_rows(spark, shop, name):
    df = get_all_queries()[name](spark, shop).select(COMPARED_COLUMNS.get(name, "*"))
    if name in PER_COLUMN_QUERIES:
        df = df.filter(df.column_name.isin([row[1] for row in EXPECTED_ROWS[name]]))
    actual = df.collect()
    assert set(map(tuple, actual)) == set(EXPECTED_ROWS[name]) and len(actual) == len(
        EXPECTED_ROWS[name]
    )


def test_overview_combines_profile_metrics_per_column(spark, shop):
    actual = overview(read_extract(spark, shop)).collect()
    assert len(actual) == 29 and {row[1:] for row in actual if row.table_name == L} == {
        ("salesorderid", 10, 0, 4, 2, 1, 0, 1, None),
        ("salesorderdetailid", 10, 1, 8, 1, 1, 1, None, None),
        ("orderqty", 10, 0, 2, 1, 2, 0, None, None),
        ("productid", 10, 0, 4, 2, 2, 1, 1, None),
        ("unitprice", 10, 0, 3, 1, 3, 0, None, 1),
        ("unitpricediscount", 10, 0, 2, 1, 3, 0, None, 1),
    }


@pytest.mark.parametrize("name", SORT_KEYS)
def test_query_results_are_sorted(spark, awkward_dir, many_partitions, name):
    keys = [
        SORT_KEYS[name](row)
        for row in get_all_queries()[name](spark, awkward_dir).collect()
    ]
    assert keys == sorted(keys) and keys[0] != keys[-1]
