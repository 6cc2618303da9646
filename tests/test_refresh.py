"""Test full refreshes with invalid rows, failures and interruptions. Invalid data is synthetic."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from orderloom.feeds import HEADERS, LINES, PRODUCTS
from orderloom.operators.constraints import ConstraintError
from orderloom.plans.layers import refresh_layers
from orderloom.plans.loads import StepResult, validate_published
from orderloom.plans.product_rules import CategoryRule, ProductRules
from orderloom.plans.quarantine import (
    quarantine_report,
    read_quarantined_rows,
    violation_report,
)
from orderloom.plans.refresh import Refresh, refresh
from orderloom.sources.extracts import read_extract
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import (
    HELD_LINES,
    LOAD_AUDIT,
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    SALES_TABLES,
    STORE_HEADERS,
    STORE_LINES,
)
from tests.builders import header, line, product, write_extracts
from tests.support import event_log, events, collect_sorted_rows

VALID_RECORDS = {
    "products": [product(7)],
    "headers": [header(10)],
    "lines": [line(1, 10, 7)],
}

# Rows appended after the valid records, each with its expected rejection reason and column.
INVALID_RECORDS = {
    "products": [
        (product("07"), "duplicate_key", None),
        (
            product(8, productsubcategoryname=None),
            "invalid_value",
            "productsubcategoryname",
        ),
        (product(9, size="XXLARGE", weight="heavy"), "invalid_value", "size"),
    ],
    "headers": [
        (header("0010"), "duplicate_key", None),
        (header(11, shipdate="2023-07"), "invalid_value", "shipdate"),
        (header(12, orderdate="2023-13"), "invalid_value", "orderdate"),
    ],
    "lines": [
        (line(2, 99, 99), "missing_order", None),
        (line(2, 10, 7), "duplicate_key", None),
        (line(3, 10, 8), "missing_product", None),
        (line(4, 10, 7, orderqty="1.0"), "invalid_value", "orderqty"),
        (line(5, 10, 7, unitpricediscount="10"), "invalid_value", "unitpricediscount"),
        (line(6, 10, 7, orderqty="1000", unitprice="100000"), "amount_overflow", None),
    ],
}


@pytest.fixture
def sound(spark, tmp_path):
    return read_extract(spark, write_extracts(tmp_path / "sound", **VALID_RECORDS))


@pytest.fixture
def faulty(spark, tmp_path):
    tables = {
        name: VALID_RECORDS[name] + [row for row, *_ in INVALID_RECORDS[name]]
        for name in VALID_RECORDS
    }
    return read_extract(spark, write_extracts(tmp_path / "faulty", **tables))


def count_visible_rows(warehouse) -> list[int]:
    return [warehouse.read(table).count() for table in SALES_TABLES]


def inject_read_failure(raw_df):
    return raw_df.filter(
        raise_error(concat(lit("source lost at "), "source_row")).isNull()
    )


def test_invalid_rows_are_quarantined_with_reason_and_raw_values(warehouse, faulty):
    audit_df = refresh(warehouse, faulty)
    for feed, cases in zip((PRODUCTS, HEADERS, LINES), INVALID_RECORDS.values()):
        rejected = (
            read_quarantined_rows(warehouse.snapshot(), feed)
            .orderBy("source_row")
            .collect()
        )
        assert len(rejected) == len(cases)
        for actual, (row, reason, column) in zip(rejected, cases):
            assert (actual.reason, actual.column_name) == (reason, column)
            assert actual.raw_value == row.get(column)
            assert actual[feed.key_field.raw] == str(row[feed.key_field.raw])
    counts = collect_sorted_rows(audit_df, "step", "rows_quarantined", "row_count")
    assert counts == [(1, 3, 1), (2, 3, 1), (3, 5, 2), (4, 0, 1), (5, 1, 1)]


def test_raw_tables_are_scanned_twice_and_never_shuffled(spark, sample_dir, tmp_path):
    def find_raw_scans(node: dict, is_shuffled: bool = False):
        if table_match := re.search(r"raw_\w+", node["metadata"].get("Location", "")):
            yield table_match[0], is_shuffled
        for child in node["children"]:
            yield from find_raw_scans(
                child, is_shuffled or node["nodeName"].endswith("Exchange")
            )

    with event_log(spark, tmp_path / "log"):
        refresh(Warehouse.temporary(spark), read_extract(spark, sample_dir))
    plans = (
        event["sparkPlanInfo"]
        for event in events(tmp_path / "log", "SQLExecutionStart")
    )
    scans = Counter(scan for plan in plans for scan in find_raw_scans(plan))
    assert scans == {(feed.raw_table, False): 2 for feed in (PRODUCTS, HEADERS, LINES)}


def test_strict_refresh_preserves_published_tables_on_violations(
    warehouse, sound, faulty
):
    refresh(warehouse, sound, strict=True, run_id="first")
    before = warehouse.snapshot()
    refresh(warehouse, faulty, strict=True, run_id="second")
    after = warehouse.snapshot()
    assert count_visible_rows(warehouse) == [1] * 5
    assert all(
        after.folders(t) == before.folders(t) for t in (*SALES_TABLES, HELD_LINES)
    )
    outcomes_df = after.read(LOAD_AUDIT).groupBy("run_id", "committed").count()
    assert collect_sorted_rows(outcomes_df) == [
        ("first", True, 5),
        ("second", False, 5),
    ]
    assert violation_report(after).count() == 12 and quarantine_report(after).isEmpty()


def test_failed_run_publishes_nothing_and_resume_skips_completed_steps(
    warehouse, sound, faulty
):
    refresh(warehouse, sound)
    with pytest.raises(PySparkException, match="source lost"):
        refresh(
            warehouse,
            faulty | {LINES: inject_read_failure(faulty[LINES])},
            run_id="night",
        )
    assert count_visible_rows(warehouse) == [1] * 5
    assert quarantine_report(warehouse.snapshot()).isEmpty()

    completed_feeds = {
        feed: inject_read_failure(faulty[feed]) for feed in (PRODUCTS, HEADERS)
    }
    audit_df = refresh(warehouse, faulty | completed_feeds, run_id="night")
    assert [
        n for _, n in collect_sorted_rows(audit_df, "step", "loaded_in_attempt")
    ] == [1, 1, 2, 1, 2]
    assert count_visible_rows(warehouse) == [1, 1, 2, 1, 1]
    assert quarantine_report(warehouse.snapshot()).count() == 12


def test_new_run_id_does_not_reuse_completed_steps(warehouse, sound, faulty):
    Refresh(warehouse, faulty, "monday").load(STORE_HEADERS)
    audit_df = Refresh(warehouse, sound, "tuesday").load(STORE_HEADERS).publish()
    assert collect_sorted_rows(audit_df, "loaded_in_attempt", "rows_in") == [(1, 1)]


def test_reloading_table_truncates_referencing_tables(warehouse, sound, faulty):
    refresh(warehouse, faulty)
    Refresh(warehouse, sound).load(STORE_HEADERS).publish()
    assert count_visible_rows(warehouse) == [1, 1, 0, 1, 1]
    assert warehouse.read(STORE_LINES).dtypes == list(STORE_LINES.types.items())


def test_catalog_tables_reflect_latest_refresh(spark, warehouse, sound, faulty):
    table_names = ["raw.raw_sales_order_detail", "store.store_sales_order_detail"]
    for extract, counts in ((sound, [1, 1]), (faulty, [7, 2])):
        refresh_layers(warehouse, extract)
        assert [spark.table(name).count() for name in table_names] == counts


def test_refresh_applies_custom_product_rules(spark, warehouse, tmp_path):
    products = [product(1, productsubcategoryname="Shirt"), product(2, color=" ")]
    extract = read_extract(spark, write_extracts(tmp_path, products=products))
    rules = ProductRules((1,), (CategoryRule("Tops", (), "Jersey"),), "Misc", "Plain")
    Refresh(warehouse, extract, rules=rules).load(PUBLISH_PRODUCT).publish()
    published = collect_sorted_rows(
        warehouse.read(PUBLISH_PRODUCT), "color", "product_category_name"
    )
    assert published == [("Plain", "Misc"), ("Red", "Tops")]


def test_published_tables_are_validated(warehouse, sound):
    refresh(warehouse, sound)
    fact_df = warehouse.read(PUBLISH_ORDERS)
    invalid_df = fact_df.withColumns({"product_id": lit(404), "ship_date": lit(None)})
    expected = r"foreign key to publish_product \(1\), primary key \(1\), required columns \(1\)"
    with pytest.raises(ConstraintError, match=expected):
        validate_published(
            PUBLISH_ORDERS, fact_df.union(invalid_df), warehouse.snapshot()
        )


def test_unreconciled_row_counts_fail_load():
    with pytest.raises(ConstraintError, match="unaccounted"):
        StepResult({}, rows_in=5, rows_superseded=1, rows_quarantined=1, row_count=2)
