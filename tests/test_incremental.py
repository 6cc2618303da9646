"""Test that merges and incremental loads match a full refresh for any batching or order."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from orderloom.feeds import HEADERS, LINES, PRODUCTS
from orderloom.incremental import queries
from orderloom.incremental.arrivals import load_arrivals, ingest_batch
from orderloom.incremental.compaction import compact_months
from orderloom.incremental.holds import compare_holds
from orderloom.incremental.merge import merge_changes
from orderloom.incremental.summaries import restate_colors
from orderloom.operators.constraints import ConstraintError
from orderloom.plans.quarantine import quarantine_report
from orderloom.plans.refresh import build_temp_warehouse, refresh
from orderloom.sources.extracts import read_all_changes, read_extract
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import (
    HELD_LINES,
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    REJECTED_CHANGES,
    REJECTED_ROWS,
    STORE_HEADERS,
    STORE_LINES,
)
from tests.builders import (
    DEFAULT_LOADED_AT,
    delete,
    header,
    line,
    product,
    upsert,
    write_extracts,
)
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    event_log,
    events,
    collect_sorted_rows,
    settings,
)

LATER_TIMESTAMP = datetime(2024, 6, 1)
LINE_ID = "sales_order_detail_id"


def assert_tables_match_definitions(
    warehouse, extract_dir: str, definitions: dict
) -> None:
    for table, name in definitions.items():
        assert_matches_definition(
            warehouse.read(table).drop("source_row"), extract_dir, name
        )


def sum_record_metrics(log_dir, direction: str, operation: str) -> int:
    task_metrics = (event.get("Task Metrics") for event in events(log_dir, "TaskEnd"))
    return sum(
        m[f"{direction} Metrics"][f"Records {operation}"] for m in task_metrics if m
    )


@pytest.fixture
def small_shop(tmp_path) -> str:
    return write_extracts(
        tmp_path,
        products=[product(1), product(2, color="Blue")],
        headers=[header(1), header(2)],
        lines=[
            line(1, 1, 1),
            line(2, 2, 1),
            line(3, 3, 1),
            line(4, 1, 2),
            line(5, 1, 3),
            line(6, 1, 1, orderqty="2000000000"),
        ],
        product_changes=[delete(productid=2), upsert(product(3, color="Teal"))],
        header_changes=[
            delete(salesorderid=2),
            upsert(header(3)),
            upsert(header(3, freight="free"), day=9),
            upsert(header(1), changed_at=None),
            upsert(header(1), change_type="insert"),
            delete(salesorderid="first"),
        ],
        line_changes=[upsert(line(6, 1, 1)), upsert(line(7, 8, 1))],
    )


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir):
    warehouse = build_temp_warehouse(spark, awkward_dir, PUBLISH_ORDERS)
    changes = read_all_changes(spark, awkward_dir)
    for bucket in range(3):
        predicate = f"pmod(xxhash64(change_seq), 3) = {bucket}"
        merge_changes(
            warehouse, {feed: df.filter(predicate) for feed, df in changes.items()}
        )
    definitions = {
        PUBLISH_PRODUCT: "merge_product_changes",
        STORE_HEADERS: "merge_header_changes",
        PUBLISH_ORDERS: "merge_publish_orders",
    }
    assert_tables_match_definitions(warehouse, awkward_dir, definitions)

    version = warehouse.snapshot().version
    assert merge_changes(warehouse, changes).added.isEmpty()
    assert warehouse.snapshot().version == version


def test_merge_updates_held_lines_and_rejects_invalid_changes(spark, small_shop):
    warehouse = build_temp_warehouse(spark, small_shop, PUBLISH_ORDERS)
    delta = merge_changes(warehouse, read_all_changes(spark, small_shop))
    assert collect_sorted_rows(delta.added, LINE_ID) == [(3,), (5,), (6,)]
    assert collect_sorted_rows(delta.removed, LINE_ID) == [(2,), (4,)]
    assert collect_sorted_rows(warehouse.read(STORE_LINES), LINE_ID) == [
        (1,),
        (3,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(warehouse.read(HELD_LINES), LINE_ID, "reason") == [
        (2, "missing_order"),
        (4, "missing_product"),
        (7, "missing_order"),
    ]
    report_df = quarantine_report(warehouse.snapshot())
    assert collect_sorted_rows(report_df, "source_row", "reason", "raw_value") == [
        (None, "missing_order", "7"),
        (2, "missing_order", None),
        (4, "missing_product", None),
    ]
    rejected_df = warehouse.read(REJECTED_CHANGES[HEADERS])
    assert collect_sorted_rows(rejected_df, "change_seq", "reason", "raw_value") == [
        (3, "invalid_value", "free"),
        (4, "missing_time", None),
        (5, "unknown_type", None),
        (6, "invalid_key", None),
    ]


def test_compare_holds_matches_with_and_without_merge_delta(spark, small_shop):
    warehouse = build_temp_warehouse(spark, small_shop, PUBLISH_ORDERS)
    changes = read_all_changes(spark, small_shop)
    null_key_df = changes[LINES].withColumn(
        LINES.key_field.raw, lit(None).cast("string")
    )
    changes[LINES] = changes[LINES].union(changes[LINES]).union(null_key_df)
    # The second merge has no new changes, so its delta is empty.
    for n_lines in (6, 3):
        before = warehouse.snapshot()
        delta = merge_changes(warehouse, changes)
        actual = collect_sorted_rows(compare_holds(before, warehouse.snapshot(), delta))
        assert actual == collect_sorted_rows(
            compare_holds(before, warehouse.snapshot())
        )
        assert len(actual) == n_lines


def test_failed_merge_rolls_back_and_refresh_resets_merge_state(spark, small_shop):
    warehouse = build_temp_warehouse(spark, small_shop, PUBLISH_ORDERS)
    before = warehouse.snapshot()
    changes = read_all_changes(spark, small_shop)
    failing_df = changes[LINES].filter(
        assert_true(col("change_seq") < 2, "feed lost").isNull()
    )
    with pytest.raises(PySparkException, match="feed lost"):
        merge_changes(warehouse, changes | {LINES: failing_df})
    assert warehouse.snapshot() == before

    assert merge_changes(warehouse, changes).added.count() == 3
    refresh(warehouse, read_extract(spark, small_shop))
    assert merge_changes(warehouse, changes).added.count() == 3


@pytest.mark.parametrize("emptied", [STORE_HEADERS, PUBLISH_PRODUCT])
def test_incremental_load_rejects_partially_truncated_warehouse(
    spark, small_shop, emptied
):
    warehouse = build_temp_warehouse(spark, small_shop, PUBLISH_ORDERS)
    with pytest.raises(
        ConstraintError, match="full refresh"
    ), warehouse.transaction() as txn:
        txn.truncate(emptied)
        ingest_batch(txn, {LINES: read_extract(spark, small_shop)[LINES]})


def test_stale_summary_is_rebuilt_before_restatement(spark, small_shop):
    warehouse = build_temp_warehouse(spark, small_shop, PUBLISH_ORDERS)
    changes = read_all_changes(spark, small_shop)
    restate_colors(warehouse, {HEADERS: changes[HEADERS]})
    merge_changes(warehouse, {LINES: changes[LINES]})
    assert collect_sorted_rows(
        restate_colors(warehouse, {PRODUCTS: changes[PRODUCTS]})
    ) == [
        (2024, "Blue", 10, None, False, False),
        (2024, "Red", 30, 30, True, True),
        (2024, "Teal", None, 10, False, False),
    ]


def test_batches_in_reverse_order_match_full_refresh(spark, awkward_dir):
    warehouse = build_temp_warehouse(spark, awkward_dir, PUBLISH_PRODUCT)
    extract = read_extract(spark, awkward_dir)
    batches = [
        (LINES, "> 900"),
        (HEADERS, "> 200"),
        (LINES, "<= 900"),
        (HEADERS, "<= 200"),
    ]
    for feed, condition in batches:
        with warehouse.transaction() as txn:
            ingest_batch(txn, {feed: extract[feed].filter(f"source_row {condition}")})
    definitions = {
        table: table.name for table in (STORE_HEADERS, STORE_LINES, PUBLISH_ORDERS)
    }
    assert_tables_match_definitions(warehouse, awkward_dir, definitions)
    report_df = quarantine_report(warehouse.snapshot())
    assert_matches_definition(report_df, awkward_dir, "quarantined_rows")


def test_ingest_handles_null_keys_duplicates_and_empty_batches(
    spark, warehouse, tmp_path
):
    # The invalid rows are synthetic.
    first_batch = [
        header(1, source_row=10),
        header(1, source_row=10),
        header("01", source_row=11, freight=" 3"),
        header(None, source_row=12),
        header(2, source_row=13, freight=None),
        header(3, source_row=None),
        header(4, source_row=14),
        header(5, source_row=14, freight="free"),
    ]
    next_batch = [
        *first_batch[:5],
        header(2, source_row=20),
        header(4, source_row=1, freight="7"),
    ]
    for batch_id, rows in enumerate([[], first_batch, [], next_batch]):
        extract = read_extract(
            spark, write_extracts(tmp_path / str(batch_id), headers=rows)
        )
        with warehouse.transaction() as txn:
            ingest_batch(txn, {HEADERS: extract[HEADERS]})
    stored_rows = collect_sorted_rows(
        warehouse.read(STORE_HEADERS), HEADERS.key, "source_row"
    )
    assert stored_rows == [(1, 10), (2, 20), (3, None), (4, 1)]
    rejected_df = warehouse.read(REJECTED_ROWS[HEADERS])
    assert collect_sorted_rows(
        rejected_df, "source_row", "salesorderid", "freight", "reason"
    ) == [
        (None, "3", "2", "duplicate_key"),
        (11, "01", " 3", "duplicate_key"),
        (12, None, "2", "invalid_value"),
        (13, "2", None, "invalid_value"),
        (14, "4", "2.0000", "duplicate_key"),
    ]


def test_single_header_upsert_writes_only_affected_rows(spark, sample_dir, tmp_path):
    warehouse = build_temp_warehouse(spark, sample_dir, PUBLISH_ORDERS)
    order_id, n_lines = (
        warehouse.read(PUBLISH_ORDERS).groupBy(HEADERS.key).count().first()
    )
    extract_dir = write_extracts(
        tmp_path, header_changes=[upsert(header(order_id, freight="77.77"))]
    )
    with event_log(spark, tmp_path / "log"):
        merge_changes(warehouse, read_all_changes(spark, extract_dir))
    assert sum_record_metrics(tmp_path / "log", "Output", "Written") <= 10 * (
        n_lines + 1
    )
    updated_df = warehouse.read(PUBLISH_ORDERS).filter(col(HEADERS.key) == order_id)
    assert (
        collect_sorted_rows(updated_df.selectExpr("double(total_order_freight)"))
        == [(77.77,)] * n_lines
    )


def test_small_batch_reads_do_not_scale_with_history_size(spark, tmp_path):
    def build_raw_orders(ids_df) -> dict:
        """Build raw single-line orders, using each ID as both the order ID and the line ID."""
        rows = {HEADERS: header(col("id")), LINES: line(col("id"), col("id"), 1)}
        return {
            feed: ids_df.select(
                "source_row",
                *(lit(v).cast("string").alias(name) for name, v in row.items()),
            )
            for feed, row in rows.items()
        }

    def count_rows_read(n_orders: int) -> int:
        warehouse = Warehouse.temporary(spark)
        log_dir = tmp_path / str(n_orders)
        products = read_extract(spark, write_extracts(tmp_path, products=[product(1)]))
        refresh(
            warehouse,
            products
            | build_raw_orders(spark.range(n_orders).selectExpr("*", "id source_row")),
        )
        resent_and_new_df = spark.range(1).union(spark.range(n_orders, n_orders + 50))
        with event_log(spark, log_dir), warehouse.transaction() as txn:
            ingest_batch(
                txn,
                build_raw_orders(
                    resent_and_new_df.selectExpr("id", "id * 2 - 1 AS source_row")
                ),
            )
        assert warehouse.read(PUBLISH_ORDERS).count() == n_orders + 50
        return sum_record_metrics(log_dir, "Input", "Read")

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert count_rows_read(300_000) < 2 * count_rows_read(30_000)


def test_incremental_load_skips_unaffected_partitions_and_is_idempotent(
    spark, tmp_path
):
    def build_extract(name: str, late_headers=(), late_lines=()):
        headers = [header(n, orderdate=f"2024-0{n}") for n in (1, 2)]
        lines = [line(n, n, 1) for n in (1, 2, 3)]
        tables = {"headers": [*headers, *late_headers], "lines": [*lines, *late_lines]}
        return write_extracts(tmp_path / name, products=[product(1)], **tables)

    first_dir = build_extract("first")
    second_dir = build_extract(
        "second",
        [
            header(3, orderdate="2024-03", loaded_at=LATER_TIMESTAMP),
            header(2, orderdate="2024-04", loaded_at=LATER_TIMESTAMP, source_row=0),
        ],
        [
            line(4, 3, 1, loaded_at=DEFAULT_LOADED_AT),
            line(1, 3, 1, loaded_at=LATER_TIMESTAMP),
        ],
    )
    warehouse = build_temp_warehouse(spark, first_dir, PUBLISH_PRODUCT, by_month=True)
    load_arrivals(warehouse, read_extract(spark, first_dir))
    january_file, _ = sorted(warehouse.read(PUBLISH_ORDERS).inputFiles())
    assert collect_sorted_rows(warehouse.read(HELD_LINES), LINE_ID) == [(3,)]

    load_arrivals(warehouse, read_extract(spark, second_dir))
    after = warehouse.snapshot()
    months_df = after.read(PUBLISH_ORDERS).selectExpr(LINE_ID, "month(order_date)")
    assert collect_sorted_rows(months_df) == [(1, 1), (2, 4), (3, 3), (4, 3)]
    files = after.read(PUBLISH_ORDERS).inputFiles()
    assert [file for file in files if "month=2024-01" in file] == [january_file]
    assert after.read(HELD_LINES).isEmpty()

    load_arrivals(warehouse, read_extract(spark, second_dir))
    assert warehouse.snapshot() == after


def test_compaction_rewrites_only_fragmented_partitions_and_deletes_only_own_files(
    spark, tmp_path
):
    def list_data_files() -> set[Path]:
        return set(tmp_path.glob("shop/publish/publish_orders/**/*.parquet"))

    extract_dir = write_extracts(
        tmp_path / "extracts",
        products=[product(1)],
        headers=[header(n, orderdate=f"2024-0{n}") for n in (1, 2)],
        lines=[line(1, 1, 1), line(2, 2, 1), line(3, 2, 1)],
        line_changes=[upsert(line(3, 2, 1, orderqty="5"))],
    )
    refresh(
        Warehouse(spark, str(tmp_path / "shop"), by_month=True),
        read_extract(spark, extract_dir),
    )
    warehouse = Warehouse(spark, str(tmp_path / "shop"), by_month=True)
    initial_files = list_data_files()
    merge_changes(warehouse, read_all_changes(spark, extract_dir))
    rows = collect_sorted_rows(warehouse.read(PUBLISH_ORDERS))
    merge_files = list_data_files() - initial_files

    compact_months(warehouse)
    compacted, (february_file,) = (
        warehouse.snapshot(),
        list_data_files() - initial_files,
    )
    assert (
        february_file.parent.name == "month=2024-02-01"
        and february_file not in merge_files
    )
    assert (
        initial_files <= list_data_files()
        and collect_sorted_rows(compacted.read(PUBLISH_ORDERS)) == rows
    )
    compact_months(warehouse)
    assert warehouse.snapshot() == compacted


def test_incremental_load_preserves_merges_without_duplicating_quarantined_rows(
    spark, awkward_dir
):
    warehouse = build_temp_warehouse(spark, awkward_dir, PUBLISH_ORDERS)
    merge_changes(warehouse, read_all_changes(spark, awkward_dir))
    load_arrivals(warehouse, read_extract(spark, awkward_dir))
    assert_tables_match_definitions(
        warehouse, awkward_dir, {PUBLISH_ORDERS: "merge_publish_orders"}
    )
    rejected_rows = [
        (row["table_name"], row["source_row"], row["reason"])
        for row in run_sql_definition(awkward_dir, "quarantined_rows")
        if row["reason"] in ("invalid_value", "duplicate_key")
    ]
    held_rows = collect_sorted_rows(
        warehouse.read(HELD_LINES), lit(LINES.raw_table), "source_row", "reason"
    )
    report_df = quarantine_report(warehouse.snapshot()).select(
        "table_name", "source_row", "reason"
    )
    assert_same_rows(report_df.collect(), rejected_rows + held_rows)


@pytest.mark.parametrize(
    "query", [queries.product_history, queries.color_revenue_as_of_order]
)
def test_product_history_spanning_multiple_slices(
    spark, awkward_dir, many_partitions, query
):
    assert_matches_definition(query(spark, awkward_dir), awkward_dir, query.__name__)
