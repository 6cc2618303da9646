"""Streaming tests for out-of-order data, arbitrary batch boundaries, restarts and replays."""

from __future__ import annotations

import shutil
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64, year

from orderloom.feeds import HEADERS, LINES, PRODUCTS
from orderloom.plans.landing import delivery_report
from orderloom.plans.quarantine import quarantine_report
from orderloom.plans.refresh import build_temp_warehouse
from orderloom.sources.extracts import read_changes, read_packed_deliveries, read_raw
from orderloom.streaming import alerts, loads, monitors
from orderloom.streaming.replay import replay
from orderloom.tables import (
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    REJECTED_ROWS,
    STORE_HEADERS,
)
from tests.builders import DEFAULT_LOADED_AT, header, line, write_extracts
from tests.support import (
    assert_matches_definition,
    run_sql_definition,
    collect_sorted_rows,
)


def hash_split(column: str, num_batches: int = 3):
    return pmod(xxhash64(column), num_batches), num_batches


def read_raw_tables(spark, data_dir: str, *feeds):
    return [read_raw(spark, data_dir, feed) for feed in feeds]


def start_with_simulated_crash(job, warehouse):
    """Wrap ``job`` to start as if it crashed between its table writes and checkpoint commit."""

    def start_query(*streams):
        commit_logs = sorted(Path(warehouse.root).glob("checkpoints/*/commits/[0-9]"))
        for path in (
            commit_logs[-1].parent.glob(f"*{commit_logs[-1].name}*")
            if commit_logs
            else ()
        ):
            path.unlink()
        return job(*streams, warehouse)

    return start_query


def test_duplicate_file_deliveries_are_ingested_once(spark, warehouse, awkward_dir):
    files = read_packed_deliveries(spark, awkward_dir)
    duplicated = files.withColumn(
        "turn", expr("explode(IF(file_id > 0, array(0, 1), array(1)))")
    )
    replay(
        partial(loads.land_deliveries, warehouse=warehouse),
        [duplicated],
        col("turn"),
        2,
    )
    report = delivery_report(warehouse.snapshot())
    assert_matches_definition(report, awkward_dir, "extract_raw_layer")


def test_replayed_batches_do_not_duplicate_headers_or_rejected_rows(
    spark, warehouse, awkward_dir
):
    start_query = start_with_simulated_crash(loads.store_headers, warehouse)
    replay(
        start_query,
        read_raw_tables(spark, awkward_dir, HEADERS),
        *hash_split("source_row"),
    )
    stored_df = warehouse.read(STORE_HEADERS).drop("source_row")
    assert_matches_definition(stored_df, awkward_dir, "store_sales_order_header")
    outcomes = run_sql_definition(awkward_dir, "header_outcomes")
    invalid_ids = [row["row_id"] for row in outcomes if not row["is_valid"]]
    rejected_df = warehouse.read(REJECTED_ROWS[HEADERS]).filter(
        "reason = 'invalid_value'"
    )
    assert collect_sorted_rows(rejected_df, "source_row") == [
        (row_id,) for row_id in sorted(invalid_ids)
    ]


def test_no_batch_is_skipped_after_checkpoint_loss(spark, warehouse, tmp_path):
    headers_df = read_raw(
        spark, write_extracts(tmp_path, headers=[header(1), header(2)]), HEADERS
    )
    start_query = partial(loads.store_headers, warehouse=warehouse)
    replay(start_query, [headers_df.filter("source_row = 1")], lit(0), 1)
    shutil.rmtree(Path(warehouse.root) / "checkpoints")
    replay(start_query, [headers_df], lit(0), 1)
    assert collect_sorted_rows(warehouse.read(STORE_HEADERS), HEADERS.key) == [
        (1,),
        (2,),
    ]
    assert warehouse.read(REJECTED_ROWS[HEADERS]).isEmpty()


def test_fact_table_is_independent_of_arrival_order(spark, awkward_dir):
    warehouse = build_temp_warehouse(spark, awkward_dir, PUBLISH_PRODUCT)
    tables = read_raw_tables(spark, awkward_dir, HEADERS, LINES)
    replay(
        partial(loads.publish_lines, warehouse=warehouse),
        tables,
        *hash_split("source_row"),
    )
    assert_matches_definition(
        warehouse.read(PUBLISH_ORDERS), awkward_dir, "publish_orders"
    )
    report = quarantine_report(warehouse.snapshot())
    assert_matches_definition(report, awkward_dir, "quarantined_rows")


def test_product_upsert_ignores_stale_late_arriving_changes(spark, awkward_dir):
    warehouse = build_temp_warehouse(spark, awkward_dir, PUBLISH_PRODUCT)
    changes = read_changes(spark, awkward_dir, PRODUCTS)
    newest_first = coalesce(2025 - year("changed_at"), lit(1))
    replay(
        partial(loads.upsert_products, warehouse=warehouse), [changes], newest_first, 3
    )
    assert_matches_definition(
        warehouse.read(PUBLISH_PRODUCT), awkward_dir, "merge_product_changes"
    )


def test_top_colors_retract_superseded_lines(spark, awkward_dir):
    warehouse = build_temp_warehouse(spark, awkward_dir, PUBLISH_PRODUCT, STORE_HEADERS)
    start_query = start_with_simulated_crash(monitors.track_top_colors, warehouse)
    replay(
        start_query,
        read_raw_tables(spark, awkward_dir, LINES),
        *hash_split("source_row"),
    )
    assert_matches_definition(
        warehouse.read(monitors.TOP_COLORS), awkward_dir, "top_color_by_year"
    )


def test_lead_time_windows_retract_superseded_orders(spark, warehouse, awkward_dir):
    start_query = start_with_simulated_crash(monitors.track_lead_times, warehouse)
    replay(
        start_query,
        read_raw_tables(spark, awkward_dir, HEADERS),
        *hash_split("source_row"),
    )
    windows = monitors.lead_time_windows(warehouse.snapshot())
    assert_matches_definition(windows, awkward_dir, "stream_lead_time_windows")


def test_line_quality_recovers_state_after_crash(spark, warehouse, awkward_dir):
    start_query = start_with_simulated_crash(monitors.track_line_quality, warehouse)
    replay(
        start_query,
        read_raw_tables(spark, awkward_dir, LINES),
        *hash_split("source_row"),
    )
    daily_quality_df = warehouse.read(monitors.LINE_QUALITY)
    assert_matches_definition(daily_quality_df, awkward_dir, "stream_line_quality")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_unmatched_line_alert_waits_for_header_match_window_to_close(
    spark, warehouse, tmp_path
):
    def load_metadata(hours: float, batch_id: int, row_number: int) -> dict:
        return {
            "loaded_at": DEFAULT_LOADED_AT + timedelta(hours=hours),
            "source_row": 10 * batch_id + row_number,
        }

    data_dir = write_extracts(
        tmp_path,
        headers=[
            header(1, **load_metadata(-24, 0, 1)),
            header(2, **load_metadata(-24.01, 0, 2)),
            header(5, freight="free", **load_metadata(24, 1, 1)),
            header(3, **load_metadata(24, 2, 1)),
            header(4, **load_metadata(24.01, 3, 1)),
        ],
        lines=[
            *(line(n, n, 1, **load_metadata(0, 0, n)) for n in (2, 3, 4, 5)),
            line(1, 1, 1, **load_metadata(0, 2, 1)),
            line(6, 6, 1, **load_metadata(30, 3, 1)),
        ],
    )
    alerts_at_start = []

    def read_alerted_ids() -> list[int]:
        return [
            row[0]
            for row in collect_sorted_rows(
                warehouse.read(alerts.UNMATCHED_LINES), LINES.key
            )
        ]

    def start_query(headers, lines):
        alerts_at_start.append(read_alerted_ids())
        return alerts.watch_unmatched_lines(headers, lines, warehouse)

    replay(
        start_query,
        read_raw_tables(spark, data_dir, HEADERS, LINES),
        expr("source_row DIV 10"),
        4,
    )
    assert alerts_at_start == [[]] * 4 and read_alerted_ids() == [2, 4, 5]
    for _ in range(2):
        alerts.flush_pending_alerts(warehouse)
        assert read_alerted_ids() == [2, 4, 5, 6]


def test_running_query_updates_table_as_files_arrive(spark, warehouse, tmp_path):
    data_dir = write_extracts(tmp_path, headers=[header(1), header(2)])
    headers_df = read_raw(spark, data_dir, HEADERS)
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    stream = spark.readStream.schema(headers_df.schema).parquet(str(source_dir))
    query = loads.store_headers(stream, warehouse, interval="100 milliseconds")
    try:
        for count in (1, 2):
            headers_df.filter(col("source_row") == count).write.parquet(
                str(source_dir), mode="append"
            )
            query.processAllAvailable()
            assert warehouse.read(STORE_HEADERS).count() == count
    finally:
        query.stop()
