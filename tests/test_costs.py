"""Test that jobs avoid unnecessary shuffles, memory use and I/O."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    sha2,
    spark_partition_id,
    translate,
    udf,
)

from orderloom import tables
from orderloom.feeds import LINES
from orderloom.incremental.arrivals import admit, ingest_batch
from orderloom.incremental.holds import compare_holds
from orderloom.incremental.merge import merge_changes
from orderloom.incremental.queries import fact_snapshot_diff, quarantine_after_merge
from orderloom.incremental.republish import republish
from orderloom.incremental.summaries import restate_colors
from orderloom.models import categories
from orderloom.operators import bitmaps, sieve
from orderloom.operators.profiling import profile_value_patterns
from orderloom.plans.loads import stage_lines
from orderloom.plans.refresh import build_temp_warehouse
from orderloom.plans.sales import read_stored_products
from orderloom.runtime import files
from orderloom.sources.csv_folder import NamedFile, read_csv_files
from orderloom.sources.extracts import read_all_changes
from orderloom.streaming.replay import replay
from tests import costs, support
from tests.builders import csv_text, line


@pytest.mark.parametrize("words", [1, 8, 1 << 20])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(-500, 500).selectExpr("nullif(id, 3) AS key")
    keys_df = spark.range(-50, 50).selectExpr("int(nullif(id * 7, 0)) AS key")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(df, {"key": keys_df})
    assert support.collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == support.collect_sorted_rows(df)
    expected = [(n * 7,) for n in range(-50, 50) if n]
    assert (
        support.collect_sorted_rows(sieve.filter_by_keys(df, keys_df, "key"))
        == expected
    )


def test_snapshot_diff_shuffles_only_affected_lines(spark, tmp_path):
    data_dir = costs.write_uniform_dataset(tmp_path)

    def check_diff():
        diff_df = fact_snapshot_diff(spark, data_dir)
        support.assert_matches_definition(diff_df, data_dir, "fact_snapshot_diff")

    assert costs.count_shuffled_rows(spark, tmp_path, check_diff) < costs.N_LINES / 2


def test_merge_and_subsequent_read_do_not_shuffle_unchanged_lines(spark, tmp_path):
    data_dir = costs.write_uniform_dataset(tmp_path)
    warehouse = build_temp_warehouse(spark, data_dir, tables.PUBLISH_ORDERS)

    def check_merge():
        merge_changes(warehouse, read_all_changes(spark, data_dir))
        fact_df = warehouse.read(tables.PUBLISH_ORDERS)
        support.assert_matches_definition(fact_df, data_dir, "merge_publish_orders")

    assert costs.count_shuffled_rows(spark, tmp_path, check_merge) < costs.N_LINES


def test_pattern_profiling_does_not_shuffle_every_distinct_value(spark, tmp_path):
    edge_cases = [
        "",
        "x09y",
        "ab10c",
        "ab09d",
        "2" + "0" * 24,
        "1" + "9" * 24,
        "é🚲 07",
        None,
    ]
    ids_df = spark.range(costs.N_LINES).selectExpr("lpad(id, 6, '0') AS value")
    values_df = ids_df.union(
        spark.createDataFrame([(value,) for value in edge_cases], "value string")
    )

    def check_profile():
        assert support.collect_sorted_rows(
            profile_value_patterns({"values": values_df}),
            "shape",
            "row_count",
            "example",
        ) == [
            ("", 1, ""),
            ("999999", costs.N_LINES, "000000"),
            ("9" * 25, 2, "1" + "9" * 24),
            ("A99A", 3, "ab09d"),
            ("é🚲 99", 1, "é🚲 07"),
        ]

    assert (
        costs.count_shuffled_rows(spark, tmp_path, check_profile) < costs.N_LINES / 10
    )


def test_compare_holds_does_not_shuffle_fact_table(spark, tmp_path):
    data_dir = costs.write_uniform_dataset(tmp_path)
    snapshot = build_temp_warehouse(spark, data_dir, tables.PUBLISH_ORDERS).snapshot()

    def check_holds():
        actual = support.collect_sorted_rows(
            compare_holds(snapshot, snapshot), "state_before", "state_after"
        )
        assert actual == [("missing_order", "missing_order")] * 100

    assert costs.count_shuffled_rows(spark, tmp_path, check_holds) < costs.N_LINES / 2


def test_quarantine_report_after_merge_does_not_scan_fact_table(spark, tmp_path):
    data_dir = costs.write_uniform_dataset(tmp_path)
    report_df = quarantine_after_merge(spark, data_dir)

    def check_report():
        support.assert_matches_definition(report_df, data_dir, "quarantine_after_merge")

    task_metrics = costs.collect_task_metrics(spark, tmp_path, check_report)
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
        < costs.N_LINES / 2
    )


def test_restate_colors_does_not_shuffle_fact_table(spark, tmp_path):
    data_dir = costs.write_uniform_dataset(tmp_path)
    warehouse = build_temp_warehouse(spark, data_dir, tables.PUBLISH_ORDERS)

    def check_restatement():
        restated_df = restate_colors(warehouse, read_all_changes(spark, data_dir))
        support.assert_matches_definition(
            restated_df, data_dir, "restate_color_revenue"
        )

    assert costs.count_shuffled_rows(spark, tmp_path, check_restatement) < costs.N_LINES


def test_category_prediction_bounds_partition_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(categories, "_PRODUCTS_PER_TASK", 20)
    products_df = read_stored_products(spark, costs.write_uniform_dataset(tmp_path))
    predictions_df = categories.predict_categories(products_df).withColumn(
        "task", spark_partition_id()
    )
    partition_ids = [row.task for row in predictions_df.collect()]
    assert (
        len(partition_ids) == 101 and max(map(partition_ids.count, partition_ids)) < 40
    )


def test_read_csv_files_avoids_per_file_lookups_and_tasks(spark, tmp_path, monkeypatch):
    file_count = 40 * spark.sparkContext.defaultParallelism + 1000
    named_files = [
        NamedFile(n, str(tmp_path / f"part {n}"), LINES.name) for n in range(file_count)
    ]
    for n in range(file_count):
        (tmp_path / f"part {n}").write_text(csv_text(LINES, [line(n, 1, 1)]))
    lookups, original_found = [], files._found
    monkeypatch.setattr(
        files, "_found", lambda status: lookups.append(1) or original_found(status)
    )

    def check_read():
        lines_df = read_csv_files(spark, named_files).rows(LINES)
        expected = [(n, str(n)) for n in range(file_count)]
        assert (
            support.collect_sorted_rows(lines_df, "file_id", "salesorderdetailid")
            == expected
        )

    assert (
        len(costs.collect_task_metrics(spark, tmp_path, check_read)) < file_count / 2
        and len(lookups) == 1
    )


def test_lines_with_valid_foreign_keys_are_staged_without_shuffle(
    spark, warehouse, tmp_path
):
    key_exprs = [
        "id AS sales_order_detail_id",
        "id % 200 AS sales_order_id",
        "id % 7 AS product_id",
    ]
    lines_df = spark.range(0, costs.N_LINES, 1, 2).selectExpr(key_exprs)
    parent_dfs = spark.range(199).toDF("sales_order_id"), spark.range(7).toDF(
        "product_id"
    )

    def check_staging():
        staged = stage_lines(warehouse, lines_df, *parent_dfs)
        assert (staged.loaded.row_count, staged.held.row_count) == (
            costs.N_LINES - 100,
            100,
        )

    assert costs.count_shuffled_rows(spark, tmp_path, check_staging) < costs.N_LINES / 2


def test_raw_text_of_accepted_rows_is_not_shuffled(spark, warehouse, tmp_path):
    string_exprs = (
        f"string({value}) AS {name}" for name, value in line("id", 1, 1).items()
    )
    raw_df = spark.range(2000).selectExpr("id AS source_row", *string_exprs)
    random_hex = concat(
        *(sha2(expr(f"string(source_row * 20 + {n})"), 512) for n in range(20))
    )
    padding = translate(random_hex, "0123456789abcdef", " \t\n\r" * 4)
    raw_df = raw_df.withColumn("unitprice", concat(lit("10"), padding))

    def load_batch():
        with warehouse.transaction() as txn:
            ingest_batch(txn, {LINES: raw_df})

    task_metrics = costs.collect_task_metrics(spark, tmp_path, load_batch)
    assert warehouse.read(tables.HELD_LINES).count() == 2000
    assert (
        sum(t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in task_metrics)
        < 2000 * 640
    )


def test_only_incoming_rows_with_duplicate_keys_are_shuffled(
    spark, warehouse, tmp_path
):
    key_expr = f"IF(id < {costs.N_LINES}, id, id % 3 * 1000)"
    string_exprs = (
        f"string({value}) AS {name}" for name, value in line(key_expr, 1, 1).items()
    )
    raw_df = spark.range(0, costs.N_LINES + 4, 1, 2).selectExpr(
        "id AS source_row", *string_exprs
    )
    results = []

    def load_batch():
        results.append(admit(warehouse.snapshot(), LINES, raw_df, [tables.STORE_LINES]))

    assert costs.count_shuffled_rows(spark, tmp_path, load_batch) < costs.N_LINES / 10
    deduplicated_rows = support.collect_sorted_rows(
        results[0].winners, LINES.key, "source_row"
    )
    assert deduplicated_rows == [(n, n) for n in range(costs.N_LINES)]


def test_batch_is_scanned_only_for_keys_and_type_conversion(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = udf(
        lambda n: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    string_exprs = [
        f"string({value}) AS {name}" for name, value in line("id % 150", 1, 1).items()
    ]
    for start_id in (0, 100):
        batch_df = spark.range(start_id, start_id + 100).filter(count_reads("id"))
        with warehouse.transaction() as txn:
            ingest_batch(
                txn, {LINES: batch_df.selectExpr("id AS source_row", *string_exprs)}
            )
    assert warehouse.read(tables.HELD_LINES).count() == 150
    assert warehouse.read(tables.REJECTED_ROWS[LINES]).count() == 50
    assert rows_read.value == 2 * 200


def test_new_lines_are_scanned_once_per_foreign_key(spark, tmp_path):
    warehouse = build_temp_warehouse(
        spark, costs.write_uniform_dataset(tmp_path), tables.PUBLISH_ORDERS
    )
    lines_df = spark.range(costs.N_LINES, 2 * costs.N_LINES).selectExpr(
        "nullif(id % 200, 5) AS sales_order_id",
        "id AS sales_order_detail_id",
        "1 AS order_qty",
        "nullif(id % 100, 7) AS product_id",
        "CAST(10 AS decimal(10,4)) AS unit_price",
        "CAST(0 AS decimal(5,4)) AS unit_price_discount",
        "id AS source_row",
    )

    def publish():
        with warehouse.transaction() as txn:
            republish(txn, {}, {}, lines_df)

    task_metrics = costs.collect_task_metrics(spark, tmp_path, publish)
    held_df = warehouse.read(tables.HELD_LINES).filter(col(LINES.key) >= costs.N_LINES)
    reason_counts = support.collect_sorted_rows(held_df.groupBy("reason").count())
    assert reason_counts == [("missing_order", 200), ("missing_product", 200)]
    assert warehouse.read(tables.PUBLISH_ORDERS).count() == 2 * costs.N_LINES - 500
    # The new lines are scanned five times: twice for foreign keys, twice to store, once to publish.
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
        < 6 * costs.N_LINES
    )


def test_bitmaps_find_all_missing_and_duplicate_keys(spark):
    def make_keys_df(*values):
        return spark.createDataFrame([(value,) for value in values], "n long")

    min_long, max_long = -(2**63), 2**63 - 1
    df = make_keys_df(
        min_long, min_long, -65, -1, -1, 0, 63, 64, 64, 64, 65, max_long, None
    )
    missing = bitmaps.find_missing_keys(
        df, make_keys_df(-65, 0, 65, 66, None), "n"
    ).collect()
    assert len(missing) == 6 and {row.n for row in missing} == {
        min_long,
        -1,
        63,
        64,
        max_long,
        None,
    }
    assert support.collect_sorted_rows(bitmaps.find_duplicate_candidates(df, "n")) == [
        (min_long,),
        (-1,),
        (64,),
        (65,),
    ]


def test_replay_emits_micro_batches_without_sorting(spark, tmp_path):
    df, batches = spark.range(0, 3000, 1, 2), []

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        return writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "state")
        )

    batch_index = col("id") % 2 * 2
    task_metrics = costs.collect_task_metrics(
        spark, tmp_path, lambda: replay(start_query, [df], batch_index, 3)
    )
    assert list(map(sorted, batches)) == [
        [(n,) for n in range(parity, 3000, 2)] for parity in (0, 1)
    ]
    assert max(task["Peak Execution Memory"] for task in task_metrics) == 0
