"""Test the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from orderloom.feeds import FEEDS, LINES
from orderloom.operators.conform import conform
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import first_per_key
from orderloom.plans.sales import first_valid_per_key
from orderloom.quality.queries import (
    cast_failures,
    column_widths,
    header_join_check,
    null_violations,
)
from orderloom.reports.queries import top_color_by_year
from orderloom.sources.deliveries import parse_whole_files
from orderloom.sources.extracts import read_packed_deliveries, read_raw
from tests.builders import header, line, product, write_extracts
from tests.support import assert_matches_definition, get_final_plan, settings

# Disable automatic broadcasts and lower AQE thresholds so a hot key in small data counts as skew.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, how):
    df = spark.range(0, 30000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS n"
    )
    lookup_df = first_per_key(
        spark.range(4000).selectExpr("id % 2000 AS key", "id"), ["key"], "id"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in get_final_plan(
            df.join(lookup_df, "key", how).groupBy("key").sum("n")
        )
        assert "skew=true" in get_final_plan(
            lookup_join(df, lookup_df, "key", how).groupBy("key").sum("n")
        )


def test_fact_join_handles_skewed_order_key(spark, tmp_path):
    lines = [
        line(n, n % 3 and n % 500, n % 7, unitprice=n * 7919 % 10**5)
        for n in range(30000)
    ]
    extract_dir = write_extracts(
        tmp_path,
        products=[product(n, color=f"shade {n}") for n in range(7)],
        headers=[header(n) for n in range(500)],
        lines=lines,
    )
    with settings(spark, LARGE_SCALE_CONF):
        report_df = top_color_by_year(spark, extract_dir)
        plan = get_final_plan(report_df)
    assert "skew=true" in plan and "Broadcast" not in plan
    assert_matches_definition(report_df, extract_dir, "top_color_by_year")


def test_deduplication_runs_map_side_before_single_shuffle(spark, sample_dir):
    plan = get_final_plan(
        first_valid_per_key(read_raw(spark, sample_dir, LINES), LINES)
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_each_column_is_cast_once(spark, sample_dir):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_final_plan(conform(read_raw(spark, sample_dir, LINES), LINES))
    assert plan.count("try_cast(") == len(LINES.fields)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cast_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, feed, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        first_valid_per_key(read_raw(spark, sample_dir, feed), feed).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


@pytest.mark.parametrize("query", [top_color_by_year, cast_failures, column_widths])
def test_each_table_is_scanned_once(spark, sample_dir, query):
    assert get_final_plan(query(spark, sample_dir)).count("FileScan") == 3


def test_parsing_packed_files_avoids_shuffle(spark, sample_dir):
    plan = get_final_plan(
        parse_whole_files(read_packed_deliveries(spark, sample_dir)).rows(LINES)
    )
    assert "Exchange" not in plan and "EqualTo(feed,sales_order_detail)" in plan


def test_quality_checks_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_final_plan(header_join_check(spark, sample_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<salesorderid:string>"] * 2
    assert (
        get_final_plan(null_violations(spark, sample_dir)).count("PushedFilters: [Or(")
        == 3
    )
