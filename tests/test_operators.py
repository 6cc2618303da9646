"""Test generic operators across many range slices against plain Python or window functions."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lead, lit, row_number

from orderloom.operators.components import find_connected_components
from orderloom.operators.diff import diff_rows
from orderloom.operators.joins import as_of_join
from orderloom.operators.ranking import exact_percentiles, top_ranked, with_rank
from orderloom.operators.slices import (
    SLICE_COLUMN,
    assign_range_slices,
    running_totals,
    with_next,
    with_previous,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def readings(spark, many_partitions):
    """Return rows with hot, rare and null keys, nullable values and at most one null time per key."""
    rng = random.Random(11)
    keys = ["hot"] * 300 + ["a", "b", None] * 20
    rows = [
        (key, time, rng.choice([None, -2, 1, 5, 9])) for time, key in enumerate(keys)
    ]
    rows += [("hot", None, 4), ("alone", None, 3)]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, time int, value int"
    )


def test_hot_key_is_split_across_slices(readings):
    sizes_df = (
        assign_range_slices(readings, ["key"], ["time"])
        .filter("key = 'hot'")
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert max(count for _, count in sizes_df.collect()) < 100


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(readings, keys):
    order_by = [desc("time"), "key"]
    running_window = Window.partitionBy(*keys).orderBy(*order_by)
    sums = {"sum": col("value"), "position": lit(1)}
    actual_df = running_totals(
        assign_range_slices(readings, keys, order_by), keys, order_by, sums, "total"
    )
    expected_df = readings.select(
        "*",
        coalesce(F.sum("value").over(running_window), lit(0)),
        row_number().over(running_window),
        F.sum("value").over(Window.partitionBy(*keys)),
    )
    assert collect_sorted_rows(actual_df.drop(SLICE_COLUMN)) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize(
    ("operator", "plain"), [(with_previous, lag), (with_next, lead)]
)
def test_previous_and_next_match_lag_and_lead(readings, operator, plain):
    actual_df = operator(
        assign_range_slices(readings, ["key"], ["time"]),
        ["key"],
        "time",
        "value",
        "neighbor",
    )
    expected_col = plain("value").over(Window.partitionBy("key").orderBy("time"))
    assert collect_sorted_rows(actual_df.drop(SLICE_COLUMN)) == collect_sorted_rows(
        readings.select("*", expected_col)
    )


def test_ranks_with_ties_that_span_slices(readings):
    df = readings.dropna()
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    expected = collect_sorted_rows(df.select("*", rank))
    assert collect_sorted_rows(with_rank(df, ["key"], "value", "time")) == expected
    assert collect_sorted_rows(top_ranked(df, ["key"], "value", 8)) == [
        row for row in expected if row[-1] <= 8
    ]


def test_exact_percentiles(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)]
        for size in (1, 2, 10, 100, 301)
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "key int, value int"
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "most": 100}
    actual_df = exact_percentiles(
        df, ["key"], "value", percentiles, expr("value DIV 7")
    )
    assert collect_sorted_rows(actual_df) == [
        (
            size,
            size,
            *(
                sorted(values)[math.ceil(p * size / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for size, values in groups.items()
    ]


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [(True, [None, "x", "x", None]), (False, [None, None, "x", "x"])],
)
def test_as_of_join_returns_latest_state_even_if_null(spark, inclusive, expected):
    days = [date(2024, 1, n) for n in range(1, 5)]
    left_df = spark.createDataFrame([(1, day) for day in days], "key int, day date")
    states = [(1, days[1], "x"), (1, days[3], None), (2, days[0], "other")]
    history_df = spark.createDataFrame(states, "key int, day date, state string")
    actual_df = as_of_join(left_df, history_df, ["key"], "day", inclusive=inclusive)
    assert collect_sorted_rows(actual_df, "day", "state") == list(zip(days, expected))


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(-100, 200), 300)
    star = list(range(1000, 1100))
    cycle = [2003, 2001, 2002]
    edges = [*zip(chain, chain[1:]), *((node, star[-1]) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (3000, 3000), edges[0]]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, cycle)
        for node in sorted(nodes)[1:]
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_diff_uses_null_safe_comparison(spark):
    schema = "id int, b string, a int"
    old_df = spark.createDataFrame(
        [(1, None, 1), (2, None, 1), (3, "x", 1), (5, None, None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, None, 1), (2, "", 2), (3, "x ", 1), (4, None, None)], schema
    )
    assert collect_sorted_rows(
        diff_rows(old_df, new_df, "id"), "id", "change_kind", "changed_columns"
    ) == [
        (2, "update", "a,b"),
        (3, "update", "b"),
        (4, "insert", None),
        (5, "delete", None),
    ]
