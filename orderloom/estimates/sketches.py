"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from orderloom.functions.dates import month_start
from orderloom.functions.money import AMOUNT
from orderloom.operators.joins import lookup_join
from orderloom.operators.profiling import (
    COLUMN_KEY,
    Tables,
    unpivot_tables,
    include_all_columns,
)
from orderloom.reports.revenue import CATEGORY, order_year
from orderloom.tables import Table

# 2**14 HLL registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_LOG_REGISTERS = 14
# A frequent-items sketch that tracks n values has a count error below 3.5 / n of all rows.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_SKETCHES_PER_MERGE = 1000

CUSTOMER_SKETCHES = Table(
    "publish",
    "customer_sketches",
    {
        CATEGORY: "string",
        "order_month": "date",
        "line_count": "bigint",
        "customers": "binary",
    },
)


def column_profile(tables: Tables) -> DataFrame:
    """Count each column's rows and empty values, and estimate its distinct non-empty values."""
    stats_df = _sketch_columns(
        tables,
        build=f"hll_sketch_agg(value, {_LOG_REGISTERS})",
        finish="hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct",
    )
    return include_all_columns(tables, stats_df).fillna(0)


def find_heavy_hitters(
    tables: Tables, min_share: float = 0.004, max_error: float = 0.0007
) -> DataFrame:
    """Find non-empty values estimated to occur in at least ``min_share`` of their table's rows.

    The count error is below ``max_error`` times the row count, so a value within that margin
    of the threshold may be a false positive or a false negative.
    """
    max_tracked = ceil(_FREQUENT_ITEMS_ERROR_FACTOR / max_error)
    top_k = ceil(1 / (min_share - max_error)) + 1
    merge_expr = f"approx_top_k_combine(sketch, {max_tracked})"
    stats_df = _sketch_columns(
        tables,
        build=f"approx_top_k_accumulate(value, {max_tracked})",
        finish=f"approx_top_k_estimate({merge_expr}, {top_k}) AS leaders",
    )
    return (
        stats_df.selectExpr(
            *COLUMN_KEY,
            "inline(leaders) AS (key_value, approx_count)",
            "row_count AS table_rows",
        )
        .filter("key_value IS NOT NULL")
        .filter(col("approx_count") >= col("table_rows") * min_share)
    )


def build_monthly_customer_sketches(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build ``CUSTOMER_SKETCHES`` rows: an HLL sketch of customer IDs per category and month."""
    return (
        _with_category(orders, products)
        .groupBy(CATEGORY, month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", _LOG_REGISTERS).alias("customers"),
        )
    )


def estimate_customers_by_period(sketches_df: DataFrame) -> DataFrame:
    """Roll up monthly sketches to distinct customers per category by month, year and all time."""
    periods = array(
        date_format("order_month", "yyyy-MM"),
        date_format("order_month", "yyyy"),
        lit("all"),
    )
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy(CATEGORY, "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_amount_quantiles(
    orders: DataFrame, products: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 of line amounts, with relative rank error up to ``1 / accuracy``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(AMOUNT, list(probabilities.values()), accuracy)
    return (
        _with_category(orders, products)
        .groupBy(order_year(), CATEGORY)
        .agg(
            count("*").alias("line_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def _sketch_columns(tables: Tables, build: str, finish: str) -> DataFrame:
    """Return each column's counts and the ``finish`` aggregate over sketches of non-empty values.

    Each scan task produces a sketch. They are merged in two stages, because merging a million
    sketches in a single task would be a bottleneck.
    """
    merge_group = expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    return (
        unpivot_tables(tables)
        .withColumns({"value": expr("nullif(raw_value, '')"), "bundle": merge_group})
        .groupBy(*COLUMN_KEY, "bundle")
        .agg(
            expr(build).alias("sketch"),
            count("*").alias("row_count"),
            expr("count_if(value IS NULL) AS empty_count"),
        )
        .groupBy(COLUMN_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "empty_count")),
            expr(finish),
        )
    )


def _with_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    return lookup_join(orders, products.select("product_id", CATEGORY), "product_id")
