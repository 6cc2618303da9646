"""Shipping lead time and order backlog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    unix_date,
    year,
)

from orderloom.functions.dates import (
    business_days,
    day_of_week,
    is_business_day,
    lead_time,
)
from orderloom.functions.money import null_to_zero, revenue
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import exact_percentiles
from orderloom.operators.slices import SLICE_COLUMN, running_totals
from orderloom.operators.spans import build_date_spine, expand_days
from orderloom.reports.revenue import CATEGORY
from orderloom.runtime.scratch import materialize, materialize_measuring

LEAD_TIME = "lead_time_in_business_days"


def average_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute mean lead time by category, weighting lines equally regardless of quantity."""
    return (
        orders.groupBy("product_id")
        .agg(F.sum(LEAD_TIME).alias("days"), count("*").alias("lines"))
        .join(products.select("product_id", CATEGORY), "product_id")
        .groupBy(CATEGORY)
        .agg((F.sum("days") / F.sum("lines")).alias(f"avg_{LEAD_TIME}"))
    )


def percentiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum lead time by category and sales channel."""
    lines = lookup_join(orders, products.select("product_id", CATEGORY), "product_id")
    return exact_percentiles(
        lines,
        [CATEGORY, "online_order_flag"],
        LEAD_TIME,
        {"p50": 50, "p90": 90, "p99": 99, "max_lead_time": 100},
        band=expr(f"{LEAD_TIME} DIV 1000"),
    ).withColumnRenamed("row_count", "line_count")


def calendar_days(headers: DataFrame) -> DataFrame:
    """Explode orders into one row per day from order to ship date, with elapsed business days."""
    return expand_days(headers, "order_date", "ship_date", "calendar_date").select(
        "sales_order_id",
        "calendar_date",
        day_of_week("calendar_date").alias("day_of_week"),
        is_business_day("calendar_date").alias("is_business_day"),
        business_days("order_date", "calendar_date").alias("business_days_so_far"),
    )


def net_of_closures(headers: DataFrame, closure_days: DataFrame) -> DataFrame:
    """Compute each order's lead time including and excluding weekday closures.

    A cumulative closure count is computed once over a date spine. Each order then takes the
    difference of two lookups, which avoids a range join or exploding orders into days.
    """
    closures, metrics = materialize_measuring(
        closure_days.filter(is_business_day("closure_date"))
        .select("closure_date")
        .distinct(),
        last=null_to_zero(F.max(unix_date("closure_date"))),
    )
    date_spine = (
        build_date_spine(closures, "closure_date")
        .join(closures.withColumn("closed", lit(1)), "closure_date", "left")
        .withColumn(SLICE_COLUMN, year("closure_date"))
    )
    cumulative_closures = materialize(
        running_totals(
            date_spine, [], ["closure_date"], {"so_far": col("closed")}
        ).select(unix_date("closure_date").alias("day"), "so_far")
    )
    # Dates before the first closure have no match; the count is constant after the last closure.
    enriched_headers = headers.withColumns(
        {
            "eve": least(unix_date("order_date") - 1, lit(metrics["last"])),
            "end": least(unix_date("ship_date"), lit(metrics["last"])),
        }
    )
    for bound in ("eve", "end"):
        enriched_headers = lookup_join(
            enriched_headers,
            cumulative_closures.toDF(bound, f"closed_by_{bound}"),
            bound,
            "left",
        )
    closure_count = greatest(
        null_to_zero("closed_by_end") - null_to_zero("closed_by_eve"), lit(0)
    ).cast("int")
    return enriched_headers.select(
        "sales_order_id",
        lead_time().alias(LEAD_TIME),
        closure_count.alias("closed_days"),
    ).withColumn("lead_time_in_working_days", col(LEAD_TIME) - col("closed_days"))


def backlog(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily counts of placed, shipped and open orders, along with open revenue.

    Each order is modeled as two events, placed and shipped, so processing cost is independent of
    lead time. Orders that shipped before they were placed are excluded.
    """
    date_columns = ["order_date", "ship_date"]
    events = (
        headers.groupBy(date_columns)
        .count()
        .unionByName(
            orders.groupBy(date_columns).agg(revenue()), allowMissingColumns=True
        )
        .filter("ship_date >= order_date")
        .selectExpr(
            """stack(2, order_date, count, 0L, revenue, ship_date, 0L, count, -revenue)
               AS (calendar_date, placed, shipped, revenue)"""
        )
    )
    daily_totals = materialize(
        events.groupBy("calendar_date").agg(
            *(F.sum(name).alias(name) for name in ("placed", "shipped", "revenue"))
        )
    )
    date_spine = (
        build_date_spine(daily_totals, "calendar_date")
        .join(daily_totals, "calendar_date", "left")
        .withColumn(SLICE_COLUMN, year("calendar_date"))
    )
    measures = {"open_orders": expr("placed - shipped"), "open_revenue": col("revenue")}
    return running_totals(date_spine, [], ["calendar_date"], measures).select(
        "calendar_date",
        null_to_zero("placed").alias("orders_placed"),
        null_to_zero("shipped").alias("orders_shipped"),
        *measures,
    )
