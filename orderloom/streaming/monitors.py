"""Small summary tables that dashboards can query at any time during streaming ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    to_date,
    weekday,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.feeds import ARRIVAL_METADATA_TYPES, HEADERS, LINES
from orderloom.functions.dates import lead_time
from orderloom.functions.money import MONEY, PRICE_RULES
from orderloom.incremental.arrivals import admit, ingest_batch
from orderloom.incremental.republish import Delta
from orderloom.incremental.summaries import (
    COLOR_REVENUE,
    adjust_color_revenue,
    adjust_summary,
    ensure_color_revenue,
)
from orderloom.operators.conform import validate_rows
from orderloom.reports.revenue import color_revenue, top_colors
from orderloom.sources.warehouse import Snapshot, Transaction, Warehouse
from orderloom.streaming.sink import state_partitions, write_batches
from orderloom.tables import PUBLISH_PRODUCT, Table

WEEKS_PER_WINDOW = 4
LATE_THRESHOLD_DAYS = 3

TOP_COLORS = Table(
    "publish", "top_colors", {"year": "int", "color": "string", "revenue": MONEY}
)

_WINDOW = {"window_start": "date", "online_order_flag": "boolean"}
LEAD_TIME_WINDOWS = Table(
    "publish",
    "lead_time_windows",
    _WINDOW | dict.fromkeys(["order_count", "business_days", "late_count"], "bigint"),
)
# The header row counted for each order, kept so it can be retracted if an earlier one arrives.
COUNTED_ORDERS = Table(
    "control",
    "counted_orders",
    {"sales_order_id": "bigint", "order_date": "date", "ship_date": "date"}
    | {"online_order_flag": "boolean", **ARRIVAL_METADATA_TYPES},
    key=HEADERS.key,
)

LINE_QUALITY = Table(
    "publish",
    "line_quality",
    {"load_date": "date"}
    | dict.fromkeys(
        ["row_count", "invalid_rows", "price_rule_rows", "return_rows"], "bigint"
    ),
    key="load_date",
)
_DAILY_STATE_PARTITIONS = 2


def track_top_colors(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Publish raw lines and update ``TOP_COLORS``. Headers and products must already be loaded."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        ensure_color_revenue(txn)
        fact_delta = ingest_batch(txn, {LINES: batch})
        products = txn.read(PUBLISH_PRODUCT)
        delta = Delta(
            color_revenue(fact_delta.added, products),
            color_revenue(fact_delta.removed, products),
        )
        adjust_color_revenue(txn, delta)
        txn.replace(TOP_COLORS, top_colors(txn.read(COLOR_REVENUE)))

    return write_batches(lines, warehouse, "top_colors", process_batch, interval)


def track_lead_times(
    headers: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LEAD_TIME_WINDOWS``. Late-arriving orders update their windows, however old."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        orders = admit(txn, HEADERS, batch, [COUNTED_ORDERS])
        superseded = warehouse.scan(COUNTED_ORDERS, [])
        if orders.displacing is not None:
            superseded = txn.delete(COUNTED_ORDERS, orders.displacing)
        txn.append(COUNTED_ORDERS, orders.winners)
        delta = Delta(_window_sums(orders.winners), _window_sums(superseded))
        adjust_summary(txn, LEAD_TIME_WINDOWS, list(_WINDOW), "order_count", delta)

    return write_batches(headers, warehouse, "lead_times", process_batch, interval)


def lead_time_windows(snapshot: Snapshot) -> DataFrame:
    """Return order count, average lead time and late header count per window and sales channel."""
    return snapshot.read(LEAD_TIME_WINDOWS).selectExpr(
        *_WINDOW,
        "order_count",
        "business_days / order_count AS avg_lead_time_in_business_days",
        "late_count",
    )


def track_line_quality(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LINE_QUALITY`` with a streaming aggregation.

    The state is one row per day, so it needs few partitions and no watermark, and late rows
    are never dropped.
    """

    def process_batch(txn: Transaction, updated_days: DataFrame) -> None:
        txn.upsert(LINE_QUALITY, warehouse.stage(LINE_QUALITY, updated_days))

    daily = daily_line_quality(lines)
    with state_partitions(lines.sparkSession, _DAILY_STATE_PARTITIONS):
        return write_batches(
            daily, warehouse, "line_quality", process_batch, interval, "update"
        )


def daily_line_quality(raw_lines: DataFrame) -> DataFrame:
    """Count total rows, invalid rows, price rule violations and returns per load date."""
    violates_price_rule = " OR ".join(PRICE_RULES.values())
    return (
        validate_rows(raw_lines, LINES)
        .selectExpr(
            "to_date(loaded_at) AS load_date",
            "column_name IS NULL AS is_valid",
            "typed.*",
        )
        .groupBy("load_date")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(NOT is_valid) AS invalid_rows"),
            expr(f"count_if(is_valid AND ({violates_price_rule})) AS price_rule_rows"),
            expr("count_if(is_valid AND order_qty < 0) AS return_rows"),
        )
    )


def _window_sums(orders: DataFrame) -> DataFrame:
    """Aggregate orders by ship week, then explode each week into the windows that contain it."""
    week_start = date_sub("ship_date", weekday("ship_date")).alias("monday")
    is_late = datediff(to_date("loaded_at"), "ship_date") > LATE_THRESHOLD_DAYS
    weekly = orders.groupBy(week_start, "online_order_flag").agg(
        count("*").alias("order_count"),
        F.sum(lead_time()).alias("business_days"),
        count_if(is_late).alias("late_count"),
    )
    window_starts = [date_sub("monday", 7 * weeks) for weeks in range(WEEKS_PER_WINDOW)]
    return weekly.withColumn("window_start", explode(array(*window_starts)))
