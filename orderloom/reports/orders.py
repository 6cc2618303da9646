"""Order-level reports. Freight is repeated on every fact row but counted once per order here."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor

from orderloom.functions.money import AMOUNT, null_to_zero, revenue
from orderloom.operators.joins import lookup_join
from orderloom.runtime.scratch import materialize

LINES_PER_TASK = 50_000


def totals(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute units, subtotal and total due for each order, including orders without lines."""
    order_totals = orders.groupBy("sales_order_id").agg(
        count("*").alias("line_count"), F.sum("order_qty").alias("net_units"), revenue()
    )
    return headers.join(order_totals, "sales_order_id", "left").select(
        "sales_order_id",
        "order_date",
        "customer_id",
        null_to_zero("line_count").alias("line_count"),
        null_to_zero("net_units").alias("net_units"),
        null_to_zero("revenue").alias("subtotal"),
        "freight",
        (null_to_zero("revenue") + col("freight")).alias("total_due"),
    )


def allocate_freight(
    orders: DataFrame, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Allocate each order's freight to its lines pro rata by absolute amount, with no remainder.

    A line's allocation is its floored cumulative share minus that of the previous line. The
    allocations sum to the order's freight, and each is the exact share rounded down or up. Lines
    are sorted by the hash of their id, so a large order can be split into partitions of about
    ``lines_per_task`` lines, each offset by the preceding weight, without changing the result.
    All arithmetic uses integers scaled by 10,000.
    """
    order_key = "sales_order_id"
    line_key = "sales_order_detail_id"
    lines = materialize(
        orders.selectExpr(
            line_key,
            order_key,
            "product_id",
            "CAST(total_order_freight * 10000 AS bigint) AS freight",
            f"CAST(abs({AMOUNT}) * 10000 AS bigint) AS weight",
        )
    )
    # A partition's total weight fits in 64 bits, but a whole order's may overflow.
    decimal_weight_sum = expr("sum(CAST(weight AS decimal(17,0)))")
    order_totals = lines.groupBy(order_key).agg(
        count("*").alias("lines"), decimal_weight_sum.alias("total")
    )
    weighted_lines = lookup_join(lines, order_totals, order_key).withColumns(
        {
            "weight": expr("IF(total = 0, 1, weight)"),
            "total": expr("IF(total = 0, lines, total)"),
            "part": floor(
                (F.hash(line_key) / 2**32 + 0.5) * ceil(col("lines") / lines_per_task)
            ),
        }
    )
    offset_window = (
        Window.partitionBy(order_key)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        weighted_lines.filter(col("lines") > lines_per_task)
        .groupBy(order_key, "part")
        .agg(F.sum("weight").alias("weight"))
        .select(
            order_key, "part", decimal_weight_sum.over(offset_window).alias("start")
        )
    )
    cumulative_window = (
        Window.partitionBy(order_key, "part")
        .orderBy(F.hash(line_key), line_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scaled_allocation = (
        "abs(freight) * reached DIV total - abs(freight) * (reached - weight) DIV total"
    )
    return (
        weighted_lines.join(partition_offsets, [order_key, "part"], "left")
        .withColumn(
            "reached", null_to_zero("start") + F.sum("weight").over(cumulative_window)
        )
        .select(
            line_key,
            order_key,
            "product_id",
            expr("freight * double(weight) / (total * 1e4) AS exact_share"),
            expr(f"({scaled_allocation}) * IF(freight < 0, -0.0001, 0.0001)")
            .cast("decimal(10,4)")
            .alias("allocated_freight"),
        )
    )
