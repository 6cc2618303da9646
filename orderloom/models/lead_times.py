"""Predict an order's lead time from features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, log1p

from orderloom.functions.dates import lead_time
from orderloom.runtime.scratch import materialize_measuring

FEATURES = {
    "channel": "CAST(online_order_flag AS int)",
    "month": "month(order_date)",
    "months_from_july": "abs(month(order_date) - 7)",
    "weekday": "weekday(order_date)",
    "first_of_month": "IF(day(order_date) = 1, 1, 0)",
    "lines": "floor(4 * log2(1 + line_count))",
    "units": "floor(2 * log2(1 + unit_count))",
}
_MIN_ORDERS_PER_LEAF = 25
_TRAINING_PARTITIONS = 4


def predict_lead_times(
    headers: DataFrame, orders: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return actual and predicted lead times for orders placed on or after ``cutoff_date``.

    A regression tree is trained on the earlier orders. The label is log-transformed so that
    outliers do not distort their leaf. Predictions are null only if there is no training data.
    """
    order_sizes = orders.groupBy("sales_order_id").agg(
        count("*").alias("line_count"),
        F.sum(greatest("order_qty", lit(0))).alias("unit_count"),
    )
    examples, train_metrics = materialize_measuring(
        headers.join(order_sizes, "sales_order_id", "left")
        .fillna(0, ["line_count", "unit_count"])
        .select(
            "sales_order_id",
            lead_time().alias("actual_lead_time"),
            (col("order_date") < cutoff_date).alias("is_past"),
            *(expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()),
        ),
        orders=count_if("is_past"),
    )
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    holdout = examples.filter("NOT is_past")
    if train_metrics["orders"]:
        tree = DecisionTreeRegressor(
            maxDepth=8,
            maxBins=256,
            weightCol="orders",
            minWeightFractionPerNode=_MIN_ORDERS_PER_LEAF
            / (train_metrics["orders"] + 2 * _MIN_ORDERS_PER_LEAF),
            seed=1,
        )
        scored = tree.fit(
            assemble(_aggregate_by_features(examples.filter("is_past")))
        ).transform(assemble(holdout))
    else:
        scored = holdout.withColumn("prediction", lit(None).cast("double"))
    return scored.selectExpr(
        "sales_order_id", "actual_lead_time", "expm1(prediction) AS predicted_lead_time"
    )


def _aggregate_by_features(examples: DataFrame) -> DataFrame:
    """Aggregate orders with identical features into one weighted row, as no tree can split them.

    Integer sums and a fixed partitioning and sort order make training independent of how the
    input was partitioned.
    """
    scaled_label = F.round(log1p("actual_lead_time") * 1e6).cast("bigint")
    aggregated = examples.groupBy(*FEATURES).agg(
        count("*").alias("orders"),
        (F.sum(scaled_label) / count("*") / 1e6).alias("label"),
    )
    return aggregated.repartition(_TRAINING_PARTITIONS, *FEATURES).sortWithinPartitions(
        *FEATURES
    )
