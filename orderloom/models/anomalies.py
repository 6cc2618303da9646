"""Detect multivariate outliers: orders whose values are individually valid but jointly unusual."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    datediff,
    expr,
    greatest,
    when,
)

from orderloom.functions.dates import lead_time
from orderloom.functions.money import AMOUNT, PRICE_RULES, revenue
from orderloom.operators.joins import lookup_join
from orderloom.operators.rules import first_match
from orderloom.runtime.scratch import materialize

CHANNEL_COLUMN = "online_order_flag"

# Order-level features aggregated from order lines, transformed to roughly stabilize their variance.
FEATURES = {
    "price": "max(abs(ln((abs(unit_price) + 1D) / (abs(list_price) + 1D))))",
    "discount": "max(ln(1 + abs(unit_price_discount) / (abs(unit_price) + 1D)))",
    "quantity": "ln(1 + max(abs(CAST(order_qty AS bigint))))",
    "lines": "ln(count(*))",
    "amount": f"ln(1 + sum(abs({AMOUNT})))",
    "freight": "asinh(max(total_order_freight))",
    "lead_time": "asinh(max(signed_lead_time))",
}
# Prevents tiny deviations in a near-constant feature from being flagged as anomalies.
_VARIANCE_FLOOR = 0.05**2
# With seven normally distributed features, about one order in a thousand exceeds this distance.
_MAX_INLIER_DISTANCE = 5.0


def score_orders(
    orders: DataFrame, products: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Score each order by its Mahalanobis distance from the mean of its sales channel.

    The distance accounts for correlations between features, so high freight is unusual on a small
    order but not on a large one. The mean and covariance are estimated twice, the second time
    excluding the first pass's outliers, so that outliers cannot mask one another.
    ``main_factor`` is the feature that contributes most. ``is_anomaly`` flags orders above
    ``threshold`` that the fixed rules miss: they pass the price rules and do not ship before the
    order date.
    """
    reversed_dates = "ship_date < order_date"
    negative_lead_time = when(expr(reversed_dates), datediff("ship_date", "order_date"))
    violates_rules = " OR ".join([reversed_dates, *PRICE_RULES.values()])
    metrics = {
        "line_count": count("*"),
        "subtotal": revenue(),
        "total_order_freight": F.max("total_order_freight"),
        "passes_fixed_rules": expr(f"NOT bool_or({violates_rules})"),
    }
    features_df = materialize(
        lookup_join(orders, products.select("product_id", "list_price"), "product_id")
        .withColumn("signed_lead_time", negative_lead_time.otherwise(lead_time()))
        .groupBy("sales_order_id", CHANNEL_COLUMN)
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            *(expr(feature).alias(name) for name, feature in FEATURES.items()),
        )
    )
    score = col("anomaly_score")
    inliers_df = _with_distances(features_df, features_df).filter(
        score <= _MAX_INLIER_DISTANCE
    )
    contributions = (
        expr(f"struct({name}_part AS part, '{name}' AS trait)") for name in FEATURES
    )
    return _with_distances(features_df, inliers_df).select(
        "sales_order_id",
        CHANNEL_COLUMN,
        *metrics,
        score,
        greatest(*contributions)["trait"].alias("main_factor"),
        ((score > threshold) & col("passes_fixed_rules")).alias("is_anomaly"),
    )


def _with_distances(features_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add the distance from ``reference_df`` and each feature's contribution to its square."""
    models = _fit_channel_statistics(reference_df)
    contributions = {
        f"{name}_part": first_match(
            [
                (col(CHANNEL_COLUMN) == channel, _part(i, *model))
                for channel, model in models.items()
            ],
            default=0.0,
        )
        for i, name in enumerate(FEATURES)
    }
    score = expr(f"sqrt(greatest({' + '.join(contributions)}, 0D))")
    return features_df.withColumns(contributions).withColumn("anomaly_score", score)


def _fit_channel_statistics(
    features_df: DataFrame,
) -> dict[bool, tuple[np.ndarray, np.ndarray]]:
    """Estimate the feature means and inverse covariance matrix for each of the two channels."""
    names = list(FEATURES)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    moments = features_df.groupBy(CHANNEL_COLUMN).agg(
        array(*(avg(name) for name in names)),
        array(*(covar_pop(names[i], names[j]) for i, j in pairs)),
    )
    models = {}
    for channel, means, covariances in moments.collect():
        cov_matrix = np.zeros((len(names), len(names)))
        for (i, j), covariance in zip(pairs, covariances):
            cov_matrix[i, j] = cov_matrix[j, i] = covariance
        precision = np.linalg.inv(cov_matrix + _VARIANCE_FLOOR * np.eye(len(names)))
        models[channel] = np.array(means), precision
    return models


def _part(index: int, means: np.ndarray, precision: np.ndarray) -> Column:
    deviations = [f"({name} - {mean:.9e})" for name, mean in zip(FEATURES, means)]
    terms = [
        f"{deviation} * {weight:.9e}"
        for deviation, weight in zip(deviations, precision[index])
    ]
    return expr(f"{deviations[index]} * ({' + '.join(terms)})")
