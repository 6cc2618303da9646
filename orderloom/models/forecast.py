"""Forecast each category's monthly orders as a yearly trend times a seasonal factor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    greatest,
    lit,
    make_date,
    map_from_arrays,
    posexplode,
    when,
)

from orderloom.functions.dates import month_start
from orderloom.functions.money import null_to_zero
from orderloom.operators.joins import lookup_join
from orderloom.reports.revenue import CATEGORY
from orderloom.runtime.scratch import materialize

# Order count at which a category's own seasonality has the same weight as the overall seasonality.
_SEASON_PRIOR_ORDERS = 2000
# Per-year exponential decay factor for an order's weight in the trend fit.
_YEARLY_DECAY = 0.8
# Added to the variance of the orders' ages, so that a few outliers cannot determine the slope.
_TREND_REGULARIZATION = 0.01
_MONTHS = range(1, 13)


def forecast_orders(orders: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Return actual and forecast order counts for each month of ``year``, fitted on earlier years.

    One model is fitted to all observed months, however sparse. A linear trend is fitted to the
    yearly levels, weighted by order count, so an isolated old date has negligible effect. The
    forecast level is distributed across months by historical seasonality, with small categories
    shrunk toward the overall seasonality.
    """
    monthly_df = materialize(
        lookup_join(orders, products.select("product_id", CATEGORY), "product_id")
        .groupBy(CATEGORY, month_start("order_date").alias("order_month"))
        .agg(count_distinct("sales_order_id").alias("orders"))
    )
    history_df = monthly_df.withColumns(
        {"age": year - F.year("order_month"), "month": F.month("order_month")}
    ).filter("age > 0")
    return (
        history_df.groupBy(CATEGORY)
        .agg(_seasonal_trend_forecast(history_df).alias("forecasts"))
        .select(CATEGORY, posexplode("forecasts").alias("place", "forecast_orders"))
        .withColumn("order_month", make_date(lit(year), col("place") + 1, lit(1)))
        .join(monthly_df, [CATEGORY, "order_month"], "left")
        .select(
            CATEGORY,
            "order_month",
            null_to_zero("orders").alias("actual_orders"),
            "forecast_orders",
        )
    )


def _seasonal_trend_forecast(history_df: DataFrame) -> Column:
    """Build an aggregate expression that returns a category's twelve monthly forecasts."""
    # Safe to collect: there is at most one row per calendar month in the history.
    totals = history_df.groupBy("age", "month").sum("orders").collect() or [(1, 1, 1)]
    ages = np.arange(max(row[0] for row in totals), 0, -1)
    order_counts = np.zeros((len(ages), 12))
    for age, month, count in totals:
        order_counts[-age, month - 1] = count
    # A month without orders counts as zero demand only if the trailing 12-month window has orders.
    is_active = (
        np.convolve(order_counts.ravel(), np.ones(12))[: order_counts.size].reshape(
            order_counts.shape
        )
        > 0
    )
    ages, is_active, order_counts = (
        values[order_counts.any(axis=1)] for values in (ages, is_active, order_counts)
    )

    seasonality = _fit_seasonal_factors(order_counts, is_active)
    weights = _extrapolation_weights(ages, order_counts.sum(axis=1)) / (
        is_active @ seasonality
    )
    weight_by_age = map_from_arrays(lit(ages.tolist()), lit(weights.tolist()))
    level = greatest(F.sum(col("orders") * weight_by_age[col("age")]), lit(0.0))

    def forecast_month(month: int) -> Column:
        month_orders = null_to_zero(F.sum(when(col("month") == month, col("orders"))))
        share = float(order_counts[:, month - 1].sum() / order_counts.sum())
        prior = share * _SEASON_PRIOR_ORDERS + 1
        return (
            level
            * float(seasonality[month - 1])
            * (month_orders + prior)
            / (F.sum("orders") * share + prior)
        )

    return array(*map(forecast_month, _MONTHS))


def _fit_seasonal_factors(
    order_counts: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Fit the monthly factors in orders = yearly level * factor; unobserved months default to 1."""
    factors = np.ones(12)
    is_observed = is_active.any(axis=0)
    for _ in range(20):
        levels = order_counts.sum(axis=1) / (is_active @ factors)
        factors[is_observed] = (
            order_counts.sum(axis=0)[is_observed] / (levels @ is_active)[is_observed]
        )
    return factors


def _extrapolation_weights(ages: np.ndarray, yearly_orders: np.ndarray) -> np.ndarray:
    """Return weighted least squares coefficients that project yearly levels to the forecast year."""
    weights = yearly_orders * _YEARLY_DECAY ** (ages - ages.min())
    weights /= weights.sum()
    mean_age = weights @ ages
    age_variance = weights @ (ages - mean_age) ** 2 + _TREND_REGULARIZATION
    return weights * (1 - (ages - mean_age) * mean_age / age_variance)
