"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide

MONEY = "decimal(38,4)"
AMOUNT = "total_line_extended_price"

# Named SQL predicates that flag prices that pass validation but are implausible.
PRICE_RULES = {
    "negative_price": "unit_price < 0",
    "negative_discount": "unit_price_discount < 0",
    "discount_above_price": "unit_price_discount > unit_price",
}


def line_amount() -> Column:
    """Return the line amount, or null on overflow. The discount is a per-unit amount, not a rate."""
    return expr(
        "try_cast(order_qty * (unit_price - unit_price_discount) AS decimal(12,4))"
    )


def revenue() -> Column:
    """Return the ``revenue`` aggregate: the exact sum of line amounts, including returns."""
    return expr(f"sum(CAST({AMOUNT} AS {MONEY}))").alias("revenue")


def null_to_zero(value: Column | str) -> Column:
    """Replace a null ``value`` with a zero of the same type."""
    return coalesce(value, lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal precision loss. Return null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
