"""Business rules as projections: conditional updates and first-match classification."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when


def patch_rows(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Update columns in rows that match ``condition``, like SQL's ``UPDATE``."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in each named column with a constant or an expression."""
    return df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching rule, or ``default`` if none matches."""
    case_expr = when(lit(False), None)
    for condition, value in rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)
