"""Queries that find table constraint violations, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct, when

from orderloom.functions.conversions import significant_length
from orderloom.operators.joins import lookup_join, union_all


class ConstraintError(RuntimeError):
    """Raised when a table about to be published violates a constraint."""


def rows_with_nulls(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``required_cols``; row groups without nulls are skipped."""
    return df.filter(" OR ".join(f"`{name}` IS NULL" for name in required_cols))


def null_violations(
    df: DataFrame, id_col: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return ``id_col`` and ``column_name`` for every null in ``required_cols``."""
    checks = [
        expr(f"IF(`{name}` IS NULL, named_struct('column_name', '{name}'), NULL)")
        for name in required_cols
    ]
    return _explode_violations(rows_with_nulls(df, required_cols), id_col, checks)


def length_violations(
    df: DataFrame, id_col: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return ``id_col``, ``column_name`` and the allowed and actual length of overlong strings."""
    checks = []
    for name, max_length in max_lengths.items():
        length = significant_length(col(name))
        violation = struct(
            lit(name).alias("column_name"),
            lit(max_length).alias("allowed_length"),
            length.alias("actual_length"),
        )
        checks.append(when(length > max_length, violation))
    return _explode_violations(df.filter(coalesce(*checks).isNotNull()), id_col, checks)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` and ``row_count`` for each duplicate or null key."""
    counts = df.groupBy(col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.filter("row_count > 1 OR key_value IS NULL")


def foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return child rows whose non-null ``key`` has no match in the parent table."""
    return lookup_join(
        child_df.filter(col(key).isNotNull()), parent_df.select(key), key, "left_anti"
    )


def enforce_constraints(table_name: str, violations: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintError`` if any DataFrame in ``violations`` is non-empty."""
    all_violations = union_all(
        df.select(lit(name).alias("constraint")) for name, df in violations.items()
    )
    violation_counts = sorted(all_violations.groupBy("constraint").count().collect())
    if violation_counts:
        summary = ", ".join(f"{name} ({count})" for name, count in violation_counts)
        raise ConstraintError(f"{table_name} has violations: {summary}")


def _explode_violations(
    df: DataFrame, id_col: str, checks: Sequence[Column]
) -> DataFrame:
    exploded = df.select(id_col, explode(array(*checks)).alias("_finding"))
    return exploded.filter("_finding IS NOT NULL").select(id_col, "_finding.*")
