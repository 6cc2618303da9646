"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, expr, last, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    No broadcast is forced. Spark broadcasts a side that is below its size threshold; otherwise
    it shuffles, and adaptive query execution (AQE) splits each skewed partition of ``df`` across
    tasks. AQE only does so if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning, so deduplicating the lookup table by the join key just
    before, or grouping the result by it just after, would silently disable skew handling.
    Wrapping the key in an identity expression before and after the join avoids both problems.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {key: expr(f"greatest(`{key}`, `{key}`)") for key in join_keys}
    return df.join(lookup_df.withColumns(identity_exprs), join_keys, how).withColumns(
        identity_exprs
    )


def mark_present(df: DataFrame, lookup_df: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a ``flag`` column: whether ``key`` exists in ``lookup_df``, where it must be unique."""
    lookup_keys = lookup_df.select(key, lit(True).alias(flag))
    return lookup_join(df, lookup_keys, key, "left").withColumn(
        flag, col(flag).isNotNull()
    )


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    date_col: str,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Join each row of ``df`` to the latest state for its key on or before its ``date_col``.

    With ``inclusive=False``, a state takes effect the next day. Unmatched rows get nulls.
    Both inputs must be unique per key and date, so that window size is bounded by the number of
    dates regardless of key skew, and each row matches at most one state.
    """
    key_and_date_cols = [*keys, date_col]
    value_cols = [name for name in states.columns if name not in key_and_date_cols]
    timeline = df.unionByName(
        states.select(*key_and_date_cols, struct(*value_cols).alias("_state")),
        allowMissingColumns=True,
    ).withColumn("_is_probe", col("_state").isNull())
    tiebreaker = asc("_is_probe") if inclusive else desc("_is_probe")
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_state", last("_state", ignorenulls=True).over(window))
        .filter("_is_probe")
        .select(*df.columns, "_state.*")
    )
