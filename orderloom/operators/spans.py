"""Expand date ranges into one row per day or month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from orderloom.functions.dates import month_number, month_start


def expand_days(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each inclusive date range into one row per day; a reversed range yields no rows."""
    offsets_df = _explode_offsets(df, datediff(end_col, start_col))
    return offsets_df.withColumn(output_col, date_add(start_col, "_step")).drop("_step")


def expand_months(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each date range into one row per month it overlaps, dated the first of the month."""
    offsets_df = _explode_offsets(df, month_number(end_col) - month_number(start_col))
    return offsets_df.withColumn(
        output_col, add_months(month_start(start_col), "_step")
    ).drop("_step")


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return every date from the minimum to the maximum of ``date_col``, inclusive."""
    bounds_df = df.agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    return expand_days(bounds_df, "_first", "_last", date_col).select(date_col)


def _explode_offsets(df: DataFrame, max_offset: Column) -> DataFrame:
    return df.withColumn(
        "_step", explode(when(max_offset >= 0, sequence(lit(0), max_offset)))
    )
