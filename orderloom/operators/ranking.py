"""Top-N rows, ranks and exact quantiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, lit

from orderloom.operators.joins import lookup_join
from orderloom.operators.slices import SLICE_COLUMN, assign_range_slices, running_totals


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key in the SQL ordering ``order_by``; null keys form one group."""
    return first_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``output_col``.

    Filtering directly on the row number lets Spark keep only ``n`` rows per key in each task
    before the shuffle, so even a heavily skewed key shuffles only a few rows.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {output_col}"
    return df.selectExpr("*", row_number_expr).filter(f"{output_col} <= {n:d}")


def top_ranked(
    df: DataFrame, keys: Sequence[str], measure: str, max_rank: int = 1
) -> DataFrame:
    """Return each key's rows ranked up to ``max_rank`` by descending ``measure``, including ties.

    The rank is added as ``<measure>_rank``. Rows that cannot qualify are dropped pre-shuffle.
    """
    rank_col = f"{measure}_rank"
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(measure)))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= max_rank)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_by``, which must not produce ties."""
    sliced = assign_range_slices(df, keys, order_by)
    return running_totals(sliced, keys, order_by, {output_col: lit(1)}).drop(
        SLICE_COLUMN
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], measure: str, tiebreaker: str
) -> DataFrame:
    """Add ``<measure>_rank``: 1 plus the number of rows with the same key and a higher measure.

    ``tiebreaker`` uniquely identifies rows within a key, so even a large group of tied rows is
    spread across tasks. It does not affect the rank. Keys and measure must not be null.
    """
    numbered = with_row_number(df, keys, [desc(measure), asc(tiebreaker)], "_position")
    ranks = numbered.groupBy(*keys, measure).agg(
        F.min("_position").cast("int").alias(f"{measure}_rank")
    )
    return lookup_join(numbered, ranks, [*keys, measure]).select(
        *df.columns, f"{measure}_rank"
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band: Column,
) -> DataFrame:
    """Return each key's ``row_count`` and the values at ranks ``ceil(percent * row_count / 100)``.

    Rows are first aggregated into a histogram of ``value_col``, which must not be null. ``band``
    is a coarse bucketing expression that increases with the value. Cumulative counts are computed
    by band, so no task holds more than the bands of one key or the distinct values of one band.
    """
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn(SLICE_COLUMN, band)
    )
    cumulative = running_totals(
        histogram, keys, [value_col], {"_reached": col("_rows")}, grand_total="_all"
    )
    percentile_exprs = [
        F.min(
            expr(f"IF(_reached * 100 >= _all * {percent:d}, `{value_col}`, NULL)")
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"), *percentile_exprs
    )
