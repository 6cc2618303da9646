"""Ordered window calculations over groups that are too large for one task.

A plain window sorts a whole group in one task. Here each group is split into consecutive slices:
one window runs within each slice, and a second window, over one aggregate row per slice,
propagates the result across slices.

``SLICE_COLUMN`` must be non-decreasing in the sort order. Derive it from the data where there is a
natural boundary, such as the year of a date, or use ``assign_range_slices`` for balanced ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from orderloom.runtime.scratch import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``SLICE_COLUMN`` by range-partitioning the rows into slices of roughly equal size.

    Range boundaries are sampled, so the result is materialized to ensure that later passes and
    retried tasks see the same slices.
    """
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def running_totals(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, Column],
    grand_total: str | None = None,
) -> DataFrame:
    """Add a cumulative sum of each measure per key, including the current row.

    If given, ``grand_total`` names an extra column with the per-key total of the first measure.
    """
    df = _with_partition_key(sliced, keys)
    key_window = Window.partitionBy(*(f"_part.{key}" for key in keys))
    preceding_window = key_window.orderBy(f"_part.{SLICE_COLUMN}").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = [
        F.sum(name).over(preceding_window).alias(f"_before_{name}") for name in measures
    ]
    if grand_total:
        offset_columns.append(
            F.sum(next(iter(measures))).over(key_window).alias(grand_total)
        )
    offsets_df = (
        df.groupBy("_part")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select("_part", *offset_columns)
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: expr(f"coalesce(`{name}`, 0) + coalesce(`_before_{name}`, 0)")
        for name in measures
    }
    return (
        df.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets_df, "_part")
        .withColumns(totals)
        .drop("_part", *(f"_before_{name}" for name in measures))
    )


def with_previous(
    sliced: DataFrame, keys: Sequence[str], order: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the lag of ``value`` per key, sorted by ``order``, nulls first."""
    return _with_offset_value(sliced, keys, order, value, name, offset=1)


def with_next(
    sliced: DataFrame, keys: Sequence[str], order: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the lead of ``value`` per key, sorted by ``order``, nulls first."""
    return _with_offset_value(sliced, keys, order, value, name, offset=-1)


def _with_offset_value(
    sliced: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    name: str,
    offset: int,
) -> DataFrame:
    df = _with_partition_key(sliced, keys)
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    value_struct = struct(col(value).alias("value"))
    boundary_agg = max_by if offset > 0 else min_by
    key_window = Window.partitionBy(*(f"_part.{key}" for key in keys)).orderBy(
        f"_part.{SLICE_COLUMN}"
    )
    boundaries_df = (
        df.groupBy("_part")
        .agg(boundary_agg(value_struct, struct(order)).alias("_edge"))
        .select("_part", lag("_edge", offset).over(key_window).alias("_across"))
    )
    in_slice_value = lag(value_struct, offset).over(
        Window.partitionBy("_part").orderBy(order)
    )
    return (
        df.withColumn("_inside", in_slice_value)
        .join(boundaries_df, "_part")
        .withColumn(name, coalesce("_inside", "_across")["value"])
        .drop("_part", "_inside", "_across")
    )


def _with_partition_key(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Combine the keys into a struct to make grouping and joining null-safe.
    return sliced.withColumn("_part", struct(*keys, SLICE_COLUMN))
