"""Compare two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ, with both versions as the structs ``old`` and ``new``.

    ``change_kind`` is 'insert', 'delete' or 'update'. For an update, ``changed_columns`` lists
    the changed columns in alphabetical order. Comparisons are null-safe.
    """
    columns = sorted(name for name in old_df.columns if name != key)
    before = old_df.select(key, struct(*columns).alias("old"))
    after = new_df.select(key, struct(*columns).alias("new"))
    change_kind = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    changed_cols = differing_fields("old", "new", columns)
    return (
        before.join(after, key, "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_kind", expr(change_kind))
        .withColumn(
            "changed_columns", when(col("change_kind") == "update", changed_cols)
        )
    )


def differing_fields(left: str, right: str, field_names: list[str]) -> Column:
    """Return the comma-separated ``field_names`` that differ between two struct columns."""
    diff_exprs = [
        f"IF(`{left}`.`{name}` <=> `{right}`.`{name}`, NULL, '{name}')"
        for name in field_names
    ]
    return expr(f"concat_ws(',', {', '.join(diff_exprs)})")
