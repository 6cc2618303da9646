"""Expose a warehouse snapshot as Spark SQL views."""

from __future__ import annotations

from collections.abc import Iterable

from orderloom.sources.warehouse import Snapshot
from orderloom.tables import QUERYABLE_TABLES, Table


def create_views(
    snapshot: Snapshot, tables: Iterable[Table] = QUERYABLE_TABLES
) -> None:
    """Register each table as a catalog view ``layer.name`` and a temporary view ``name``."""
    spark = snapshot.warehouse.spark
    for table in tables:
        qualified_name = f"{table.layer}.{table.name}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.layer}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} AS {_current_rows(snapshot, table)}"
        )
        spark.table(qualified_name).createOrReplaceTempView(table.name)


def _current_rows(snapshot: Snapshot, table: Table) -> str:
    def build_scan_sql(source: Table, columns: str) -> str:
        paths = (
            f"{snapshot.warehouse.root}/{folder}" for folder in snapshot.folders(source)
        )
        escaped_paths = (path.replace("`", "``") for path in paths)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{path}`" for path in escaped_paths
        )

    columns = ", ".join(table.columns)
    if not snapshot.folders(table):
        null_columns = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    if not snapshot.folders(table.removals):
        return build_scan_sql(table, columns)
    data_sql = build_scan_sql(table, f"{columns}, _metadata.file_name AS file")
    deletes_sql = build_scan_sql(table.removals, f"{table.key}, file")
    return f"SELECT {columns} FROM ({data_sql}) ANTI JOIN ({deletes_sql}) USING ({table.key}, file)"
