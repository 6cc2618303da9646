"""Expose the raw, store and publish tables to analysts as catalog views named ``layer.name``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from orderloom.operators.joins import union_all
from orderloom.plans.refresh import refresh
from orderloom.reports.lead_time import average_by_category
from orderloom.reports.revenue import color_revenue, top_colors
from orderloom.sources.extracts import ByFeed
from orderloom.sources.views import create_views
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import LANDED_TABLES, FILE_POSITION_TYPES, SALES_TABLES

LAYERED_TABLES = (*LANDED_TABLES.values(), *SALES_TABLES)
_LINEAGE_COLUMNS = {"source_row", *FILE_POSITION_TYPES}


def refresh_layers(warehouse: Warehouse, extract: ByFeed) -> None:
    """Refresh the store and publish layers, save the extract as the raw layer and create views."""
    refresh(warehouse, extract)
    single_file_lineage = {
        "file_id": lit(0).cast("bigint"),
        "record_no": col("source_row"),
    }
    with warehouse.transaction() as txn:
        for feed, raw_df in extract.items():
            txn.replace(LANDED_TABLES[feed], raw_df.withColumns(single_file_lineage))
    create_views(warehouse.snapshot(), LAYERED_TABLES)


def write_reports(spark: SparkSession, folder: str) -> None:
    """Build both headline reports from the publish views and write them as sorted Parquet."""
    orders_df = spark.table("publish.publish_orders")
    products_df = spark.table("publish.publish_product")
    top_colors_df = top_colors(color_revenue(orders_df, products_df))
    top_colors_df.orderBy("year").write.parquet(f"{folder}/top_color_by_year")
    lead_time_desc = desc("avg_lead_time_in_business_days")
    lead_times_df = average_by_category(orders_df, products_df)
    lead_times_df.orderBy(lead_time_desc).write.parquet(
        f"{folder}/avg_lead_time_by_category"
    )


def describe_layers(spark: SparkSession) -> DataFrame:
    """Return the type, row count and null count of every business column in the layer views."""

    def profile_table(layer: str, table_name: str) -> DataFrame:
        df = spark.table(f"{layer}.{table_name}").drop(*_LINEAGE_COLUMNS)
        profile_exprs = (
            f"struct('{column}' AS column_name, {position} AS column_position, '{dtype}' AS data_type,"
            f" count(*) AS row_count, count(*) - count(`{column}`) AS null_count)"
            for position, (column, dtype) in enumerate(df.dtypes, 1)
        )
        return df.selectExpr(
            f"array({', '.join(profile_exprs)}) AS columns"
        ).selectExpr(
            f"'{layer}' AS layer", f"'{table_name}' AS table_name", "inline(columns)"
        )

    return union_all(profile_table(table.layer, table.name) for table in LAYERED_TABLES)
