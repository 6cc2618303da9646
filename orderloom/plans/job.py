"""The end-to-end job: from a folder of CSV deliveries to the two headline reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from orderloom.plans.landing import extract, read_landed_extract
from orderloom.plans.refresh import refresh
from orderloom.plans.sales import Sales
from orderloom.plans.tracing import trace_record_outcomes
from orderloom.reports.lead_time import average_by_category
from orderloom.reports.revenue import color_revenue, top_colors
from orderloom.runtime.files import list_files_recursively, list_visible_names
from orderloom.sources.csv_folder import (
    FeedPatterns,
    NamedFile,
    resolve_feed,
    read_csv_files,
    read_csv_folder,
)
from orderloom.sources.deliveries import Deliveries, parse_whole_files
from orderloom.sources.extracts import PACKED_DELIVERIES, read_packed_deliveries
from orderloom.sources.warehouse import Snapshot, Warehouse


def read_deliveries(
    spark: SparkSession, folder: str, patterns: FeedPatterns | None = None
) -> Deliveries:
    """Read deliveries from the packed Parquet dataset in ``folder``, or else from its CSV files.

    Raises ``ValueError`` if both are present, since their arrival order would be ambiguous.
    """
    if f"{PACKED_DELIVERIES}.parquet" not in list_visible_names(spark, folder):
        return read_csv_folder(spark, folder, patterns)
    if csv_paths := [
        file.below
        for file in list_files_recursively(spark, folder)
        if resolve_feed(file, patterns)
    ]:
        raise ValueError(
            f"{folder} has both packed and loose deliveries, such as {csv_paths[0]}"
        )
    return parse_whole_files(read_packed_deliveries(spark, folder))


def headline_reports(sales: Sales) -> DataFrame:
    """Return the top colors by year, followed by average lead times by category, longest first."""
    top_colors_df = top_colors(
        color_revenue(sales.priced_lines, sales.products)
    ).selectExpr("'top_color' AS report", "year", "color AS label", "revenue")
    lead_times_df = average_by_category(sales.priced_lines, sales.products).selectExpr(
        "'avg_lead_time' AS report",
        "product_category_name AS label",
        "avg_lead_time_in_business_days",
    )
    return top_colors_df.unionByName(lead_times_df, allowMissingColumns=True).orderBy(
        desc("report"), "year", desc("avg_lead_time_in_business_days"), "label"
    )


def run_job(
    spark: SparkSession,
    input_folder: str,
    output_root: str,
    patterns: FeedPatterns | None = None,
) -> DataFrame:
    """Rebuild the warehouse at ``output_root`` from the deliveries and return both reports.

    Bad files and rows are quarantined, and each step's row counts are written to the load audit.
    """
    deliveries = read_deliveries(spark, input_folder, patterns)
    return headline_reports(
        Sales.published(_rebuild(Warehouse(spark, output_root), deliveries))
    )


def load_files(
    spark: SparkSession, files: Iterable[NamedFile], output_root: str
) -> DataFrame:
    """Rebuild the warehouse from arbitrarily named files and return each record's outcome."""
    return trace_record_outcomes(
        _rebuild(Warehouse(spark, output_root), read_csv_files(spark, files))
    )


def _rebuild(warehouse: Warehouse, deliveries: Deliveries) -> Snapshot:
    refresh(warehouse, read_landed_extract(extract(warehouse, deliveries)))
    return warehouse.snapshot()
