"""Read extracts with explicit schemas from a folder containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from orderloom.feeds import (
    ARRIVAL_METADATA_TYPES,
    CHANGE_METADATA_TYPES,
    DELIVERY_TYPES,
    FEEDS,
    Feed,
    to_ddl,
)

# One DataFrame for each of the three feeds.
ByFeed = dict[Feed, DataFrame]

PACKED_DELIVERIES = "csv_files"


def raw_schema(feed: Feed) -> str:
    return to_ddl(ARRIVAL_METADATA_TYPES | feed.raw_types)


def change_schema(feed: Feed) -> str:
    return to_ddl(CHANGE_METADATA_TYPES | feed.raw_types)


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw string columns, with each row's load position and ingestion timestamp."""
    return _read(spark, data_dir, feed.raw_table, raw_schema(feed))


def read_extract(spark: SparkSession, data_dir: str) -> ByFeed:
    return {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}


def raw_columns(
    extract: ByFeed, columns: dict[Feed, list[str]] | None = None
) -> dict[str, DataFrame]:
    """Return raw tables by name, projected to ``columns`` (default: all business columns)."""
    columns_by_feed = columns or {feed: feed.raw_columns for feed in FEEDS}
    return {
        feed.raw_table: extract[feed].select(names)
        for feed, names in columns_by_feed.items()
    }


def read_changes(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's change records: unordered full-row upserts and deletes."""
    return _read(spark, data_dir, feed.change_table, change_schema(feed))


def read_all_changes(spark: SparkSession, data_dir: str) -> ByFeed:
    return {feed: read_changes(spark, data_dir, feed) for feed in FEEDS}


def read_packed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files stored one per row, a common way to avoid the small files problem."""
    return _read(spark, data_dir, PACKED_DELIVERIES, to_ddl(DELIVERY_TYPES))


def read_closure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calendar of non-shipping days."""
    return _read(spark, data_dir, "closure_days", "closure_date date, reason string")


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files from ``folder`` and its subfolders as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def last_arrival(raw_df: DataFrame) -> Column:
    """Return an aggregate of the latest row's ``loaded_at`` (as a string) and ``source_row``.

    The result is null if the input is empty or has no ``loaded_at`` column.
    """
    if "loaded_at" not in raw_df.columns:
        return F.max(lit(None))
    latest = F.max(struct("loaded_at", "source_row"))
    return latest.withField("loaded_at", latest["loaded_at"].cast("string"))


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
