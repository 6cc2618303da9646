"""Land CSV deliveries in the raw layer as strings, preserving each record's file position."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orderloom.feeds import FEEDS, Feed
from orderloom.functions.money import null_to_zero
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.slices import assign_range_slices, running_totals
from orderloom.runtime.scratch import materialize
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.deliveries import Deliveries
from orderloom.sources.extracts import ByFeed
from orderloom.sources.warehouse import Snapshot, Transaction, Warehouse
from orderloom.tables import (
    LANDED_TABLES,
    LANDED_FILES,
    FILE_POSITION_TYPES,
    REJECTED_FILES,
    SALES_TABLES,
)


def land(
    txn: Transaction, deliveries: Deliveries, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Append records from valid files to the raw tables and quarantine the rejected files."""
    is_rejected = col("status") != "landed"
    files_df = deliveries.files.withColumn("content", when(is_rejected, col("content")))
    (landed, rejected), *_ = run_concurrently(
        txn.warehouse.spark,
        partial(txn.warehouse.stage_split, LANDED_FILES, files_df, is_rejected),
        *(
            partial(txn.append, LANDED_TABLES[feed], deliveries.rows(feed))
            for feed in feeds
        ),
    )
    txn.attach(LANDED_FILES, landed)
    txn.attach(REJECTED_FILES, rejected)


def reset_layers(txn: Transaction) -> None:
    """Drop everything and recreate empty raw, store and publish tables."""
    txn.reset()
    for table in (*LANDED_TABLES.values(), *SALES_TABLES):
        txn.truncate(table)


def extract(warehouse: Warehouse, deliveries: Deliveries) -> Snapshot:
    """Reset all layers and land ``deliveries`` in the raw layer in a single commit."""
    with warehouse.transaction() as txn:
        reset_layers(txn)
        land(txn, deliveries)
    return warehouse.snapshot()


def delivered_files(snapshot: Snapshot) -> DataFrame:
    """Return the feed, name and status of every landed or rejected file."""
    rejected_df = snapshot.read(REJECTED_FILES).select(LANDED_FILES.columns)
    return snapshot.read(LANDED_FILES).unionByName(rejected_df)


def delivery_report(snapshot: Snapshot) -> DataFrame:
    """Return each file's status and its row count in the raw tables."""
    counts_df = _landed_record_positions(snapshot).groupBy("file_id").count()
    return (
        delivered_files(snapshot)
        .join(counts_df, "file_id", "left")
        .select("file_id", "feed", "status", null_to_zero("count").alias("row_count"))
    )


def read_landed_extract(snapshot: Snapshot) -> ByFeed:
    """Read the raw layer as load input, numbering ``source_row`` by file_id, then record_no."""
    counts_df = assign_range_slices(
        _landed_record_positions(snapshot).groupBy("file_id").count(), [], ["file_id"]
    )
    end_offsets_df = running_totals(counts_df, [], ["file_id"], {"end": col("count")})
    start_offsets_df = materialize(
        end_offsets_df.selectExpr("file_id", "end - count AS start")
    )
    return {
        feed: lookup_join(
            snapshot.read(LANDED_TABLES[feed]), start_offsets_df, "file_id"
        ).selectExpr(
            "start + record_no AS source_row", *FILE_POSITION_TYPES, *feed.raw_columns
        )
        for feed in FEEDS
    }


def _landed_record_positions(snapshot: Snapshot) -> DataFrame:
    return union_all(
        snapshot.read(LANDED_TABLES[feed]).select("file_id", "record_no")
        for feed in FEEDS
    )
