"""Trace the load outcome of every delivered file and record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from orderloom.feeds import PRODUCTS, Feed
from orderloom.operators.conform import typed
from orderloom.operators.joins import union_all
from orderloom.plans.landing import delivery_report, read_landed_extract
from orderloom.plans.quarantine import read_quarantined_rows
from orderloom.sources.warehouse import Snapshot
from orderloom.tables import STORE_PRODUCTS


def trace_record_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each landed record's refresh outcome: 'loaded', 'superseded' or a rejection reason.

    A file with no records gets one row, numbered 0: 'empty' if it landed, otherwise its status.
    """

    def trace_feed(feed: Feed, raw: DataFrame) -> DataFrame:
        outcomes = read_quarantined_rows(snapshot, feed).select("source_row", "reason")
        default_outcome = "loaded"
        if feed is PRODUCTS:
            stored = snapshot.read(STORE_PRODUCTS).selectExpr("source_row", "'loaded'")
            outcomes = outcomes.union(stored)
            default_outcome = "superseded"
        return raw.join(outcomes, "source_row", "left").select(
            "file_id",
            "record_no",
            lit(feed.name).alias("feed"),
            typed(feed.key_field).alias("business_key"),
            coalesce("reason", lit(default_outcome)).alias("outcome"),
        )

    files_without_records = delivery_report(snapshot).filter("row_count = 0")
    file_outcomes = files_without_records.selectExpr(
        "file_id",
        "0L AS record_no",
        "feed",
        "bigint(NULL) AS business_key",
        "IF(status = 'landed', 'empty', status) AS outcome",
    )
    return union_all(
        [
            file_outcomes,
            *(trace_feed(*item) for item in read_landed_extract(snapshot).items()),
        ]
    )
