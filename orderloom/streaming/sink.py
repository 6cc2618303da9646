"""Write a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.feeds import ARRIVAL_METADATA_TYPES, HEADERS, LINES
from orderloom.runtime.scratch import short_lived
from orderloom.sources.extracts import ByFeed
from orderloom.sources.warehouse import Transaction, Warehouse

_settings_lock = threading.Lock()


def write_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch inside a transaction.

    The batch id is committed with the tables, so a batch that Spark replays after a crash is
    skipped. With an ``interval`` such as '1 minute', the query keeps running. Otherwise it
    processes the available data and stops, and the next run resumes from its checkpoint.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint gives the query a new id and restarts batch ids at 0.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch_of_{name}_{query_id}"
        with short_lived(warehouse.spark), warehouse.transaction() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                process_batch(txn, batch)
                txn.notes[last_batch_key] = batch_id
            else:
                # Spark's state store only advances when the batch is fully consumed.
                batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Permanently pin queries started in this block to ``count`` state partitions.

    A query copies the session config at startup, so the setting can be restored right after.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with _settings_lock:
        original = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, original)


def union_order_streams(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the header and line streams so that a single checkpoint and commit cover both."""
    return headers.withColumn("feed", lit(HEADERS.name)).unionByName(
        lines.withColumn("feed", lit(LINES.name)), allowMissingColumns=True
    )


def split_by_feed(batch: DataFrame) -> ByFeed:
    """Split a batch from ``union_order_streams`` back into raw headers and raw lines."""
    return {
        feed: batch.filter(col("feed") == feed.name).select(
            *ARRIVAL_METADATA_TYPES, *feed.raw_columns
        )
        for feed in (HEADERS, LINES)
    }
