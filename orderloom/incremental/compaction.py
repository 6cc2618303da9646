"""Compact the small files left in the fact table by incremental loads, per order month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, pmod, regexp_extract, xxhash64

from orderloom.functions.dates import month_start
from orderloom.operators.joins import lookup_join
from orderloom.runtime.scratch import materialize
from orderloom.sources.warehouse import Snapshot, Staged, Warehouse
from orderloom.tables import PUBLISH_ORDERS

ROWS_PER_FILE = 16_000_000
# Captures a data file's folder relative to the root: layer/table/write id[/partition=value...].
_FILE_FOLDER_PATTERN = r"(\w+/\w+/[0-9a-f]{32}(?:/\w+=[^/]+)*)/[^/]+$"


def list_fact_files(snapshot: Snapshot) -> DataFrame:
    """Return the row count (``rows``) and file size (``bytes``) per ``order_month`` and ``file``."""
    folders = snapshot.folders(PUBLISH_ORDERS)
    path_expr, size_expr = (
        ("_metadata.file_path", "_metadata.file_size") if folders else ("''", "0L")
    )
    row_metadata = snapshot.warehouse.scan(PUBLISH_ORDERS, folders).select(
        month_start("order_date").alias("order_month"),
        expr(path_expr).alias("file"),
        expr(size_expr).alias("bytes"),
    )
    return row_metadata.groupBy(row_metadata.columns).agg(count("*").alias("rows"))


def compact_months(warehouse: Warehouse) -> None:
    """Rewrite months that have too many files or are not partitioned by month, in one commit.

    Other months are left untouched, so compaction is idempotent. Replaced files are deleted if
    this ``warehouse`` instance wrote them; older ones are left to your retention job.
    """
    with warehouse.transaction() as txn:
        files = materialize(list_fact_files(txn))
        month_stats = files.groupBy("order_month").agg(
            expr(f"sum(rows) DIV {ROWS_PER_FILE} + 1 AS needed"),
            expr("count(*) AS files"),
            expr("bool_and(file LIKE '%/month=%') AS is_apart"),
        )
        folder = regexp_extract("file", _FILE_FOLDER_PATTERN, 1)
        by_folder = files.join(month_stats, "order_month").groupBy(folder)
        # Safe to collect: at most a few writes, each with one folder per calendar month.
        needs_compaction = dict(
            by_folder.agg(expr("bool_or(files > needed OR NOT is_apart)")).collect()
        )

        def stage_compacted(df: DataFrame) -> Staged:
            with_month = df.withColumn("order_month", month_start("order_date"))
            bucket = pmod(xxhash64(PUBLISH_ORDERS.key), "needed")
            repartitioned = lookup_join(
                with_month, month_stats, "order_month"
            ).repartition("order_month", bucket)
            return warehouse.stage_apart(
                PUBLISH_ORDERS, repartitioned, month=col("order_month")
            )

        if any(needs_compaction.values()):
            txn.tables[PUBLISH_ORDERS.name] = sorted(needs_compaction)
            txn.rewrite(
                PUBLISH_ORDERS,
                sorted(filter(needs_compaction.get, needs_compaction)),
                stage_compacted,
            )
    warehouse.free_replaced(PUBLISH_ORDERS)
