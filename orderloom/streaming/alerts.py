"""Raise an alert for each order line whose header does not arrive within 24 hours of it.

Both streams must be ordered by ``loaded_at``. A stream-stream outer join would pair every
duplicate header with every line of its order in one state partition, and could never finalize the
last day of a feed that has ended. Instead, headers are aggregated to a first and last timestamp
per order and day, so each line needs a single lookup.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from orderloom.feeds import HEADERS, LINES
from orderloom.operators.conform import conform
from orderloom.operators.joins import lookup_join
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.warehouse import Transaction, Warehouse
from orderloom.streaming.sink import union_order_streams, split_by_feed, write_batches
from orderloom.tables import Table

_LINE_TYPES = {
    "source_row": "bigint",
    "sales_order_detail_id": "bigint",
    "sales_order_id": "bigint",
    "loaded_at": "timestamp_ntz",
}
UNMATCHED_LINES = Table("publish", "unmatched_lines", _LINE_TYPES)
WAITING_LINES = Table("control", "waiting_lines", _LINE_TYPES)
RECENT_HEADERS = Table(
    "control",
    "recent_headers",
    {
        "sales_order_id": "bigint",
        "day": "date",
        "first": "timestamp_ntz",
        "last": "timestamp_ntz",
    },
)

_ORDER_AND_DAY = ["sales_order_id", "day"]
_MATCH_WINDOW = "INTERVAL 24 HOURS"
# Commit metadata key for each stream's watermark (the maximum loaded_at seen so far).
_WATERMARKS_KEY = "unmatched_lines_clocks"


def watch_unmatched_lines(
    headers: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines to ``UNMATCHED_LINES`` once the header watermark passes their deadline."""
    stream = union_order_streams(headers, lines)
    return write_batches(stream, warehouse, "unmatched_lines", _process_batch, interval)


def flush_pending_alerts(warehouse: Warehouse) -> None:
    """Raise alerts for all pending lines. Call this once the header stream has ended."""
    with warehouse.transaction() as change:
        change.append(UNMATCHED_LINES, change.read(WAITING_LINES))
        change.truncate(WAITING_LINES)


def _process_batch(change: Transaction, batch: DataFrame) -> None:
    by_feed = split_by_feed(batch)
    prev_watermarks = change.notes.get(_WATERMARKS_KEY, {})
    max_times, _ = run_concurrently(
        change.warehouse.spark,
        batch.groupBy("feed").agg(F.max("loaded_at").cast("string")).collect,
        partial(
            _update_header_state,
            change,
            by_feed[HEADERS],
            prev_watermarks.get(LINES.name),
        ),
    )
    watermarks = prev_watermarks | {
        feed: max(ts, prev_watermarks.get(feed, ts)) for feed, ts in max_times
    }
    change.notes[_WATERMARKS_KEY] = watermarks

    new_lines = conform(by_feed[LINES], LINES, "source_row", "loaded_at").select(
        *_LINE_TYPES
    )
    lines = change.read(WAITING_LINES).unionByName(new_lines)
    unmatched = _find_unmatched_lines(lines, change.read(RECENT_HEADERS))
    is_overdue = _is_expired("loaded_at", watermarks.get(HEADERS.name))
    pending, overdue = change.warehouse.stage_split(
        WAITING_LINES, unmatched, is_overdue
    )
    change.truncate(WAITING_LINES)
    change.attach(WAITING_LINES, pending)
    change.attach(UNMATCHED_LINES, overdue)


def _update_header_state(
    change: Transaction, raw_headers: DataFrame, line_clock: str | None
) -> None:
    """Add the batch's headers to the state and evict those that no future line can match."""
    new_headers = conform(raw_headers, HEADERS, "loaded_at").selectExpr(
        "sales_order_id",
        "to_date(loaded_at) AS day",
        "loaded_at AS first",
        "loaded_at AS last",
    )
    header_state = (
        change.read(RECENT_HEADERS)
        .filter(~_is_expired("last", line_clock))
        .unionByName(new_headers)
        .groupBy(_ORDER_AND_DAY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    change.replace(RECENT_HEADERS, header_state)


def _find_unmatched_lines(lines: DataFrame, header_state: DataFrame) -> DataFrame:
    """Return the lines that have no header within the match window.

    A same-day header always matches. For adjacent days, only the nearest header needs checking.
    """
    nearest = (
        header_state.selectExpr(
            "sales_order_id",
            """stack(3, date_add(day, 1), last, NULL, day, last, first,
                     date_sub(day, 1), NULL, first) AS (day, behind, ahead)""",
        )
        .groupBy(_ORDER_AND_DAY)
        .agg(F.max("behind").alias("behind"), F.min("ahead").alias("ahead"))
    )
    is_matched = (
        f"behind >= loaded_at - {_MATCH_WINDOW} OR ahead <= loaded_at + {_MATCH_WINDOW}"
    )
    return (
        lookup_join(
            lines.withColumn("day", to_date("loaded_at")),
            nearest,
            _ORDER_AND_DAY,
            "left",
        )
        .filter(f"({is_matched}) IS NOT TRUE")
        .select(*_LINE_TYPES)
    )


def _is_expired(time_col: str, watermark: str | None) -> Column:
    """Return a condition that is true when ``watermark`` is over 24 hours past ``time_col``."""
    if watermark is None:
        return lit(False)
    return expr(f"`{time_col}` + {_MATCH_WINDOW}") < lit(watermark).cast(
        "timestamp_ntz"
    )
