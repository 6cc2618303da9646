"""Incrementally load new headers and lines into a warehouse whose products are already loaded.

The result matches a full refresh over all rows received so far, regardless of batching or
arrival order: a line is held until its header arrives, and for a duplicate key the row with the
lowest ``source_row`` is kept even if it arrives last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from orderloom.feeds import HEADERS, LINES, Feed
from orderloom.incremental.republish import Delta, republish
from orderloom.operators.bitmaps import find_missing_keys, find_duplicate_candidates
from orderloom.operators.conform import validate_rows, typed
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.pruning import near
from orderloom.operators.sieve import mark_possible_matches, split_by_bloom_filter
from orderloom.plans.quarantine import raw_to_quarantine_rows, typed_to_quarantine_rows
from orderloom.plans.sales import first_valid_per_key
from orderloom.runtime.scratch import materialize, materialize_measuring
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.extracts import ByFeed, last_arrival
from orderloom.sources.warehouse import Snapshot, Transaction, Warehouse
from orderloom.tables import (
    APPLIED_CHANGES,
    HELD_LINES,
    LOAD_WATERMARK_KEY,
    REJECTED_ROWS,
    STORE_HEADERS,
    STORE_LINES,
    Table,
)

# Tables to check for existing keys of each feed. The store table must come first.
_KEY_CONFLICT_TABLES = {
    HEADERS: (STORE_HEADERS, APPLIED_CHANGES[HEADERS]),
    LINES: (STORE_LINES, HELD_LINES, APPLIED_CHANGES[LINES]),
}


@dataclass(frozen=True)
class DeduplicatedBatch:
    """The result of validating a batch and deduplicating it against existing rows.

    Attributes:
        winners: Accepted rows, materialized in scratch storage.
        winner_count: Number of accepted rows.
        rivals: Existing rows whose keys also occur in the batch.
        doubtful: Raw rows that may have been rejected.
        displacing: Accepted rows that replace an existing row, or None if there can be none.
        displaced: Existing rows that are replaced, or None if there can be none.
    """

    winners: DataFrame
    winner_count: int
    rivals: DataFrame
    doubtful: DataFrame
    displacing: DataFrame | None = None
    displaced: DataFrame | None = None


def admit(
    snapshot: Snapshot, feed: Feed, raw: DataFrame, claims: Sequence[Table]
) -> DeduplicatedBatch:
    """Select valid rows of ``raw`` whose key is new or exists only with a higher ``source_row``.

    ``claims`` lists the tables to check for existing keys; accepted rows use the schema of the
    first. Scans of these tables are pruned to the batch's key ranges, and for a small batch they
    are not shuffled. An existing row without a ``source_row`` comes from a change feed and is
    never replaced. Only batch rows whose key may be duplicated or already stored are shuffled.

    Spark rereads a micro-batch in full on every use, without column pruning, so ``raw`` is used
    only twice: to extract its keys and to parse its rows.
    """
    target_table, key = claims[0], feed.key
    batch_keys_df = raw.select(typed(feed.key_field).alias(key), "source_row")
    has_existing_data = any(snapshot.folders(table) for table in claims)
    if has_existing_data:
        batch_keys_df = materialize(batch_keys_df)
    key_range_filter = near(batch_keys_df, key) if has_existing_data else lit(True)
    existing_dfs = {
        table: snapshot.read(table).filter(key_range_filter) for table in claims
    }
    conflicts_df = union_all(
        df.selectExpr(
            key,
            (
                "source_row"
                if "source_row" in table.types
                else "bigint(NULL) AS source_row"
            ),
        )
        for table, df in existing_dfs.items()
    )
    conflict_keys_df = find_duplicate_candidates(batch_keys_df, key)
    replaceable_count = 0
    if has_existing_data:
        # A plain join would push the key range filter to the batch keys, which already satisfy it.
        conflicts_df, conflict_metrics = materialize_measuring(
            lookup_join(
                batch_keys_df.groupBy(key).agg(F.min("source_row").alias("bid")),
                conflicts_df,
                key,
            ),
            threatened=expr("count_if(bid < source_row)"),
        )
        conflict_keys_df = conflict_keys_df.union(conflicts_df.select(key))
        replaceable_count = conflict_metrics["threatened"]

    extra_cols = ["loaded_at"] if "loaded_at" in target_table.types else []
    parsed_df, parse_metrics = materialize_measuring(
        _parse_and_flag_rows(raw, feed, conflict_keys_df, *extra_cols),
        sure=expr("count_if(NOT in_doubt)"),
    )
    flagged_df = materialize(parsed_df.filter("in_doubt").select("as_landed.*"))
    deduplicated_df = first_valid_per_key(flagged_df, feed, *extra_cols).join(
        conflicts_df.selectExpr(f"{key} AS rival_key", "source_row AS rival_row"),
        expr(f"{key} = rival_key AND (rival_row IS NULL OR rival_row <= source_row)"),
        "left_anti",
    )
    resolved_df, dedup_metrics = materialize_measuring(
        target_table.project(deduplicated_df), upheld=count("*")
    )
    accepted_df = target_table.project(parsed_df.filter("NOT in_doubt")).union(
        resolved_df
    )
    accepted_count = parse_metrics["sure"] + dedup_metrics["upheld"]
    if not replaceable_count:
        return DeduplicatedBatch(accepted_df, accepted_count, conflicts_df, flagged_df)
    replacements_df = resolved_df.join(conflicts_df, key, "left_semi")
    loaded_df = union_all(
        target_table.project(existing_dfs[table])
        for table in claims
        if "source_row" in table.types
    )
    superseded_df = loaded_df.join(
        replacements_df.select(key), key, "left_semi"
    ).distinct()
    return DeduplicatedBatch(
        accepted_df,
        accepted_count,
        conflicts_df,
        flagged_df,
        replacements_df,
        superseded_df,
    )


def ingest_batch(txn: Transaction, raw_by_feed: ByFeed) -> Delta:
    """Load raw headers, raw lines or both, and return the resulting fact table delta."""
    spark = txn.warehouse.spark
    actions = (
        partial(admit, txn, feed, raw, _KEY_CONFLICT_TABLES[feed])
        for feed, raw in raw_by_feed.items()
    )
    batches = dict(zip(raw_by_feed, run_concurrently(spark, *actions)))
    for feed, batch in batches.items():
        _quarantine_rejected_rows(txn, feed, batch)
    return _publish_accepted_rows(txn, batches)


def load_arrivals(
    warehouse: Warehouse, extract: ByFeed, before: datetime | None = None
) -> None:
    """Load the headers and lines that landed since the last load and, if given, before ``before``.

    Each raw table's watermark is committed in the same transaction as its rows. The filter on
    ``loaded_at`` is pushed down to the scan, so previously loaded files are skipped.
    """
    with warehouse.transaction() as txn:
        watermarks = txn.notes.get(LOAD_WATERMARK_KEY, {})
        new_rows = {
            feed: _filter_after_watermark(
                extract[feed], watermarks.get(feed.name), before
            )
            for feed in _KEY_CONFLICT_TABLES
        }
        last_arrivals = run_concurrently(
            warehouse.spark,
            *(df.agg(last_arrival(df)).first for df in new_rows.values()),
        )
        new_watermarks = {
            feed: watermark.asDict()
            for feed, (watermark,) in zip(new_rows, last_arrivals)
            if watermark
        }
        if new_watermarks:
            ingest_batch(txn, {feed: new_rows[feed] for feed in new_watermarks})
            txn.notes[LOAD_WATERMARK_KEY] = watermarks | {
                feed.name: watermark for feed, watermark in new_watermarks.items()
            }


def _parse_and_flag_rows(
    raw: DataFrame, feed: Feed, conflict_keys_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Parse rows, flagging possible rejects as ``in_doubt`` with their raw values in ``as_landed``."""
    parsed_df = validate_rows(raw, feed).withColumn("_key", col(f"typed.{feed.key}"))
    parsed_df = mark_possible_matches(
        parsed_df, conflict_keys_df.toDF("_key"), "_key", "is_disputed"
    )
    is_flagged = expr("is_disputed OR column_name IS NOT NULL OR source_row IS NULL")
    raw_record = when(is_flagged, struct(*raw.columns))
    return parsed_df.select(
        "typed.*",
        "source_row",
        *extra_cols,
        is_flagged.alias("in_doubt"),
        raw_record.alias("as_landed"),
    )


def _publish_accepted_rows(
    txn: Transaction, batches: dict[Feed, DeduplicatedBatch]
) -> Delta:
    accepted = {feed: batch for feed, batch in batches.items() if batch.winner_count}
    replacements = {
        feed: batch.displacing
        for feed, batch in accepted.items()
        if batch.displacing is not None
    }
    affected = dict(replacements)
    if HEADERS in replacements:
        txn.delete(STORE_HEADERS, replacements[HEADERS])
    if HEADERS in accepted:
        txn.append(STORE_HEADERS, accepted[HEADERS].winners)
        affected[HEADERS] = accepted[HEADERS].winners
    return republish(
        txn,
        replacements,
        affected,
        accepted[LINES].winners if LINES in accepted else None,
    )


def _quarantine_rejected_rows(
    txn: Transaction, feed: Feed, batch: DeduplicatedBatch
) -> None:
    """Quarantine superseded rows and the batch's rejected rows, skipping any already processed."""
    table, raw = REJECTED_ROWS[feed], batch.doubtful
    processed_dfs = [batch.winners, batch.rivals, txn.read_near(table, raw)]
    seen_ids_df = union_all(df.select("source_row") for df in processed_dfs)
    unseen_ids_df = materialize(find_missing_keys(raw, seen_ids_df, "source_row"))
    candidates_df, _ = split_by_bloom_filter(raw, {"source_row": unseen_ids_df})
    rejected_df = candidates_df.join(
        unseen_ids_df.toDF("unseen"), expr("source_row <=> unseen"), "left_semi"
    )
    quarantine_df = raw_to_quarantine_rows(rejected_df, feed)
    if batch.displaced is not None:
        quarantine_df = quarantine_df.unionByName(
            typed_to_quarantine_rows(batch.displaced, feed, lit("duplicate_key"))
        )
    txn.append(table, quarantine_df)


def _filter_after_watermark(
    raw: DataFrame, watermark: dict | None, before: datetime | None
) -> DataFrame:
    loaded_at = col("loaded_at")
    if before is not None:
        raw = raw.filter(loaded_at < _timestamp_literal(before.isoformat()))
    if watermark is not None:
        watermark_ts = _timestamp_literal(watermark["loaded_at"])
        is_later_row = col("source_row") > watermark["source_row"]
        raw = raw.filter(
            (loaded_at > watermark_ts) | ((loaded_at == watermark_ts) & is_later_row)
        )
    return raw


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")
