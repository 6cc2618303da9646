"""Backfill a streaming job by replaying stored rows, unchanged, in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.rules import first_match
from orderloom.runtime.files import commit_draft
from orderloom.runtime.scratch import new_folder
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.extracts import read_parquet_stream


def backfill(
    start_query: Callable[..., StreamingQuery],
    sources: Sequence[DataFrame],
    arrival_order: Column,
    num_batches: int = 3,
) -> None:
    """Replay ``sources`` in roughly equal batches, split on the integer ``arrival_order``."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        sources[0].agg(percentile_approx(arrival_order, quantiles, 100)).first()[0]
        or []
    )
    batch_rules = [(arrival_order <= bound, i) for i, bound in enumerate(bounds[:-1])]
    replay(start_query, sources, first_match(batch_rules, num_batches - 1), num_batches)


def replay(
    start_query: Callable[..., StreamingQuery],
    sources: Sequence[DataFrame],
    batch_index: Column,
    num_batches: int,
) -> None:
    """Write each source to its own input folder, one zero-based ``batch_index`` at a time.

    After each batch, ``start_query`` is called with one file stream per source, using its schema.
    The query processes the new files and stops, so every subsequent batch is a restart.
    """
    spark = sources[0].sparkSession
    inboxes = {new_folder(spark, "inbox"): df for df in sources}
    for number in range(num_batches):
        batches = {
            inbox: df.filter(batch_index == number) for inbox, df in inboxes.items()
        }
        run_concurrently(
            spark,
            *(
                partial(_write_input_batch, df, inbox, number)
                for inbox, df in batches.items()
            ),
        )
        query = start_query(
            *(
                read_parquet_stream(spark, inbox, df.schema)
                for inbox, df in inboxes.items()
            )
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _write_input_batch(rows: DataFrame, inbox: str, number: int) -> None:
    """Write one batch atomically. Writing all batches at once would sort every task's rows."""
    observation = Observation()
    staging_dir = f"_waiting/portion-{number}"
    rows.observe(observation, count("*").alias("rows")).write.parquet(
        f"{inbox}/{staging_dir}"
    )
    if observation.get["rows"]:
        commit_draft(rows.sparkSession, inbox, staging_dir, f"portion-{number}")
