"""Compare held order lines between two warehouse snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from orderloom.feeds import LINES
from orderloom.incremental.republish import Delta
from orderloom.operators.joins import union_all
from orderloom.operators.sieve import filter_by_keys
from orderloom.runtime.scratch import materialize
from orderloom.sources.warehouse import Snapshot
from orderloom.tables import HELD_LINES, PUBLISH_ORDERS


def compare_holds(
    before: Snapshot, after: Snapshot, fact_delta: Delta | None = None
) -> DataFrame:
    """Return the before and after state of each line that is held in either snapshot.

    The state is the hold reason, 'published' or 'absent'. A line held in one snapshot and published
    in the other was added to or removed from the fact table, so passing the ``fact_delta`` of the
    single commit between the snapshots avoids scanning that table.
    """
    key = LINES.key
    if fact_delta is None:
        fact_delta = Delta(
            added=after.read(PUBLISH_ORDERS), removed=before.read(PUBLISH_ORDERS)
        )
    held_keys = materialize(
        before.read(HELD_LINES).union(after.read(HELD_LINES)).select(key)
    )

    def get_line_states(snapshot: Snapshot, fact: DataFrame, alias: str) -> DataFrame:
        published = filter_by_keys(fact, held_keys, key)
        line_dfs = [
            snapshot.read(HELD_LINES),
            published.withColumn("reason", lit("published")),
        ]
        state = struct("sales_order_id", "product_id", "reason").alias(alias)
        return union_all(df.select(key, state) for df in line_dfs)

    old = get_line_states(before, fact_delta.removed, "old")
    new = get_line_states(after, fact_delta.added, "new")
    joined = old.join(new, key, "full")
    return joined.selectExpr(
        key,
        "coalesce(new.sales_order_id, old.sales_order_id) AS sales_order_id",
        "coalesce(new.product_id, old.product_id) AS product_id",
        "coalesce(old.reason, 'absent') AS state_before",
        "coalesce(new.reason, 'absent') AS state_after",
    )
