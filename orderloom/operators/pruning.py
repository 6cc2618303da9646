"""Build data-skipping predicates from a batch of keys."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

_MAX_BLOCKS = 4096
_MAX_RANGES = 32


def near(keys: DataFrame, key: str) -> Column:
    """Build a predicate from a few ranges that cover every value of column ``key`` in ``keys``.

    Parquet evaluates the predicate against row group and page min/max statistics. Tables are
    written in key order, so a small batch reads little data regardless of table size. Only the
    bounds of a limited number of key blocks are collected to the driver.
    """
    if dict(keys.dtypes)[key] != "bigint":
        return lit(True)
    blocks = _collect_key_ranges(keys.filter(col(key).isNotNull()), key)
    if not blocks:
        return lit(False)
    gaps = [
        (prev[2], curr[1]) for prev, curr in pairwise(blocks) if curr[0] > prev[0] + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        blocks[0][1],
        *(bound for gap in widest_gaps for bound in gap),
        blocks[-1][2],
    ]
    ranges = zip(bounds[::2], bounds[1::2])
    return expr(
        " OR ".join(f"`{key}` >= {low}L AND `{key}` <= {high}L" for low, high in ranges)
    )


def _collect_key_ranges(keys: DataFrame, key: str) -> list[Row]:
    """Collect each block's ID, min key and max key, using at most ``_MAX_BLOCKS`` blocks.

    If there are too many blocks, the collected sample determines how much to increase the block
    size, so even keys spread over the full 64-bit range usually need only two scans.
    """
    block_bits = 8
    while True:
        blocks_df = keys.groupBy(shiftright(key, block_bits)).agg(
            F.min(key), F.max(key)
        )
        blocks = sorted(blocks_df.limit(_MAX_BLOCKS + 1).collect())
        if len(blocks) <= _MAX_BLOCKS:
            return blocks
        extra_bits = 8
        while len({block[0] >> extra_bits for block in blocks}) > _MAX_BLOCKS // 2:
            extra_bits += 1
        block_bits = min(block_bits + extra_bits, 63)
