"""Prefilter join input with a Bloom filter to avoid shuffling rows that cannot match.

The filter has a bounded size, so it is broadcast regardless of the number of keys. It has false
positives but no false negatives, so it does not affect join results. Beyond tens of millions of
keys it saturates and passes most rows, and the join costs as much as it would unfiltered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from orderloom.operators.joins import lookup_join

_WORDS = 1 << 20


def mark_possible_matches(
    rows: DataFrame, keys: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a ``flag`` column that is false only if the row's ``key`` is not in ``keys``."""
    word_index, mask = _bloom_word_and_mask(
        col(key).try_cast(rows.schema[key].dataType)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(col(key))
    return (
        rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(flag, col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_by_column: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches on any key column and definite non-matches."""
    flags = [f"_may_match_{key}" for key in keys_by_column]
    for flag, (key, keys) in zip(flags, keys_by_column.items()):
        rows = mark_possible_matches(rows, keys, key, flag)
    may_match = expr(" OR ".join(flags))
    return rows.filter(may_match).drop(*flags), rows.filter(~may_match).drop(*flags)


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``, with no false positives."""
    candidates, _ = split_by_bloom_filter(rows, {key: keys})
    return lookup_join(candidates, keys.select(key), key, "left_semi")


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its three-bit mask within that word."""
    hashed = xxhash64(key)
    one = lit(1).cast("long")
    offsets = (
        shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (call_function("shiftleft", one, offset) for offset in offsets)
    return hashed.bitwiseAND(_WORDS - 1), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
