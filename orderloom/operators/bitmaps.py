"""Compare integer key sets as bitmaps, so up to 64 consecutive keys are shuffled as one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bit_xor, count, expr


def find_missing_keys(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in ``df`` with no match in ``reference_df``; nulls never match."""
    reference_words = _build_bitmap_words(reference_df, key).selectExpr(
        "word", "bits AS present"
    )
    words = _build_bitmap_words(df, key).join(reference_words, "word", "left")
    return _decode_bitmap_words(words, "bits & ~coalesce(present, 0)", key)


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all duplicate values of ``key``, possibly with false positives.

    If a key occurs more than twice, every key in the same bitmap word is returned.
    """
    even_mask = "bits & ~odd"
    at_most_twice = f"row_count = bit_count(bits) + bit_count({even_mask})"
    return _decode_bitmap_words(
        _build_bitmap_words(df, key), f"IF({at_most_twice}, {even_mask}, bits)", key
    )


def _build_bitmap_words(df: DataFrame, key: str) -> DataFrame:
    key_expr = f"bigint(`{key}`)"
    encoded = df.selectExpr(
        f"shiftright({key_expr}, 6) AS word",
        f"shiftleft(1L, int(coalesce({key_expr} & 63, 0))) AS bit",
    )
    return encoded.groupBy("word").agg(
        bit_or("bit").alias("bits"),
        bit_xor("bit").alias("odd"),
        count("*").alias("row_count"),
    )


def _decode_bitmap_words(words: DataFrame, mask_expr: str, key: str) -> DataFrame:
    return (
        words.selectExpr("word", f"{mask_expr} AS chosen")
        .filter("chosen <> 0")
        .withColumn("place", expr("explode(sequence(0, 63))"))
        .filter("bit_get(chosen, place) = 1")
        .selectExpr(f"shiftleft(word, 6) | place AS `{key}`")
    )
