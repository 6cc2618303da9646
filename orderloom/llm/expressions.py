"""Column expressions for working with per-document arrays."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, including those inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, item: combine(acc, item))


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the exclusive prefix sum (or other ``combine``) of ``numbers``, starting from 0.

    Appending to an array copies it, so the scan runs in chunks with the running total carried over.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_running_total(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return F.slice(
            aggregate(items, array(initial), append_running_total), 1, size(items)
        )

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = transform(chunks, lambda chunk: total(chunk, combine))
        chunk_offsets = let(
            chunk_totals, lambda items: scan(items, lit(0).cast("long"))
        )
        return flatten(zip_with(chunks, chunk_offsets, scan))

    return let(let(numbers, split_into_chunks), scan_chunks)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)``, in code points."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        ends = let(
            segment_lengths,
            lambda sizes: zip_with(exclusive_scan(sizes), sizes, lambda a, b: a + b),
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)
