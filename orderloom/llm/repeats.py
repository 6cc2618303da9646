"""Exact substring deduplication using a depth-limited suffix sort.

Only the first ``min_length`` bytes of a suffix (its window) matter, so suffixes are sorted to that
depth with a most-significant-digit radix sort. The groups that are still equal at the end are
exactly the repeated windows.

The first digit is the window's anchor (its minimizer): the minimum hash of its short substrings.
Equal windows have equal anchors, so the anchor serves as the partition key. Adjacent windows
usually share an anchor, so they are shuffled together as one text segment. All remaining digits
are the raw bytes, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_set,
    desc,
    sort_array,
    struct,
)

from orderloom.llm.arrays import (
    HASH_MULTIPLIER,
    uint64_windows,
    group,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_size,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
)
from orderloom.llm.corpus import (
    KEY,
    attach,
    document_key,
    count_text_bytes,
    text_or_empty,
)
from orderloom.llm.parcels import PARCEL_SCHEMA, Columns, Router
from orderloom.llm.words import split_batches_by_text_size, to_utf8_buffers
from orderloom.llm.workspace import store, workspace
from orderloom.operators.joins import union_all

_ANCHOR_BYTES = 24
_BATCH_BYTES = 4 << 20
_WINDOWS_PER_BATCH = 1 << 15
_MAX_HOT_ANCHORS = 1 << 20
_SPANS_SCHEMA = "doc long, variant long, start long, end long"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    *,
    passes: int = 2,
    shard_windows: int = 4 << 20,
) -> DataFrame:
    """Add ``removed``, the maximal spans of repeated bytes, and ``kept``, the remaining bytes.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also starts
    earlier in the input: in an earlier document, or earlier in the same one. Matches may overlap
    but never cross documents. Spans are ``(start, end)`` byte offsets and may split a character, so
    ``kept`` is binary. Nothing is removed from null, empty or short texts. Rows with the same id
    and text count as one document and get the same result.

    The suffixes are sorted in ``passes`` sequential parts to reduce peak disk usage, and in shards
    of about ``shard_windows`` windows. Neither setting changes the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    spark = docs.sparkSession
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    with workspace(spark) as materialize:
        router = Router.holding(count_text_bytes(docs) / passes, shard_windows)
        hot_anchors = spark.sparkContext.broadcast(
            _find_hot_anchors(texts, min_length, shard_windows)
        )

        def run_pass(part: int) -> DataFrame:
            def partition_segments(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
                    segments = _extract_segments(
                        batch, min_length, hot_anchors.value, part, passes
                    )
                    yield router.send(router.address_of(segments["anchor"]), **segments)

            # Sort so that a retried task builds the same batches and sends the same parcels.
            parcels = texts.sortWithinPartitions(*KEY).mapInArrow(
                partition_segments, PARCEL_SCHEMA
            )
            return store(
                router.receive(
                    parcels,
                    lambda _, s: _find_repeated_spans(s, min_length),
                    _SPANS_SCHEMA,
                )
            )

        spans = union_all(run_pass(part) for part in range(passes))
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        merge_spans_udf = arrow_udf(_merge_spans, "array<struct<start long, end long>>")
        doc_spans = materialize(
            spans.groupBy(*KEY).agg(merge_spans_udf(sorted_spans).alias("removed"))
        )

    docs_with_spans = attach(
        docs, doc_spans, lambda row: {"removed": coalesce(row["removed"], array())}
    )
    return docs_with_spans.withColumn(
        "kept", arrow_udf(_remove_spans, "binary")("text", "removed")
    )


def sort_windows(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort suffix groups, eight bytes per pass, until each shares a ``depth``-byte prefix.

    ``is_group_start`` marks the first suffix of each group, in both the input and the result.
    Singleton groups cannot contain a duplicate and are dropped. The sort is stable.
    """
    all_digits = uint64_windows(data, ">")
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        digits = all_digits[offset:][starts].astype(np.uint64)
        is_mismatch = run_start_mask(digits) & ~is_group_start
        if is_mismatch.any():
            bucket = np.cumsum(is_group_start)
            needs_sort = np.zeros(bucket[-1] + 1, bool)
            needs_sort[bucket[is_mismatch]] = True
            indices = np.flatnonzero(needs_sort[bucket])
            order = indices[np.lexsort((digits[indices], bucket[indices]))]
            starts[indices], digits[indices] = starts[order], digits[order]
            is_group_start = is_group_start | run_start_mask(digits)
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        starts = starts[has_match]
        is_group_start = is_group_start[has_match]
    return starts, is_group_start


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start offset and window count of each run that shares an anchor."""
    anchor_width = min(_ANCHOR_BYTES, width)
    anchors = [np.zeros(0, np.uint64)]
    starts = [np.zeros(0, np.int64)]
    for batch_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        chunks = uint64_windows(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + width - 1]
        ).copy()
        hashes = np.zeros(len(chunks) - anchor_width, np.uint64)
        for offset in [*range(0, anchor_width - 8, 8), anchor_width - 8]:
            hashes += chunks[offset : offset + len(hashes)]
            hashes ^= hashes >> 29
            hashes *= HASH_MULTIPLIER
        n_covered = 1
        while step := min(n_covered, width - anchor_width + 1 - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        change_points = np.flatnonzero(run_start_mask(hashes))
        anchors.append(hashes[change_points])
        starts.append(batch_start + change_points)
    anchors = np.concatenate(anchors)
    starts = np.concatenate(starts)

    start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate((starts[run_start_mask(anchors)], offsets, start_limits))
    )
    boundaries = boundaries[run_start_mask(boundaries)]
    fits_in_doc = (
        boundaries[:-1]
        < start_limits[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    run_starts = boundaries[:-1][fits_in_doc]
    anchors = anchors[np.searchsorted(starts, run_starts, "right") - 1]
    return mix64(anchors), run_starts, np.diff(boundaries)[fits_in_doc]


def _find_hot_anchors(texts: DataFrame, width: int, shard_windows: int) -> np.ndarray:
    """Return the anchors whose windows would fill over half a shard, e.g. from a common line."""

    def count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            data, offsets = to_utf8_buffers(batch["text"])
            anchors, starts, n_windows = _anchor_runs(data, offsets, width)
            chunks = uint64_windows(data)
            fingerprints = (
                anchors
                + chunks[starts] * HASH_MULTIPLIER
                + chunks[starts + n_windows + width - 9]
            )
            unique_runs, _ = group(fingerprints)
            anchor_rows, anchor_idx = group(anchors[unique_runs])
            is_repeated = np.bincount(anchor_idx) > 1
            window_counts = np.bincount(anchor_idx, n_windows[unique_runs]).astype(
                np.int64
            )
            columns = {
                "anchor": anchors[unique_runs][anchor_rows].view(np.int64),
                "windows": window_counts,
            }
            yield pa.record_batch(columns).filter(is_repeated)

    by_anchor = (
        texts.select("text")
        .mapInArrow(count_windows, "anchor long, windows long")
        .groupBy("anchor")
    )
    hot_anchors = by_anchor.agg(F.sum("windows").alias("windows")).filter(
        f"windows * 2 > {shard_windows}"
    )
    top_anchors = (
        hot_anchors.orderBy(desc("windows"), "anchor").limit(_MAX_HOT_ANCHORS).toArrow()
    )
    return top_anchors["anchor"].to_numpy().view(np.uint64)


def _extract_segments(
    batch: pa.RecordBatch, width: int, hot_anchors: np.ndarray, part: int, passes: int
) -> Columns:
    """Extract one pass's segments from a sorted batch, omitting the content of duplicates."""
    batch = batch.filter(run_start_mask(*(batch[name].to_numpy() for name in KEY)))
    data, offsets = to_utf8_buffers(batch["text"])
    anchors, starts, n_windows = _anchor_runs(data, offsets, width)

    # To avoid skew, partition each window of a hot anchor by a hash of its full content.
    is_hot = np.isin(anchors, hot_anchors)
    hot_starts = concat_ranges(starts[is_hot], n_windows[is_hot])
    chunks = uint64_windows(data)
    hashes = np.zeros(len(hot_starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = mix64(hashes + chunks[hot_starts + offset])
    anchors, starts = np.append(anchors[~is_hot], hashes), np.append(
        starts[~is_hot], hot_starts
    )
    n_windows = np.append(n_windows[~is_hot], np.ones_like(hot_starts))

    selected = np.flatnonzero(anchors % passes == part)
    selected = selected[np.argsort(starts[selected], kind="stable")]
    anchors, starts, lengths = (
        anchors[selected],
        starts[selected],
        n_windows[selected] + width - 1,
    )
    text = data.tobytes()
    slices = (text[a:b] for a, b in zip(starts.tolist(), (starts + lengths).tolist()))
    contents = np.fromiter(slices, object, len(starts))
    content_ids = (
        pa.array(contents, pa.large_binary()).dictionary_encode().indices.to_numpy()
    )
    is_duplicate = ~run_start_mask(np.maximum.accumulate(content_ids))
    contents[is_duplicate] = b""

    row = np.searchsorted(offsets, starts, "right") - 1
    doc, variant = (batch[name].to_numpy()[row] for name in KEY)

    # Merge overlapping or adjacent duplicates, or a common passage would shuffle one span per byte.
    duplicates = np.flatnonzero(is_duplicate)
    ends = starts + lengths
    is_span_start = run_start_mask(row[duplicates])
    is_span_start[1:] |= starts[duplicates[1:]] > ends[duplicates[:-1]]
    ends[duplicates[is_span_start]] = np.maximum.reduceat(
        ends[duplicates], np.flatnonzero(is_span_start)
    )
    segments = {
        "anchor": np.where(is_duplicate, mix64(doc ^ variant ^ starts), anchors),
        "doc": doc,
        "variant": variant,
        "start": starts - offsets[row],
        "copy_length": (ends - starts) * is_duplicate,
        "content": contents,
    }
    return {
        name: np.delete(values, duplicates[~is_span_start])
        for name, values in segments.items()
    }


def _find_repeated_spans(segments: Columns, width: int) -> pa.RecordBatch:
    """Return the spans covered by a shard's repeated windows, excluding first occurrences."""
    anchor, doc, variant, start = (segments[name] for name in ("anchor", *KEY, "start"))
    duplicates = np.flatnonzero(segments["copy_length"])
    spans = [
        (
            duplicates,
            start[duplicates],
            start[duplicates] + segments["copy_length"][duplicates],
        )
    ]

    _, bucket = group(anchor)
    order = np.flatnonzero(
        (np.bincount(bucket)[bucket] > 1) & (segments["copy_length"] == 0)
    )
    order = np.union1d(order, _find_self_repeating_segments(segments["content"], width))
    order = order[np.lexsort((start[order], variant[order], doc[order], anchor[order]))]
    order = order[run_start_mask(doc[order], variant[order], start[order])]
    lengths = np.fromiter(map(len, segments["content"][order]), np.int64, len(order))
    bucket_starts, bucket_sizes = find_runs(anchor[order])
    for buckets in slice_by_size(
        np.add.reduceat(lengths - width + 1, bucket_starts), _WINDOWS_PER_BATCH
    ):
        rows = slice(
            bucket_starts[buckets.start],
            bucket_starts[buckets.start] + bucket_sizes[buckets].sum(),
        )
        segment_rows = order[rows]
        offsets = lengths_to_offsets(lengths[rows])
        n_windows = lengths[rows] - width + 1
        data = np.frombuffer(b"".join(segments["content"][segment_rows]), np.uint8)
        is_group_start = run_start_mask(np.repeat(anchor[segment_rows], n_windows))
        suffixes, is_group_start = sort_windows(
            data, concat_ranges(offsets[:-1], n_windows), is_group_start, width
        )
        repeat_starts = np.sort(suffixes[~is_group_start])
        run_starts, run_lengths = find_runs(
            repeat_starts - np.arange(len(repeat_starts))
        )
        segment_idx = np.searchsorted(offsets, repeat_starts[run_starts], "right") - 1
        span_starts = (
            start[segment_rows[segment_idx]]
            + repeat_starts[run_starts]
            - offsets[segment_idx]
        )
        spans.append(
            (
                segment_rows[segment_idx],
                span_starts,
                span_starts + run_lengths + width - 1,
            )
        )

    row, span_starts, span_ends = map(np.concatenate, zip(*spans))
    return pa.record_batch(
        {
            "doc": doc[row],
            "variant": variant[row],
            "start": span_starts,
            "end": span_ends,
        }
    )


def _find_self_repeating_segments(contents: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of segments that may contain the same window twice.

    These must be sorted even if no other segment shares their anchor. All windows of a short
    segment contain the last eight bytes of its first window, so if two windows are equal, those
    bytes must occur again later in the segment.
    """
    return np.flatnonzero(
        [
            len(c) > 2 * width - 8 or c.find(c[width - 8 : width], width - 7) > 0
            for c in contents
        ]
    )


def _merge_spans(ordered: pa.Array) -> pa.Array:
    """Merge overlapping and adjacent spans in each sorted list."""
    row = lengths_to_row_indices(pc.list_value_length(ordered).to_numpy())
    starts, ends = (
        ordered.flatten().field(n).to_numpy() + (row << 32) for n in ("start", "end")
    )
    running_max_end = np.maximum.accumulate(np.append(-1, ends))
    group_starts = np.flatnonzero(starts > running_max_end[:-1])
    bounds = starts[group_starts], np.maximum.reduceat(ends, group_starts)
    merged = pa.StructArray.from_arrays(
        [b & 0xFFFFFFFF for b in bounds], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row[group_starts], range(len(ordered) + 1)), merged
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def drop_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))

    pairs = zip(texts.cast(pa.large_binary()), removed.to_pylist())
    return pa.array(
        [drop_spans(text.as_py() or b"", spans) for text, spans in pairs], pa.binary()
    )
