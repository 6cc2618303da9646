"""Find lines that share many character n-grams, using MinHash LSH banding.

Edit distance counts characters, so a short line with one changed word, or any line with many
typos, can be a near-duplicate even though its word-level fingerprint is very different.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_size,
    concat_ranges,
    find_runs,
    mix64,
)
from orderloom.llm.linking import contract_to_stars
from orderloom.llm.shards import (
    SHARD_SCHEMA,
    build_presorted_shard_rows,
    sort_by_shard,
    decode_shard_records,
)
from orderloom.llm.workspace import settle_worker
from orderloom.operators.joins import union_all
from orderloom.runtime.scratch import materialize

_N_BINS = 128
_BINS_PER_BAND = 3
_N_BANDS = _N_BINS // _BINS_PER_BAND
# The n-gram size starts at 2 and grows by one at each of these line lengths, since long lines
# share most short n-grams by chance.
_LONG_NGRAM_SIZES = np.array([12, 32, 96, 320, 1280, 5120, 20480])
# Each record stores two bits per bin. Unrelated lines differ in about 96 of the 128 bins.
_MAX_DIFFERING = 64
_RECORD_DTYPE = np.dtype(
    [("bucket", "<u4"), ("length", "<i4"), ("node", "<i8"), ("planes", "<u8", 4)]
)
_SHARD_RECORDS = 1 << 18
_RECORDS_PER_TASK = 1 << 20
_PASS_RECORDS = 1 << 22
_BANDS_PER_PASS = 6
_PAIRS_AT_ONCE = 1 << 12
_CHARACTERS_PER_BATCH = 1 << 15
# A line with this many candidates is compared with a slice of its bucket, not batched with others.
_MANY_PAIRS = 1 << 11
_BAND_COLUMNS = [f"bands_{first}" for first in range(0, _N_BANDS, _BANDS_PER_PASS)]

#: Binary columns of a sketch block. Each pass reads only ``sketches`` and its own band columns.
SKETCH_COLUMNS = ["sketches", *_BAND_COLUMNS]


def sketches(
    nodes: np.ndarray, lines: list[str], min_similarity: float
) -> dict[str, bytes]:
    """Build a block with a sketch of each line for every n-gram size a near-duplicate may use.

    A sketch is a ``_RECORD_DTYPE`` record with the n-gram size in ``bucket``, plus its band bytes.
    """
    lengths = np.fromiter(map(len, lines), np.int32, len(lines))
    max_match_lengths = lengths / max(min_similarity, 1e-9) + 1e-6
    min_gram, max_gram = (
        2 + _LONG_NGRAM_SIZES.searchsorted(n, "right")
        for n in (lengths, max_match_lengths)
    )
    line_ids, gram_sizes = lengths_to_row_indices(
        max_gram - min_gram + 1
    ), concat_ranges(min_gram, max_gram - min_gram + 1)
    # Lines of similar length need about the same number of hashing rounds.
    order = np.lexsort((lengths[line_ids], gram_sizes))
    line_ids, gram_sizes = line_ids[order], gram_sizes[order]
    signatures = np.vstack(
        [
            _minima(
                [lines[i] for i in line_ids[start:][rows].tolist()],
                int(gram_sizes[start]),
            )
            for start, size in zip(*find_runs(gram_sizes))
            for rows in slice_by_size(
                lengths[line_ids[start : start + size]], _CHARACTERS_PER_BATCH
            )
        ]
    )
    block = np.empty(len(line_ids), _RECORD_DTYPE)
    block["bucket"], block["length"], block["node"] = (
        gram_sizes,
        lengths[line_ids],
        nodes[line_ids],
    )
    planes = [
        np.packbits(signatures & bit).view(np.uint64).reshape(-1, 2) for bit in (1, 2)
    ]
    block["planes"] = np.hstack(planes)
    bands = np.split(
        signatures.T[: _N_BANDS * _BINS_PER_BAND].copy(), len(_BAND_COLUMNS)
    )
    return {name: part.tobytes() for name, part in zip(SKETCH_COLUMNS, [block, *bands])}


def sketch_links(blocks: DataFrame, n_lines: int, min_similarity: float) -> DataFrame:
    """Return ``(node, root)`` links connecting similar lines, given blocks from ``sketches``.

    All bands are searched, a few per pass, so only one pass's shuffle data is on disk at a time.
    """
    step = max(1, _PASS_RECORDS // (n_lines * _BANDS_PER_PASS + 1))
    non_null = blocks.filter("sketches IS NOT NULL")
    return union_all(
        materialize(
            _band_links(
                non_null, _BAND_COLUMNS[start : start + step], n_lines, min_similarity
            )
        )
        for start in range(0, len(_BAND_COLUMNS), step)
    ).distinct()


def _minima(lines: list[str], gram: int) -> np.ndarray:
    """Return the low byte of each bin's MinHash, rehashing until no bin is empty (Dahlgaard, 2017)."""
    padding = "\n" * (gram - 1)
    code_points = np.frombuffer(
        padding.join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    counts = np.fromiter(map(len, lines), np.int64, len(lines)) + gram - 1
    hashes, scratch = np.zeros((2, counts.sum()), np.uint32)
    for shift in range(gram):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= 0x9E3779B1
        hashes ^= np.right_shift(hashes, 15, out=scratch)
    empty = np.iinfo(np.uint32).max
    bin_indices = np.empty(len(hashes), np.intp)
    min_hashes = np.full((len(lines), _N_BINS), empty, np.uint32)
    rows = np.arange(len(lines))
    round_index = 0
    while True:
        row_offsets = np.repeat(rows.astype(np.uint32) * _N_BINS, counts)
        bin_indices = bin_indices[: len(hashes)]
        scratch = scratch[: len(hashes)]
        # A later round never overwrites an earlier one, so extra rounds do not change the result.
        for _ in range(
            (1 if round_index else 4) * _N_BINS * len(rows) // len(hashes) + 1
        ):
            hashes ^= np.right_shift(hashes, 15, out=scratch)
            hashes *= 0x85EBCA6B
            hashes += round_index
            np.right_shift(hashes, 33 - _N_BINS.bit_length(), out=scratch)
            bin_indices[:] = np.add(scratch, row_offsets, out=scratch)
            np.bitwise_and(hashes, 0xFFFFF, out=scratch)
            scratch |= round_index << 20
            np.minimum.at(min_hashes.reshape(-1), bin_indices, scratch)
            round_index += 1
        has_empty_bin = min_hashes.take(rows, axis=0).max(axis=1) == empty
        if not has_empty_bin.any():
            return min_hashes.astype(np.uint8)
        hashes = hashes[np.repeat(has_empty_bin, counts)]
        rows = rows[has_empty_bin]
        counts = counts[has_empty_bin]


def _band_links(
    blocks: DataFrame, columns: list[str], n_lines: int, min_similarity: float
) -> DataFrame:
    n_records = n_lines * len(columns) * _BANDS_PER_PASS
    n_shards = n_records // _SHARD_RECORDS + 1
    n_tasks = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        n_records // _RECORDS_PER_TASK,
    )

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column in columns:
                for block, bands in zip(batch["sketches"], batch[column]):
                    yield _band_rows(
                        block.as_buffer(), bands.as_buffer(), column, n_shards
                    )

    def link_shard(table):
        settle_worker()
        return pa.table(
            _bucket_links(decode_shard_records(table, _RECORD_DTYPE), min_similarity)
        )

    shard_rows = (
        blocks.select("sketches", *columns)
        .coalesce(n_tasks)
        .mapInArrow(shard_batches, SHARD_SCHEMA)
    )
    shards = shard_rows.repartition(n_tasks, "shard").groupBy("shard")
    return shards.applyInArrow(link_shard, "node long, root long")


def _band_rows(
    block: pa.Buffer, bands: pa.Buffer, column: str, n_shards: int
) -> pa.RecordBatch:
    """Build ``SHARD_SCHEMA`` rows with a ``_RECORD_DTYPE`` record per sketch and band of a column."""
    sketch_records = np.frombuffer(block, _RECORD_DTYPE)
    min_hashes = np.frombuffer(bands, np.uint8).reshape(
        _BANDS_PER_PASS, _BINS_PER_BAND, -1
    )
    band_ids = _BAND_COLUMNS.index(column) * _BANDS_PER_PASS + np.arange(
        _BANDS_PER_PASS
    )
    buckets = sketch_records["bucket"].astype(np.int64) * _N_BANDS + band_ids[:, None]
    for bin_index in range(_BINS_PER_BAND):
        buckets <<= 8
        buckets |= min_hashes[:, bin_index]
    buckets = mix64(buckets).astype(np.uint32).T.ravel()
    order, shards = sort_by_shard(buckets, n_shards)
    records = sketch_records.take(order // _BANDS_PER_PASS)
    records["bucket"] = buckets.take(order)
    return build_presorted_shard_rows(shards, records)


def _bucket_links(records: np.ndarray, min_similarity: float) -> dict[str, np.ndarray]:
    """Return star graphs connecting all similar lines in each bucket.

    The bucket's middle line is the pivot. Lines that match it need no pairwise comparison, so a
    near-duplicate cluster takes linear time. The rest are compared with all lines of similar length.
    """
    records, ends = _apply_length_filter(records, min_similarity)
    nodes = records["node"].copy()
    lengths = records["length"].copy()
    planes = records["planes"].view("V32").copy().view(np.uint64)

    def has_similar_length(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
        left_len = lengths.take(ours)
        right_len = lengths.take(theirs)
        return np.minimum(left_len, right_len) + 1e-6 >= min_similarity * np.maximum(
            left_len, right_len
        )

    def build_links(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
        valid = np.flatnonzero(nodes.take(ours) != nodes.take(theirs))
        valid = valid[has_similar_length(ours[valid], theirs[valid])]
        return nodes.take((ours[valid], theirs[valid]))

    (bucket_starts, sizes), indices = find_runs(records["bucket"].copy()), np.arange(
        len(records)
    )
    pivots = np.repeat(bucket_starts + sizes // 2, sizes)
    matches_pivot = _look_alike(planes.take(pivots, axis=0), planes) & (
        indices != pivots
    )
    matched = np.flatnonzero(matches_pivot)
    matches_pivot[matched] = has_similar_length(matched, pivots[matched])
    matched = matched[matches_pivot[matched]]
    pairs = [build_links(matched, pivots[matched])]
    n_new = 0

    # Lines that match the pivot take their candidates from an appended list of the unmatched lines.
    candidates = np.concatenate((indices, np.flatnonzero(~matches_pivot)))
    starts = indices + 1
    unmatched_offsets = len(indices) + lengths_to_offsets(~matches_pivot)
    starts[matched], ends[matched] = (
        unmatched_offsets[starts[matched]],
        unmatched_offsets[ends[matched]],
    )
    for left, right in _find_similar_pairs(
        planes.take(candidates, axis=0), starts, ends - starts
    ):
        pairs.append(build_links(left, candidates[right]))
        n_new += pairs[-1].shape[1]
        if n_new > len(records):
            pairs = [np.stack(list(contract_to_stars(*np.hstack(pairs)).values()))]
            n_new = 0
    return contract_to_stars(*np.hstack(pairs))


def _apply_length_filter(
    records: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return records with candidates, sorted by bucket and length, and each candidate range's end."""
    # Sorting with the indices packed into the low bits is faster than argsort. Lengths too large
    # for the remaining bits are clamped, which only adds candidates.
    n_bits = len(records).bit_length()
    max_length = (1 << 32 - n_bits) - 1
    buckets, lengths = (
        records.getfield(np.uint64).copy().view(np.uint32).reshape(-1, 2).T
    )
    keys = buckets.astype(np.uint64)
    lengths = np.minimum(lengths, max_length)
    keys <<= 32
    keys |= lengths << n_bits | np.arange(len(records), dtype=np.uint32)
    keys.sort()
    prefixes = keys >> n_bits
    lengths = prefixes.astype(np.uint32) & max_length
    max_match_lengths = ((lengths + 0.01) / min(max(min_similarity, 1e-9), 1)).clip(
        0, max_length
    )
    upper_bounds = prefixes + (max_match_lengths.astype(np.uint32) - lengths)
    in_range = np.zeros(len(records) + 1, bool)
    in_range[1:-1] = prefixes[1:] <= upper_bounds[:-1]
    candidates = np.flatnonzero(in_range[:-1] | in_range[1:])
    indices = keys[candidates].view(np.int64) & (1 << n_bits) - 1
    return records.take(indices), prefixes[candidates].searchsorted(
        upper_bounds[candidates], "right"
    )


def _find_similar_pairs(
    planes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of similar rows, comparing row i with ``counts[i]`` rows from ``starts[i]``."""
    heavy_rows = np.flatnonzero(counts >= _MANY_PAIRS).tolist()
    column_major = np.asfortranarray(planes) if heavy_rows else planes
    for row in heavy_rows:
        matches = np.flatnonzero(
            _look_alike(column_major[starts[row] :][: counts[row]], planes[row])
        )
        if len(matches):
            yield np.full(len(matches), row), starts[row] + matches

    light_rows = np.flatnonzero((counts > 0) & (counts < _MANY_PAIRS))
    light_rows = light_rows[
        np.argsort(
            counts[light_rows].astype(np.min_scalar_type(_MANY_PAIRS)), kind="stable"
        )
    ]
    for offset in range(0, len(light_rows), _PAIRS_AT_ONCE):
        rows = light_rows[offset : offset + _PAIRS_AT_ONCE]
        row_planes, row_starts, steps = (
            planes.take(rows, axis=0),
            starts[rows],
            np.arange(counts[rows[-1]]),
        )
        matches = [
            n_done
            + _look_alike(
                planes[step:].take(row_starts[n_done:], axis=0), row_planes[n_done:]
            ).nonzero()[0]
            for step, n_done in enumerate(
                counts[rows].searchsorted(steps, "right").tolist()
            )
        ]
        matched = np.concatenate(matches)
        yield rows[matched], row_starts[matched] + np.repeat(
            steps, list(map(len, matches))
        )


def _look_alike(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Check whether at most ``_MAX_DIFFERING`` bins differ, given four bit-plane words per row."""
    low_0, low_1, high_0, high_1 = (ours ^ theirs).T
    return (
        np.bitwise_count(low_0 | high_0) + np.bitwise_count(low_1 | high_1)
        <= _MAX_DIFFERING
    )
