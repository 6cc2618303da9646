"""Remove exact and near-duplicate lines across the corpus.

1. Normalize each line to its lower-case words and deduplicate. Each unique line gets a 64-bit
   SimHash of its distinct words, weighted by word length.
2. Fingerprints within a small Hamming distance must agree on some bit blocks (Manku et al., 2007),
   so bucket them by each combination of blocks. Lines are also bucketed by character n-gram
   sketches (see ``line_sketches``). Matches from either method form the candidate groups.
3. Fetch text only for the candidates, and verify matches by edit similarity alone.
4. Keep the first occurrence in the corpus from each connected component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from orderloom.llm.arrays import (
    HASH_MULTIPLIER,
    group,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
    mix64,
    sort_hashes,
)
from orderloom.llm.corpus import KEY, attach, document_key, text_or_empty
from orderloom.llm.edit_distance import TextBatch
from orderloom.llm.expressions import let
from orderloom.llm.line_sketches import SKETCH_COLUMNS, sketch_links, sketches
from orderloom.llm.linking import (
    connected_components,
    contract_to_stars,
    find_verified_components,
)
from orderloom.llm.shards import SHARD_SCHEMA, decode_shard_records, build_shard_rows
from orderloom.llm.simhash import compute_simhashes
from orderloom.llm.words import (
    Words,
    split_batches_by_text_size,
    plain_words,
    slice_by_text_size,
)
from orderloom.llm.workspace import small_batches, store, store_hashes, workspace
from orderloom.operators.joins import lookup_join
from orderloom.operators.sieve import split_by_bloom_filter
from orderloom.runtime.scratch import materialize, materialize_measuring

_PLANNED_BUCKET = 64
_CROWDED_BUCKET = 8192
_SHARD_RECORDS = 1 << 20
_TILE_BYTES = 1 << 18
_BATCH_BYTES = 4 << 20
_RECORD_DTYPE = np.dtype([("fingerprint", "<u8"), ("table", "<i2")])
_LINES_SCHEMA = (
    "doc long, variant long, line int, fingerprint long, digest long, size long"
)
_SKETCHED_LINES_SCHEMA = _LINES_SCHEMA + "".join(
    f", {name} binary" for name in SKETCH_COLUMNS
)


def remove_repeated_lines(
    docs: DataFrame, max_bits: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their zero-based indices as ``removed_lines``.

    Two candidates match if the edit distance of their normalized texts is at most
    ``1 - min_similarity`` times the longer length. Lines whose fingerprints differ in at most
    ``max_bits`` bits are always candidates; other near-duplicates are with high probability. The
    first occurrence by document and line number is kept. Lines without words are always kept, and
    null text stays null. Rows with the same id and text count as one document and share its result.
    """
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    position = struct(*KEY, "line")
    with workspace(docs.sparkSession) as persist, small_batches(
        docs.sparkSession, _BATCH_BYTES
    ):
        lines = store_hashes(
            texts.mapInArrow(
                lambda batches: _fingerprint_lines(batches, min_similarity),
                _SKETCHED_LINES_SCHEMA,
            )
        )
        groups = _find_candidate_groups(lines, max_bits, min_similarity)
        candidates = materialize(
            lookup_join(lines.drop(*SKETCH_COLUMNS), groups, "fingerprint")
        )
        unique_lines = materialize(
            candidates.groupBy("fingerprint", "digest", "size", "group")
            .agg(F.min(position).alias("first"), count("*").alias("uses"))
            .withColumn("node", monotonically_increasing_id())
        )
        members = unique_lines.filter(col("group").isNotNull())
        roots = find_verified_components(
            members.select("group", "node", "size", (-col("uses")).alias("oddness")),
            store(_with_text(members, texts)),
            lambda table: _build_similarity_matcher(table, min_similarity),
            _TILE_BYTES,
            by_pairs=True,
        )
        labeled = members.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        canonical = labeled.groupBy("root").agg(F.min("first").alias("keeper"))
        near_duplicates = (
            lookup_join(labeled, canonical, "root")
            .filter("first != keeper")
            .select("first.*")
        )
        repeated = unique_lines.filter("uses > 1").select(
            "fingerprint", "digest", "first"
        )
        occurrences = lookup_join(candidates, repeated, ["fingerprint", "digest"])
        duplicates = near_duplicates.unionByName(
            occurrences.filter(position != col("first")).select(*KEY, "line")
        )
        removed = persist(
            duplicates.groupBy(*KEY).agg(sort_array(collect_set("line")).alias("lines"))
        )

    return attach(
        docs,
        removed,
        lambda row: {
            "text": when(row.isNull(), col("text")).otherwise(
                _text_without_lines(row["lines"])
            ),
            "removed_lines": coalesce(row["lines"], array()),
        },
    )


def block_masks(n_fingerprints: int, max_bits: int) -> np.ndarray:
    """Return masks wide enough to keep buckets small; any ``max_bits`` bits fall outside some mask."""
    n_blocks = max_bits + 1
    while (
        _PLANNED_BUCKET * 2 ** (64 * (n_blocks - max_bits) / n_blocks) < n_fingerprints
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return np.array(
        [sum(selected) for selected in combinations(blocks, n_blocks - max_bits)],
        np.uint64,
    )


def _fingerprint_lines(
    batches: Iterable[pa.RecordBatch], min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Fingerprint lines that have words. A batch's first row holds its unique lines' ``sketches``."""
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        n_lines = pc.list_value_length(doc_lines).to_numpy()
        lines = doc_lines.flatten()
        positions = batch.select(KEY).take(lengths_to_row_indices(n_lines))
        positions = positions.append_column(
            "line", pa.array(concat_ranges(0, n_lines), pa.int32())
        )
        parts, normalized = [], []
        for rows in slice_by_text_size(lines, 1 << 18):
            words = plain_words(lines[rows])
            if len(words.starts):
                nonempty = positions[rows].filter(words.counts > 0)
                columns = dict(zip(nonempty.column_names, nonempty)) | _describe(words)
                parts.append(pa.record_batch(columns))
                normalized += _normalize_lines(words)
        if parts:
            table = pa.Table.from_batches(parts).combine_chunks()
            fingerprints = table["fingerprint"].to_numpy()
            unique_indices, _ = group(
                (fingerprints ^ table["digest"].to_numpy()).view(np.uint64)
            )
            unique_indices.sort()
            unique_lines = [normalized[i] for i in unique_indices.tolist()]
            null_padding = pa.nulls(len(table) - 1, pa.binary())
            for name, block in sketches(
                fingerprints[unique_indices], unique_lines, min_similarity
            ).items():
                table = table.append_column(
                    name, pa.concat_arrays([pa.array([block]), null_padding])
                )
            yield from table.to_batches()


def _normalize_lines(words: Words) -> list[str]:
    """Join each line's words with single spaces, skipping lines without words."""
    line_offsets = lengths_to_offsets(words.counts[words.counts > 0])
    has_next_word = np.ones(len(words.ends), bool)
    marked = words.data.copy()
    has_next_word[line_offsets[1:] - 1] = False
    marked[words.ends[has_next_word]] = 0
    data = marked.tobytes().translate(bytes.maketrans(b"\0", b" "), b" ")
    byte_offsets = lengths_to_offsets(words.ends - words.starts + has_next_word)
    spans = pairwise(byte_offsets[line_offsets].tolist())
    return [data[start:end].decode(errors="replace") for start, end in spans]


def _describe(words: Words) -> dict[str, np.ndarray]:
    """Compute the SimHash, order-sensitive digest and normalized size of each line with words."""
    hashes = words.hashes()
    lengths = words.ends - words.starts
    counts = words.counts[words.counts > 0]
    line_starts = lengths_to_offsets(counts)[:-1]
    positional_hashes = mix64(
        hashes + concat_ranges(0, counts).view(np.uint64) * HASH_MULTIPLIER
    )
    return {
        "fingerprint": compute_simhashes(hashes, lengths, counts).view(np.int64),
        "digest": np.add.reduceat(positional_hashes, line_starts).view(np.int64),
        "size": np.add.reduceat(lengths, line_starts) + counts,
    }


def _find_candidate_groups(
    lines: DataFrame, max_bits: int, min_similarity: float
) -> DataFrame:
    """Find fingerprints with repeats or near matches. ``group`` is null for exact duplicates only."""
    fingerprints, metrics = materialize_measuring(
        lines.groupBy("fingerprint").agg(
            (count("*") > 1).alias("repeats"),
            (F.min("digest") < F.max("digest")).alias("varies"),
        ),
        n_prints=count("*"),
    )
    minhash_links = sketch_links(lines, metrics["n_prints"], min_similarity)
    masks = block_masks(metrics["n_prints"], max_bits)
    n_shards = metrics["n_prints"] * len(masks) // _SHARD_RECORDS + 1

    def compute_buckets(records: np.ndarray) -> np.ndarray:
        table_ids = records["table"].astype(np.intp)
        return mix64(
            (records["fingerprint"] & masks[table_ids]) + mix64(masks)[table_ids]
        )

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(masks) * len(batch), _RECORD_DTYPE)
            records["fingerprint"] = np.tile(
                batch["fingerprint"].to_numpy(), len(masks)
            )
            records["table"] = np.repeat(
                np.arange(len(masks), dtype=np.int16), len(batch)
            )
            yield build_shard_rows(compute_buckets(records), n_shards, records)

    def link_shard(rows):
        records = decode_shard_records(rows, _RECORD_DTYPE)
        return pa.table(
            _link_near_fingerprints(
                records["fingerprint"].copy(), compute_buckets(records), max_bits
            )
        )

    shards = (
        fingerprints.select("fingerprint")
        .mapInArrow(shard_batches, SHARD_SCHEMA)
        .groupBy("shard")
    )
    roots = connected_components(
        shards.applyInArrow(link_shard, "node long, root long").unionByName(
            minhash_links
        )
    )
    repeated = fingerprints.filter("repeats").selectExpr(
        "fingerprint", "if(varies, fingerprint, NULL)"
    )
    near_matches = roots.select(
        explode(array("node", "root")).alias("fingerprint"), "root"
    )
    return (
        near_matches.union(repeated)
        .groupBy("fingerprint")
        .agg(F.min("root").alias("group"))
    )


def _link_near_fingerprints(
    fingerprints: np.ndarray, buckets: np.ndarray, max_bits: int
) -> dict[str, np.ndarray]:
    """Return star graphs connecting each bucket's fingerprints within ``max_bits`` of each other.

    A bucket far above the target size is a cluster of near-duplicates. All its members are linked
    without comparison and left to verification, which can spread the work over many tasks.
    """
    order, buckets = sort_hashes(buckets)
    hashes, (starts, sizes) = fingerprints[order], find_runs(buckets)
    n_following = np.repeat(starts + sizes - 1, sizes) - np.arange(len(hashes))
    is_oversized = np.repeat(sizes > _CROWDED_BUCKET, sizes)
    chained = np.flatnonzero(is_oversized & (n_following > 0))
    pairs = [np.stack((hashes[chained], hashes[chained + 1]))]
    n_following[is_oversized], offset = 0, 1
    # Slicing is faster than fancy indexing while many fingerprints have a candidate at this offset.
    while offset < 32 and 8 * np.count_nonzero(
        in_bucket := n_following >= offset
    ) > len(hashes):
        matches = np.flatnonzero(
            in_bucket[:-offset]
            & _within_hamming_distance(hashes[:-offset], hashes[offset:], max_bits)
        )
        pairs.append(np.stack((hashes[matches], hashes[matches + offset])))
        offset += 1
    active = np.flatnonzero(n_following >= offset)
    while len(active := active[n_following[active] >= offset]):
        matches = active[
            _within_hamming_distance(hashes[active], hashes[offset:][active], max_bits)
        ]
        pairs.append(np.stack((hashes[matches], hashes[matches + offset])))
        offset += 1
        if offset % 32 == 0:
            pairs = [np.stack(list(contract_to_stars(*np.hstack(pairs)).values()))]
    return contract_to_stars(*np.hstack(pairs).view(np.int64))


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, max_bits: int
) -> np.ndarray:
    return np.bitwise_count(left ^ right) <= max_bits


def _with_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(node, text)``, read from the first occurrence of each unique line."""
    lines_by_doc = members.groupBy("first.doc", "first.variant").agg(
        collect_list(struct("node", "first.line")).alias("wanted")
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("text", lines[entry["line"]])
        )

    candidate_docs, _ = split_by_bloom_filter(
        texts, {"doc": members.select("first.doc")}
    )
    extracted = lookup_join(candidate_docs, lines_by_doc, KEY).select(
        inline(let(split("text", "\n"), extract_lines))
    )
    return extracted.drop("line").distinct()


def _build_similarity_matcher(
    table: pa.Table, min_similarity: float
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    lines = TextBatch(_normalize_lines(plain_words(table["text"].combine_chunks())))
    max_edits = ((1 - min_similarity) * lines.lengths + 1e-9).astype(np.int32)
    return lambda left, right: lines.within_edits(
        left, right, np.maximum(max_edits[left], max_edits[right])
    )


def _text_without_lines(removed: Column) -> Column:
    """Return the text without the lines at the ``removed`` indices, which must be ascending."""

    def drop_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(removed, -1)
        upper_bounds = array_append(removed, size(lines))
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda a, b: F.slice(lines, a + 2, b - a - 1),
            )
        )

    return array_join(let(split("text", "\n"), drop_lines), "\n")
