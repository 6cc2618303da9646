"""Cluster near-duplicate documents by weighted Jaccard similarity of TF-IDF word shingles.

1. Deduplicate identical texts and compute the exact document frequency of every shingle.
2. Prune texts that cannot match. A shingle unique to one text is never in an intersection, so a
   text with too much weight on unique shingles cannot reach the threshold and needs no signature.
3. Sketch the shared shingles of the remaining texts with improved consistent weighted sampling
   (Ioffe, 2010). The collision probability of two texts is at least their TF-IDF similarity.
4. Verify candidates that collide in an LSH band by computing their exact similarity.

A large cluster of near-duplicates lowers the IDF of its own shingles, so under TF-IDF each member's
few edits outweigh the shared content. Similarity is therefore the maximum of two Jaccard measures:
one on TF-IDF weights, and one on raw counts, which additional duplicates cannot lower.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    sha2,
    struct,
    to_json,
    unhex,
)

from orderloom.llm.arrays import (
    HASH_MULTIPLIER,
    group,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_size,
    concat_ranges,
    find_runs,
    mix64,
)
from orderloom.llm.corpus import KEY, attach, document_key, text_or_empty
from orderloom.llm.linking import find_verified_components
from orderloom.llm.parcels import (
    PARCEL_SCHEMA,
    Columns,
    Router,
    map_parcels,
    sort_by_slot,
    cogroup_parcels,
    build_reply_columns,
)
from orderloom.llm.token_blocks import TokenBlocks, tokenize
from orderloom.llm.words import plain_words, to_utf8_buffers
from orderloom.llm.workspace import workspace
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import first_per_key

_VECTORS_SCHEMA = (
    "node long, digest binary, total double, shared double, size long, "
    "shingles binary, weights binary, bands array<long>, "
    "total_count double, shared_count double, counts binary"
)
# Columns per measure: a text's total weight, its total shared weight, and shared shingle weights.
_TF_IDF_COLUMNS = ("total", "shared", "weights")
_COUNT_COLUMNS = ("total_count", "shared_count", "counts")


@dataclass(frozen=True)
class Settings:
    """MinHash LSH settings. The defaults miss 1 in 14,000 pairs at the TF-IDF threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    shard_shingles: int = 1 << 20


def with_classes(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add ``class_id`` (the id of the first document in the row's class) and ``is_duplicate``.

    A class is a connected component of identical or similar texts, ignoring case and punctuation.
    A shingle's weight is count * (1 + ln((1 + texts) / (1 + document frequency))), with exact
    duplicates counted once. Candidates that reach the threshold on raw counts also match.
    A text shorter than the shingle width is a single shingle. A text without words matches only
    its exact duplicates, with null treated as empty. Rows with the same id and text count as one
    document.
    """
    return attach(
        docs,
        _assign_classes(docs, settings),
        lambda row: {name: row[name] for name in ("class_id", "is_duplicate")},
    )


def without_near_duplicates(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the first document of each class, exactly once even if its row is duplicated."""
    canonical_keys = (
        _assign_classes(docs, settings).filter("NOT is_duplicate").select(*KEY)
    )
    keyed_rows = docs.select(*document_key(), struct("*").alias("row"))
    with_tiebreaker = keyed_rows.withColumn(
        "details", to_json(col("row").dropFields("text"))
    )
    return (
        first_per_key(with_tiebreaker, KEY, "details")
        .join(canonical_keys, KEY, "semi")
        .select("row.*")
    )


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, lengths: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature per weighted set; collision rates estimate weighted Jaccard similarity."""
    signatures = np.empty((len(lengths), n_samples), np.uint64)
    offsets = lengths_to_offsets(lengths)
    for rows in slice_by_size(lengths, 1 << 14):
        batch_slice = slice(offsets[rows.start], offsets[rows.stop])
        batch_elements = elements[batch_slice]
        log_weight = np.log(weights[batch_slice], dtype=np.float32)
        indices = np.arange(len(batch_elements))
        for sample_index, seed in enumerate(mix64(np.arange(1, n_samples + 1))):
            bits = mix64(batch_elements ^ seed)
            u = (
                bits.view(np.uint16).reshape(-1, 4).T.astype(np.float32, order="C")
                + 0.5
            ) / 65536
            r, c = -np.log(u[0] * u[1]), -np.log(u[2] * u[3])
            beta = (bits * HASH_MULTIPLIER >> 40).astype(np.int32).astype(
                np.float32
            ) / (1 << 24)
            level = np.floor(log_weight / r + beta)
            cost = c * np.exp(r * (beta - level - 1))
            # Positive floats sort like their bit patterns, so packing the index into the low bits
            # lets a single min reduction return the argmin.
            packed_costs = cost.view(np.int32).astype(np.int64) << 32 | indices
            argmin = (
                np.minimum.reduceat(packed_costs, offsets[rows] - batch_slice.start)
                & 0xFFFFFFFF
            )
            selected_levels = level[argmin].astype(np.int64).view(np.uint64)
            signatures[rows, sample_index] = mix64(
                (batch_elements[argmin] ^ seed) + selected_levels
            )
    return signatures


def _assign_classes(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return the document key, ``class_id`` and ``is_duplicate`` for every document."""
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    with workspace(docs.sparkSession) as materialize:
        with workspace(docs.sparkSession) as materialize_vectors:
            texts = (
                docs.select(text_or_empty().alias("text"))
                .distinct()
                .select("text", digest)
            )
            vectors = materialize_vectors(
                _build_sketched_vectors(tokenize(texts, plain_words), settings)
            )
        bucket_members = vectors.select(
            explode("bands").alias("group"),
            "node",
            "size",
            col("total").alias("oddness"),
        )
        roots = find_verified_components(
            bucket_members,
            vectors.select("node", "shingles", *_TF_IDF_COLUMNS, *_COUNT_COLUMNS),
            lambda table: _build_similarity_matcher(table, settings.threshold),
        )
        joined = vectors.select("digest", "node").join(roots, "node", "left")
        digest_roots = joined.select(
            "digest", coalesce("root", "node").cast("string").alias("root")
        )
        doc_digests = docs.select(*document_key(), "doc_id", digest).distinct()
        class_members = materialize(
            lookup_join(doc_digests, digest_roots, "digest", "left").select(
                *KEY,
                "doc_id",
                coalesce(col("root").cast("binary"), "digest").alias("family"),
            )
        )
        canonical_docs = class_members.groupBy("family").agg(
            F.min(struct(*KEY, "doc_id")).alias("first")
        )
        return lookup_join(class_members, canonical_docs, "family").select(
            *KEY,
            col("first.doc_id").alias("class_id"),
            expr("doc != first.doc OR variant != first.variant").alias("is_duplicate"),
        )


def _build_sketched_vectors(blocks: TokenBlocks, settings: Settings) -> DataFrame:
    """Look up document frequencies from the shards, then weight and sketch each block's shingles."""
    shard_router = Router.holding(blocks.n_tokens, settings.shard_shingles)
    block_router = blocks.route
    n_texts = blocks.n_texts

    def request_frequencies(address: int, block: Columns) -> pa.RecordBatch:
        shingles, _, shingle_ids, _ = _count_shingles(block, settings.shingle_words)
        return shard_router.send(
            shard_router.address_of(shingles),
            shingle=shingles,
            texts=np.bincount(shingle_ids).astype(np.int32),
            **build_reply_columns(address, len(shingles)),
        )

    def aggregate_frequencies(_: int, requests: Columns) -> pa.RecordBatch:
        _, shingle_ids = group(requests["shingle"])
        doc_freq = np.bincount(shingle_ids, requests["texts"]).astype(np.int64)[
            shingle_ids
        ]
        return block_router.send(
            requests["sender"], slot=requests["slot"], texts=doc_freq
        )

    def sketch_block(_: int, block: Columns, replies: Columns) -> pa.RecordBatch:
        return _sketch(block, sort_by_slot(replies)["texts"], n_texts, settings)

    replies = shard_router.receive(
        map_parcels(blocks.parcels, request_frequencies),
        aggregate_frequencies,
        PARCEL_SCHEMA,
    )
    return cogroup_parcels(
        blocks.parcels.groupBy("address"),
        block_router.deliver(replies),
        sketch_block,
        _VECTORS_SCHEMA,
    )


def _count_shingles(block: Columns, width: int) -> tuple[np.ndarray, ...]:
    """Return the block's distinct shingles and parallel arrays of text id, shingle id and count."""
    lengths = block["lengths"]
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    offsets = lengths_to_offsets(padded_lengths)
    n_shingles = np.maximum(padded_lengths - width + 1, 0)
    words = np.zeros(offsets[-1] + width, np.uint64)
    words[concat_ranges(offsets[:-1], lengths)] = block["vocabulary"][block["tokens"]]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += words[shift : shift + len(hashes)]
    hashes = mix64(hashes[concat_ranges(offsets[:-1], n_shingles)])
    unique_indices, shingle_ids = group(hashes)
    pair_keys = np.sort(lengths_to_row_indices(n_shingles) << 32 | shingle_ids)
    run_starts, counts = find_runs(pair_keys)
    return (
        hashes[unique_indices],
        pair_keys[run_starts] >> 32,
        pair_keys[run_starts] & 0xFFFFFFFF,
        counts,
    )


def _sketch(
    block: Columns, doc_freq: np.ndarray, n_texts: int, settings: Settings
) -> pa.RecordBatch:
    shingles, text_ids, shingle_ids, counts = _count_shingles(
        block, settings.shingle_words
    )
    weights = (
        counts * (1 + np.log((1 + n_texts) / (1 + doc_freq)))[shingle_ids]
    ).astype(np.float32)
    is_shared = (doc_freq > 1)[shingle_ids]
    total_weight = np.bincount(text_ids, weights)
    shared_weight = np.bincount(text_ids, weights * is_shared)
    total_count = np.bincount(text_ids, counts)
    shared_count = np.bincount(text_ids, counts * is_shared)
    may_match = (total_weight > 0) & (
        (shared_weight >= settings.threshold * total_weight)
        | (shared_count >= settings.threshold * total_count)
    )
    rows = np.flatnonzero(may_match)
    entry_mask = is_shared & may_match[text_ids]
    elements = shingles[shingle_ids[entry_mask]]
    weights = weights[entry_mask]
    _, lengths = find_runs(text_ids[entry_mask])

    signatures = weighted_minhash(
        elements, weights, lengths, settings.bands * settings.band_samples
    )
    bands = signatures.reshape(len(rows), settings.bands, settings.band_samples).sum(
        axis=2
    )

    def serialize_rows(values: np.ndarray) -> pa.Array:
        parts = np.split(values, lengths_to_offsets(lengths)[1:])[:-1]
        return pa.array([part.tobytes() for part in parts], pa.binary())

    return pa.record_batch(
        {
            "node": block["row"][rows],
            "digest": pa.array(block["digest"][rows], pa.binary()),
            "total": total_weight[rows],
            "shared": shared_weight[rows],
            "size": lengths * (elements.itemsize + 2 * weights.itemsize),
            "shingles": serialize_rows(elements),
            "weights": serialize_rows(weights),
            "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            "total_count": total_count[rows],
            "shared_count": shared_count[rows],
            "counts": serialize_rows(counts[entry_mask].astype(np.float32)),
        }
    )


def _build_similarity_matcher(
    table: pa.Table, threshold: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate for weighted Jaccard similarity >= ``threshold`` on counts or TF-IDF."""
    data, offsets = to_utf8_buffers(table["shingles"].combine_chunks())
    unique_indices, shingle_ids = group(np.frombuffer(data.tobytes(), np.uint64))
    starts = offsets[:-1] // 8
    lengths = np.diff(offsets) // 8
    row_weights = np.zeros(len(unique_indices), np.float32)
    measures = [
        (
            table[total_col].to_numpy(),
            table[shared_col].to_numpy(),
            np.frombuffer(
                to_utf8_buffers(table[weights_col].combine_chunks())[0].tobytes(),
                np.float32,
            ),
        )
        for total_col, shared_col, weights_col in (_COUNT_COLUMNS, _TF_IDF_COLUMNS)
    ]

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(starts[row], starts[row] + lengths[row])
        is_match = np.zeros(len(candidates), bool)
        for total_weight, shared_weight, weights in measures:
            min_overlap = (total_weight[row] + total_weight[candidates]) * threshold / (
                1 + threshold
            ) - 1e-9
            may_match = ~is_match & (
                np.minimum(shared_weight[row], shared_weight[candidates]) >= min_overlap
            )
            if len(remaining := candidates[may_match]):
                row_weights[shingle_ids[row_slice]] = weights[row_slice]
                entries = concat_ranges(starts[remaining], lengths[remaining])
                min_weights = np.minimum(
                    row_weights.take(shingle_ids[entries]), weights[entries]
                )
                overlap = np.add.reduceat(
                    min_weights,
                    lengths_to_offsets(lengths[remaining])[:-1],
                    dtype=np.float64,
                )
                row_weights[shingle_ids[row_slice]] = 0
                is_match[may_match] = overlap >= min_overlap[may_match]
        return is_match

    return is_similar
