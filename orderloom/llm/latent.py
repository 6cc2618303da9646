"""Latent semantic analysis of short passages, using a randomized SVD of their TF-IDF matrix.

The matrix A has one row per corpus passage and one column per hashed word, and is never
materialized. Following Halko, Martinsson and Tropp (2011), one pass multiplies its transpose by a
sparse random matrix to find a basis Q for its rows, and a second pass sums the small Gram matrix of
A Q, whose eigenvectors rotate Q into singular vectors. Each task's output has a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from orderloom.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from orderloom.llm.parcels import PARCEL_SCHEMA, pack, parcel_rows, unpack
from orderloom.llm.words import split_batches_by_text_size, plain_words

N_FEATURES = 1 << 16
PASSAGE_WORDS = 32
_SIGNS_PER_PASSAGE = 4
_OVERSAMPLING = 16
_FAN_IN = 64


@dataclass(frozen=True)
class LatentSpace:
    idf: np.ndarray
    singular_values: np.ndarray
    #: Each feature's row of the right singular vectors, scaled so its norm equals its IDF, plus a
    #: final zero row for padding. Without scaling, the most frequent words would dominate.
    word_vectors: np.ndarray


def fit(texts: DataFrame, dimensions: int = 128, seed: int = 0) -> LatentSpace:
    """Fit a space of at most ``dimensions`` to the passages of ``texts`` (doc, variant, text).

    Power iterations are deliberately omitted: they would bias the space towards the most frequent
    words, while the rarer words are what distinguish passages.
    """
    idf, basis = _weighted_basis(texts, dimensions + _OVERSAMPLING, seed)
    if not basis.size:
        return LatentSpace(idf, np.zeros(0), basis)

    basis_bc = texts.sparkSession.sparkContext.broadcast(basis)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        yield basis_bc.value[:0]
        for batch in split_batches_by_text_size(batches):
            words = plain_words(batch["text"])
            passages = chunk_features(
                hashes_to_features(words.hashes()), words.counts, PASSAGE_WORDS
            )
            yield embed(passages, basis_bc.value)

    gram = sum_over_tasks(
        texts, lambda batches: _gram_matrix(project(batches)), basis.shape[1:] * 2
    )
    basis_bc.destroy()
    eigenvalues, eigenvectors = _eigendecompose(gram.astype(np.float64))
    word_vectors = l2_normalize(basis @ eigenvectors[:, :dimensions].astype(np.float32))
    word_vectors *= idf[:, None]
    return LatentSpace(idf, np.sqrt(eigenvalues[:dimensions]), word_vectors)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return vectors / np.sqrt(np.maximum(np.vecdot(vectors, vectors), 1e-30))[:, None]


def hashes_to_features(hashes: np.ndarray) -> np.ndarray:
    return (hashes & N_FEATURES - 1).astype(np.int32)


def chunk_features(features: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Split each text's features into rows of ``size``, padding its last row with ``N_FEATURES``."""
    offsets = lengths_to_offsets(-(-counts // size)) * size
    chunks = np.full(offsets[-1], N_FEATURES, np.int32)
    chunks[concat_ranges(offsets[:-1], counts)] = features
    return chunks.reshape(-1, size)


def embed(chunks: np.ndarray, word_vectors: np.ndarray) -> np.ndarray:
    """Embed each chunk as the sum of its word vectors."""
    vectors = np.empty((len(chunks), word_vectors.shape[1]), np.float32)
    batch_size = 2048 // chunks.shape[1]
    for start in range(0, len(chunks), batch_size):
        rows = slice(start, start + batch_size)
        word_vectors.take(chunks[rows].T, axis=0).sum(axis=0, out=vectors[rows])
    return vectors


def sum_over_tasks(
    rows: DataFrame,
    compute_partial: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the ``compute_partial`` matrices of all partitions using a blockwise tree aggregation."""
    n_blocks = shape[0] * shape[1] // (1 << 17) + 1

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.array_split(compute_partial(batches).ravel(), n_blocks)
        yield parcel_rows(range(n_blocks), [pack({"sums": block}) for block in blocks])

    def sum_blocks(table):
        total = sum(
            unpack(p.as_py())["sums"].astype(np.float64) for p in table["parcel"]
        )
        summed = parcel_rows(
            [table["address"][0].as_py()], [pack({"sums": total.astype("f4")})]
        )
        return pa.Table.from_batches([summed]).append_column("task", table["task"][:1])

    partials_df = rows.mapInArrow(emit_blocks, PARCEL_SCHEMA).withColumn(
        "task", spark_partition_id()
    )
    n_partials = rows.rdd.getNumPartitions()
    while n_partials > 1:
        grouped = partials_df.withColumn("task", expr(f"task div {_FAN_IN}")).groupBy(
            "address", "task"
        )
        partials_df = grouped.applyInArrow(sum_blocks, f"{PARCEL_SCHEMA}, task long")
        n_partials = -(-n_partials // _FAN_IN)
    total = np.zeros(shape, np.float32)
    block_views = np.array_split(total.ravel(), n_blocks)
    for row in partials_df.collect():
        block_views[row.address] += unpack(bytes(row.parcel))["sums"]
    return total


def _weighted_basis(
    texts: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's IDF and the basis Q with its rows scaled by IDF."""
    width = -(-size // _SIGNS_PER_PASSAGE) * _SIGNS_PER_PASSAGE
    sums = sum_over_tasks(
        texts, lambda b: _sketch(b, width, seed), (N_FEATURES + 1, width + 1)
    )
    idf = 1 + np.log((1 + sums[-1, -1]) / (1 + sums[:, -1]))
    sketch = sums[:, :-1]
    sketch *= idf[:, None]
    eigenvalues, eigenvectors = _eigendecompose(
        _gram_matrix(np.array_split(sketch, 64))
    )
    basis = sketch @ (eigenvectors / np.sqrt(eigenvalues)).astype(np.float32)
    basis *= idf[:, None]
    return idf, basis


def _sketch(batches: Iterable[pa.RecordBatch], width: int, seed: int) -> np.ndarray:
    """Sketch the term counts with a sparse random sign projection.

    The last column holds each feature's passage frequency; the last row holds the passage count.
    """
    sums = np.zeros((N_FEATURES + 1, width + 1), np.int32)
    band_width = width // _SIGNS_PER_PASSAGE
    for batch in split_batches_by_text_size(batches):
        words = plain_words(batch["text"])
        passages = chunk_features(
            hashes_to_features(words.hashes()), words.counts, PASSAGE_WORDS
        )
        passages.sort(axis=1)
        n_passages = -(-words.counts // PASSAGE_WORDS)
        doc_hashes = mix64(batch["doc"].to_numpy() + seed) ^ mix64(
            batch["variant"].to_numpy()
        )
        passage_hashes = (
            np.repeat(doc_hashes, n_passages)
            + concat_ranges(0, n_passages).view(np.uint64) * HASH_MULTIPLIER
        )
        row_offsets = passages * (width + 1)
        for band_start in range(0, width, band_width):
            passage_hashes = mix64(passage_hashes)
            columns = band_start + (passage_hashes >> 32).view(np.int64) % band_width
            signs = np.repeat((passage_hashes & 2).astype(np.int32) - 1, PASSAGE_WORDS)
            np.add.at(sums.ravel(), (row_offsets + columns[:, None]).ravel(), signs)
        is_first_occurrence = run_start_mask(passages.ravel())
        is_first_occurrence[::PASSAGE_WORDS] = True
        sums[:-1, -1] += np.bincount(
            passages.ravel()[is_first_occurrence], minlength=N_FEATURES + 1
        )[:-1]
        sums[-1, -1] += len(passages)
    sums[-1, :-1] = 0
    return sums


def _gram_matrix(row_blocks: Iterable[np.ndarray]) -> np.ndarray:
    return sum(
        block64.T @ block64
        for block64 in (block.astype(np.float64) for block in row_blocks)
    )


def _eigendecompose(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and their eigenvectors, dropping negligible ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    significant_idx = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1]
    return eigenvalues[significant_idx], eigenvectors[:, significant_idx]
