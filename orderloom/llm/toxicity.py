"""Score texts for toxicity with a convolutional network over hashed words.

A word's embedding is the sum of three hash bucket embeddings: two for the word, so that a single
collision cannot make two words identical, and one for its stem, to generalize to unseen
inflections. Max pooling lets a single phrase determine the score regardless of text length. The
score depends only on the text; the rejection threshold is calibrated per language.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
)

from orderloom.llm.arrays import lengths_to_row_indices, run_start_mask
from orderloom.llm.convnet import ConvNet, Minibatch
from orderloom.llm.corpus import document_key, temp_column_name
from orderloom.llm.training import training_sample
from orderloom.llm.words import plain_words, slice_by_text_size
from orderloom.operators.joins import lookup_join
from orderloom.runtime.scratch import materialize

_N_HASH_BUCKETS = 1 << 20
_DIMENSIONS = 6
_STEM_BYTES = 4
_THRESHOLD_STEPS = 100


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs: int = 10_000,
    max_bytes: int = 24 << 20,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> ConvNet:
    """Train on a labelled sample of at most ``max_docs`` documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored, and
    conflicting labels resolve to toxic. If either class is missing from the sample, training is
    skipped and the model scores every text near 0.
    """
    sizes_df = docs.select(
        "doc_id", *document_key(), octet_length("text").alias("n_bytes")
    )
    labelled_df = lookup_join(
        sizes_df.fillna({"n_bytes": 0}), _aggregate_labels(labels), "doc_id"
    )
    sample = training_sample(docs, labelled_df, max_docs, max_bytes, seed)
    targets = sample["label"].to_numpy()

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_N_HASH_BUCKETS + 1, _DIMENSIONS), np.float32)
    model = ConvNet.untrained(embeddings, widths, filters_per_width, 2, rng)
    model.output_bias[:] = 2, -2
    if len(set(targets)) < 2:
        return model

    doc_freqs = np.zeros((2, _N_HASH_BUCKETS + 1), np.float32)
    for rows in slice_by_text_size(sample["text"]):
        bucket_ids, lengths = _encode(sample["text"][rows])
        doc_buckets = np.sort(
            (lengths_to_row_indices(lengths)[:, None] << 32 | bucket_ids).ravel()
        )
        doc_buckets = doc_buckets[run_start_mask(doc_buckets)]
        np.add.at(
            doc_freqs,
            (targets[rows][doc_buckets >> 32], doc_buckets & 0xFFFFFFFF),
            np.float32(1),
        )
    # Max pooling passes gradients only to the top activations, which random initialization rarely
    # puts on informative words. Initialize one filter per width to detect words linked to toxicity.
    model.embeddings[:, 0] = _toxicity_evidence(doc_freqs)
    for filter_index in range(0, len(model.filters), filters_per_width):
        model.filters[filter_index] = 0
        model.filters[filter_index, ::_DIMENSIONS] = model.reach[
            filter_index, ::_DIMENSIONS
        ]
        model.output[filter_index] = -0.3, 0.3

    class_indices = [np.flatnonzero(targets == label) for label in (0, 1)]

    def sample_minibatch() -> Minibatch:
        rows = np.concatenate(
            (rng.choice(class_indices[0], 24), rng.choice(class_indices[1], 8))
        )
        return *_encode(sample["text"].take(rows)), targets[rows]

    model.fit(sample_minibatch, steps, rate=0.02, embedding_rate=0.3)
    return model


def with_score(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1; texts without words all get the same low score."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        network = ConvNet(**broadcast_params.value)
        scores = np.empty(len(texts))
        for rows in slice_by_text_size(texts):
            scores[rows] = network.probabilities(*_encode(texts[rows]))[:, 1]
        return pa.array(scores)

    # Mark the UDF nondeterministic so Spark does not inline it into each filter on the score.
    # Every copy would need another Python worker with its own model.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def calibrate(
    scored_df: DataFrame, labels: DataFrame, regularization: float = 10.0
) -> DataFrame:
    """Return the ``(lang, threshold)`` that minimizes misclassifications, in steps of 0.01.

    Uses all labelled rows. Thresholds are penalized by ``regularization`` errors per unit of
    distance from 0.5, so languages with few labels stay near it. Null ``lang`` is its own group.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        lookup_join(
            scored_df.select("doc_id", "lang", score_bin),
            _aggregate_labels(labels),
            "doc_id",
        )
        .groupBy("lang", "step", "label")
        .count()
    )
    is_misclassified = (col("step") >= col("cut")) != (col("label") == 1)
    errors_df = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(F.sum(is_misclassified.cast("int") * col("count")).alias("mistakes"))
    )
    cost = col("mistakes") + regularization * F.abs(col("threshold") - 0.5)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(cost, desc("threshold"))
    )
    return (
        errors_df.withColumn("place", rank)
        .filter("place = 1")
        .select("lang", "threshold")
    )


def with_decision(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` (default 0.5) and a ``rejected`` flag."""
    lookup_col = temp_column_name()
    lookup_df = thresholds.select(struct("lang", "threshold").alias(lookup_col))
    threshold = coalesce(col(lookup_col)["threshold"], lit(0.5))
    return (
        scored_df.join(
            lookup_df, col("lang").eqNullSafe(col(lookup_col)["lang"]), "left"
        )
        .withColumns({"threshold": threshold, "rejected": col("score") >= threshold})
        .drop(lookup_col)
    )


def without_toxic(docs: DataFrame, labels: DataFrame, model: ConvNet) -> DataFrame:
    """Return the rows that score below their language's threshold, calibrated on ``labels``."""
    labelled_df = docs.select("doc_id", "lang", "text").join(
        labels.select("doc_id"), "doc_id", "semi"
    )
    thresholds = materialize(calibrate(with_score(labelled_df, model), labels))
    nested_df = docs.select(struct("*").alias("row"), "lang", "text")
    return (
        with_decision(with_score(nested_df, model), thresholds)
        .filter("NOT rejected")
        .select("row.*")
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_df.groupBy("doc_id").agg(
        F.max(col("toxic") != 0).cast("int").alias("label")
    )


def _encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = plain_words(texts)
    word_hashes = words.hashes()
    hashes = np.stack(
        (word_hashes, word_hashes >> 32, ~words.hashes(_STEM_BYTES)), axis=1
    )
    return (hashes.astype(np.int32) & (_N_HASH_BUCKETS - 1)) + 1, words.counts


def _toxicity_evidence(doc_freqs: np.ndarray) -> np.ndarray:
    """Score each hash bucket from 0 to 1 by how far its toxic document rate exceeds the base rate.

    Uses the Wilson lower bound at three standard errors (z = 3) to suppress rare words.
    """
    base_rate = doc_freqs[1].sum() / max(doc_freqs.sum(), 1)
    totals = np.maximum(doc_freqs.sum(axis=0), 1)
    lower_bound = (
        doc_freqs[1] + 4.5 - 3 * np.sqrt(doc_freqs[0] * doc_freqs[1] / totals + 2.25)
    ) / (totals + 9)
    return np.sqrt(np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 1e-6))
