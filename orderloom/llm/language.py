"""Identify the language of texts with a convolutional network over their UTF-8 bytes.

Each text is split into fixed-length windows, all of which are classified in batches. The window
probabilities are averaged, weighted by letter count, so the score also estimates the fraction of
the text that is in the predicted language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, when

from orderloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from orderloom.llm.convnet import ConvNet, Minibatch
from orderloom.llm.corpus import document_key, with_fields
from orderloom.llm.training import training_sample
from orderloom.llm.words import slice_by_text_size, to_utf8_buffers

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    network: ConvNet
    languages: list[str]
    window: int


def fit(
    docs: DataFrame,
    *,
    max_docs: int = 8_000,
    max_bytes: int = 16 << 20,
    window: int = 128,
    widths: Sequence[int] = (1, 2, 3, 5),
    filters_per_width: int = 12,
    dimensions: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most ``max_docs`` documents and ``max_bytes`` of text, labelled by ``lang``.

    Rows with a null language or no letters are ignored. Languages are sampled uniformly, and some
    training windows are truncated to resemble the last window of a text at inference time. The
    defaults suit a few languages; increase ``filters_per_width`` and ``steps`` for dozens.
    """
    labelled_df = docs.filter(_has_letter()).select(
        *document_key(),
        col("lang").alias("label"),
        octet_length("text").alias("n_bytes"),
    )
    sample = training_sample(docs, labelled_df, max_docs, max_bytes, seed).sort_by(
        "label"
    )
    languages, n_texts = np.unique(sample["label"].to_pylist(), return_counts=True)
    data, offsets = to_utf8_buffers(pc.utf8_lower(sample["text"]))
    class_offsets = lengths_to_offsets(n_texts)

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(size=(256, dimensions))
    embeddings[0] = 0
    network = ConvNet.untrained(
        embeddings, widths, filters_per_width, len(languages), rng
    )

    def sample_minibatch() -> Minibatch:
        classes = rng.integers(len(languages), size=64)
        rows = rng.integers(class_offsets[classes], class_offsets[classes + 1])
        text_sizes = offsets[rows + 1] - offsets[rows]
        lengths = np.minimum(
            text_sizes, rng.integers(4, window * 3 // 2, len(rows)).clip(max=window)
        )
        starts = offsets[rows] + rng.integers(text_sizes - lengths + 1)
        return data[concat_ranges(starts, lengths), None], lengths, classes

    if len(languages):
        network.fit(sample_minibatch, steps, rate=0.02, embedding_rate=1.0)
    return LanguageModel(network, languages.tolist(), window)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, based only on the row's text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties go to the first language in code point order.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for rows in slice_by_text_size(texts) if model.languages else ():
            language_scores = _predict_language_scores(texts[rows], model)
            labels[rows] = np.take(model.languages, language_scores.argmax(axis=1))
            scores[rows] = language_scores.max(axis=1).clip(max=1)
        labels[scores == 0] = UNDETERMINED
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return with_fields(docs, predict_language(when(_has_letter(), col("text"))))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language_scores(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return scores of shape ``(n_texts, n_languages)``, all zero for a text without letters."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    n_windows = -(-np.diff(offsets) // model.window)
    text_idx = lengths_to_row_indices(n_windows)
    starts = offsets[text_idx] + concat_ranges(0, n_windows) * model.window
    probabilities = model.network.probabilities(
        data[:, None], np.diff(starts, append=len(data))
    )
    letter_counts = np.add.reduceat(data >= ord("a"), starts, dtype=np.int32)
    weighted_sums = np.zeros((len(texts), len(model.languages)))
    np.add.at(weighted_sums, text_idx, probabilities * letter_counts[:, None])
    return weighted_sums / np.maximum(weighted_sums.sum(axis=1, keepdims=True), 0.5)
