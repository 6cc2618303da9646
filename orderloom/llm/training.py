"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from orderloom.llm.corpus import KEY, document_key, text_or_empty
from orderloom.operators.joins import lookup_join


def training_sample(
    docs: DataFrame, labelled_df: DataFrame, max_docs: int, max_bytes: int, seed: int
) -> pa.RecordBatch:
    """Sample ``(text, label)`` for up to ``max_docs`` whole documents and ``max_bytes`` in total.

    ``labelled_df`` has the document key, the ``label`` and the text's ``n_bytes``. Documents are
    ranked by a seeded hash of their key, scaled by class size, and the lowest values are selected.
    This roughly balances the classes, and only the selected texts are read again. Conflicting
    labels resolve to the maximum. Texts larger than an eighth of ``max_bytes`` are excluded.
    """
    eligible_df = labelled_df.filter(
        col("label").isNotNull() & (col("n_bytes") * 8 <= max_bytes)
    )
    examples = eligible_df.groupBy(*KEY, "n_bytes").agg(F.max("label").alias("label"))
    uniform_hash = xxhash64(*KEY, lit(seed)) / 2.0**64 + 0.5
    selected = (
        lookup_join(examples, examples.groupBy("label").count(), "label")
        .orderBy(uniform_hash * col("count"), *KEY)
        .limit(max_docs)
        .toArrow()
    )
    selected = selected.filter(
        np.cumsum(selected["n_bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    selected_df = broadcast(
        docs.sparkSession.createDataFrame(selected.select([*KEY, "label"]))
    )
    texts = (
        docs.select(*document_key(), text_or_empty().alias("text"))
        .join(selected_df, KEY)
        .distinct()
    )
    sample = _collect_record_batch(texts.orderBy(KEY).drop(*KEY))
    pa.default_memory_pool().release_unused()
    return sample


def _collect_record_batch(df: DataFrame) -> pa.RecordBatch:
    table = df.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table], table.column_names
    )
