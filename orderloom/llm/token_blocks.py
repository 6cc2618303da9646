"""Materialize a corpus as blocks of token ids for operators that make multiple passes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from orderloom.llm.arrays import group, mix64
from orderloom.llm.parcels import PARCEL_SCHEMA, Columns, Router, pack, parcel_rows
from orderloom.llm.words import Words, split_batches_by_text_size, slice_by_text_size
from orderloom.llm.workspace import store

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenBlocks:
    #: One serialized block per row: a ``vocabulary`` of word hashes, ``tokens`` as indices into it,
    #: and each text's token count (``lengths``), unique ``row`` id and other columns.
    parcels: DataFrame
    route: Router
    n_texts: int
    n_tokens: int


def tokenize(texts: DataFrame, tokenizer: Callable[[pa.Array], Words]) -> TokenBlocks:
    """Tokenize and store whole texts in blocks with their other columns, which must be non-null.

    Blocks and row ids depend on input partitioning and order, so they are materialized once.
    """

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, BLOCK_BYTES):
            chunks = (
                tokenizer(batch["text"][rows])
                for rows in slice_by_text_size(batch["text"])
            )
            hashes, lengths = map(
                np.concatenate, zip(*((w.hashes(), w.counts) for w in chunks))
            )
            unique_indices, tokens = group(hashes)
            metadata = batch.drop_columns("text")
            block = {
                n: metadata[n].to_numpy(zero_copy_only=False)
                for n in metadata.column_names
            }
            block |= {
                "vocabulary": hashes[unique_indices],
                "tokens": tokens,
                "lengths": lengths,
            }
            address = mix64(block["row"][:1]).view(np.int64)[0]
            yield block_row(address, block, n_texts=len(lengths), n_tokens=len(tokens))

    indexed_df = texts.withColumn("row", monotonically_increasing_id())
    blocks_df = store(
        indexed_df.mapInArrow(
            to_blocks, f"{PARCEL_SCHEMA}, n_texts long, n_tokens long"
        )
    )
    n_blocks, *totals = blocks_df.agg(
        F.count("*"), F.sum("n_texts"), F.sum("n_tokens")
    ).first()
    return TokenBlocks(
        blocks_df.select("address", "parcel"),
        Router(n_blocks),
        *(n or 0 for n in totals),
    )


def block_row(address: int, block: Columns, **counts: int) -> pa.RecordBatch:
    """Serialize a block as one ``PARCEL_SCHEMA`` row, with ``counts`` appended as columns."""
    row = parcel_rows([address], [pack(block)])
    for name, count in counts.items():
        row = row.append_column(name, pa.array([count], pa.int64()))
    return row
