"""Tokenize and hash batches of Arrow strings without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    HASH_MULTIPLIER,
    uint64_windows,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    mix64,
)

_ALL_BYTES = bytes(range(256))
_WHITESPACE_TO_SPACE = bytes(
    32 if chr(b) in string.whitespace else b for b in _ALL_BYTES.lower()
)
_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in _ALL_BYTES
)
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte offsets into normalized UTF-8 ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Number of words in each text.
    counts: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncated to ``max_bytes``."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        chunks = uint64_windows(self.data)
        sums = chunks[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        tail_offsets = 8 * concat_ranges(1, n_tail_chunks)
        word_indices = np.repeat(long_words, n_tail_chunks)
        tails = chunks[self.starts[word_indices] + tail_offsets]
        tails &= _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - tail_offsets, 8)]
        tails = mix64(tails + tail_offsets.view(np.uint64) * HASH_MULTIPLIER)
        sums[long_words] += np.add.reduceat(
            tails, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(sums + lengths.view(np.uint64) * HASH_MULTIPLIER)


def spaced_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only A to Z."""
    data, offsets = to_utf8_buffers(texts)
    return _split_words(_translate(data, _WHITESPACE_TO_SPACE), offsets)


def plain_words(texts: pa.Array) -> Words:
    """Lowercase the texts and tokenize on whitespace and punctuation."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    data = _translate(data, _NON_ALNUM_TO_SPACE)
    # The Latin-1, general and CJK punctuation blocks start with C2, E2 80 and E3 80 in UTF-8.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data[:-1] | 1) == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    data.put(
        np.concatenate(
            (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
        ),
        32,
        mode="clip",
    )
    return _split_words(data, offsets)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array; nulls become empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_text_size(texts: pa.Array, target_bytes: int = 1 << 19) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` to limit memory use; texts are never split."""
    return slice_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 16, target_bytes
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_text_size`` to its ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_by_text_size(batch["text"], target_bytes)
        )


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    is_word_byte = data != 32
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))
