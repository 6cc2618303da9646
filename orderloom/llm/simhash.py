"""SimHash fingerprints that preserve similarity even for short lines.

Each bit is the sign of a random projection of a line's distinct words (Charikar, 2002). With
equal-magnitude votes, replacing one of n words flips a fraction of bits proportional to 1/sqrt(n),
so a one-word edit usually puts a sentence beyond the match threshold. Heavy-tailed magnitudes (Li,
Samorodnitsky and Hopcroft, 2013) let a few words dominate each bit, so the fraction scales as 1/n.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from orderloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
)

_VOTE_TABLE_SIZE = 1 << 12
# The sum of 8 votes, each with magnitude <= 1024 ** 2 and weight <= 15 ** 2, fits in an int32.
_VOTE_GROUP_SIZE = 8
_VOTE_MAGNITUDES = 1024
_GROUPS_PER_BATCH = 128
_LANE_LOW_BITS = 0x0001_0001_0001_0001


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute each line's SimHash by a per-bit weighted majority vote of its distinct words.

    Ties give 0. A word's influence is proportional to its weight, capped at 15. Supports at most
    65,536 lines, each with at least one word. Sums are exact, so a fingerprint does not depend on
    the other lines in the batch.
    """
    line_ids = lengths_to_row_indices(counts).view(np.uint64)
    votes = np.sort(
        line_ids << 48 | hashes >> 20 << 4 | np.minimum(weights, 15).astype(np.uint64)
    )
    votes = votes[run_start_mask(votes)]
    _, n_votes = find_runs(votes >> 48)
    group_offsets = lengths_to_offsets(-(-n_votes // _VOTE_GROUP_SIZE))
    padded_votes = np.zeros(group_offsets[-1] * _VOTE_GROUP_SIZE, np.uint64)
    padded_votes[concat_ranges(group_offsets[:-1] * _VOTE_GROUP_SIZE, n_votes)] = votes
    group_sums = _sum_group_votes(padded_votes.reshape(-1, _VOTE_GROUP_SIZE))
    n_groups = np.diff(group_offsets)
    bits = np.empty((len(counts), 64), bool)
    for size in np.flatnonzero(np.bincount(n_groups)).tolist():
        lines = np.flatnonzero(n_groups == size)
        partial_sums = group_sums.take(
            group_offsets[lines] + np.arange(size)[:, None], axis=0
        )
        bits[lines] = partial_sums.sum(axis=0, dtype=np.int64) > 0
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _sum_group_votes(groups: np.ndarray) -> np.ndarray:
    """Return 64 per-bit sums for each group; each 16-bit hash lane selects a vote table row."""
    votes = np.ascontiguousarray(groups.T)
    indices = mix64(votes << 16) & (_VOTE_TABLE_SIZE - 1) * _LANE_LOW_BITS
    weights = np.square(votes.astype(np.int32) & 15)
    indices = indices[..., None].view(np.uint16)
    sums = np.empty((len(groups), 64), np.int32)
    for start in range(0, len(groups), _GROUPS_PER_BATCH):
        rows = slice(start, start + _GROUPS_PER_BATCH)
        bit_votes = (
            _build_vote_table()
            .take(indices[:, rows], axis=0)
            .reshape(_VOTE_GROUP_SIZE, -1, 64)
        )
        np.einsum("st,stb->tb", weights[:, rows], bit_votes, out=sums[rows])
    return sums


@cache
def _build_vote_table() -> np.ndarray:
    """Build a lookup table of votes with random signs and inverse-square magnitudes.

    Each row holds 16 votes. The table is small enough to stay in the CPU cache.
    """
    random_bits = mix64(np.arange(1, 16 * _VOTE_TABLE_SIZE + 1)).reshape(
        _VOTE_TABLE_SIZE, 16
    )
    magnitudes = (
        _VOTE_MAGNITUDES**2
        // ((random_bits % _VOTE_MAGNITUDES).astype(np.int32) + 1) ** 2
    )
    return np.where(random_bits >> 63, magnitudes, -magnitudes)
