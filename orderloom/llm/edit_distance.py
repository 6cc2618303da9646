"""Bit-parallel and vectorized exact edit distance and longest common subsequence (LCS).

The bit-vector code uses the usual notation for Myers' algorithm: ``vp`` and ``vn`` mark positive
and negative vertical deltas in the dynamic programming (DP) table, ``hp`` marks positive
horizontal deltas, and ``d0`` marks zero diagonal deltas.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from itertools import compress
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_size,
    find_runs,
)

_ANCHOR_LENGTH = 12
_TEXT_BATCH_THRESHOLD = 3
_LONG_TEXT_LENGTH = 4096
_SHORT_HALF = 64
_PAIR_BATCH_THRESHOLD = 8
_HISTOGRAMS_PER_BATCH = 1 << 10
_CELLS_PER_BATCH = 1 << 17
_COLUMNS_AT_ONCE = 256


def within_edits(one: str, other: str, budget: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``budget``."""
    if abs(len(one) - len(other)) > budget:
        return False
    return any(bound <= budget for bound in _upper_bounds(one, other, budget))


def batch_within_edits(one: str, others: list[str], budgets: np.ndarray) -> np.ndarray:
    """Evaluate ``within_edits`` for each of ``others``, batched if there are many short texts."""
    if len(others) <= _TEXT_BATCH_THRESHOLD or len(one) > _LONG_TEXT_LENGTH:
        return np.array(
            [within_edits(one, *pair) for pair in zip(others, budgets.tolist())], bool
        )
    # Every character outside the LCS costs an edit, which gives a cheaper lower bound.
    # Trimming the same number of characters from the same end never increases the distance,
    # so checking each half first prunes most pairs at a quarter of the cost.
    lengths = np.fromiter(map(len, others), np.int64, len(others))
    max_lengths = np.maximum(lengths, len(one))
    trim = min(len(one) // 2, int(lengths.min()))
    halves = (
        [(slice(-trim), trim), (slice(trim, None), trim)] if trim >= _SHORT_HALF else []
    )
    is_match = np.ones(len(others), bool)
    for part, n_trimmed in (*halves, (slice(None), 0)):
        lanes = _Lanes(
            [other[part] for other in compress(others, is_match.tolist())], one[part]
        )
        is_match[is_match] = (
            max_lengths[is_match] - n_trimmed - lanes.common() <= budgets[is_match]
        )
        if not is_match.any():
            return is_match
    is_match[is_match] = (
        _Lanes(list(compress(others, is_match.tolist())), one).distances()
        <= budgets[is_match]
    )
    return is_match


def levenshtein(one: Sequence[Hashable], other: Sequence[Hashable]) -> int:
    """Compute the edit distance using the bit-vector algorithm of Myers (1999)."""
    symbol_masks = _places(one)
    full_mask = (1 << len(one)) - 1
    vp, vn = full_mask, 0
    for symbol in other:
        eq = symbol_masks.get(symbol, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((d0 & vp) << 1 | ~(d0 | hp)) & full_mask
        vn = d0 & hp & full_mask
    return len(other) + vp.bit_count() - vn.bit_count()


def longest_common_subsequence(
    one: Sequence[Hashable], other: Sequence[Hashable]
) -> int:
    """Compute the LCS length using the bit-vector algorithm of Crochemore et al. (2001)."""
    symbol_masks = _places(one)
    full_mask = (1 << len(one)) - 1
    unmatched = full_mask
    for symbol in other:
        matched = unmatched & symbol_masks.get(symbol, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(one) - unmatched.bit_count()


class TextBatch:
    """A batch of texts for vectorized comparison of pairs, referenced by index."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.lengths = np.fromiter(map(len, texts), np.int32, len(texts))
        slices = slice_by_size(self.lengths + 256, 1 << 17)
        self.tallies = np.vstack([_bigram_histograms(texts[rows]) for rows in slices])
        self.totals = self.tallies.sum(1, np.int32)
        padding = " " * (3 * _LONG_TEXT_LENGTH)
        codes = np.frombuffer(
            "".join([padding, *texts, padding]).encode("utf-32-le"), np.uint32
        )
        codes = codes.astype(np.min_scalar_type(codes.max() + 1)) + 1
        self.windows = sliding_window_view(codes, _LONG_TEXT_LENGTH)
        self.starts = lengths_to_offsets(self.lengths)[:-1] + len(padding)

    def within_edits(
        self, left: np.ndarray, right: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's edit distance is within its budget."""
        left_lengths = self.lengths[left]
        right_lengths = self.lengths[right]
        max_lengths = np.maximum(left_lengths, right_lengths)
        is_match = max_lengths <= budgets
        candidates = np.flatnonzero(
            ~is_match & (np.abs(left_lengths - right_lengths) <= budgets)
        )
        length_buckets = np.frexp(max_lengths[candidates] + 1)[1]
        for bucket in np.flatnonzero(np.bincount(length_buckets)):
            pairs = candidates[length_buckets == bucket]
            # Each edit removes at most two character bigrams.
            pairs = pairs[
                self._unshared(left[pairs], right[pairs]) <= 2 * budgets[pairs]
            ]
            pairs = pairs[np.argsort(budgets[pairs])]
            for rows in slice_by_size(budgets[pairs] + 8, _CELLS_PER_BATCH):
                batch = pairs[rows]
                compare = (
                    self._by_text
                    if max_lengths[batch].max() > _LONG_TEXT_LENGTH
                    else self._by_diagonals
                )
                is_match[batch] = compare(left[batch], right[batch], budgets[batch])
        return is_match

    def _unshared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the larger of the two unmatched bigram counts for each pair of histograms."""
        max_totals = np.maximum(self.totals[left], self.totals[right])
        n_shared = np.empty(len(left), np.min_scalar_type(max_totals.max()))
        for start in range(0, len(left), _HISTOGRAMS_PER_BATCH):
            rows = slice(start, start + _HISTOGRAMS_PER_BATCH)
            intersection = self.tallies.take(left[rows], axis=0)
            np.minimum(
                intersection, self.tallies.take(right[rows], axis=0), out=intersection
            )
            intersection.sum(1, n_shared.dtype, n_shared[rows])
        return max_totals - n_shared

    def _by_text(
        self, left: np.ndarray, right: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        is_match = np.empty(len(left), bool)
        order = np.argsort(left)
        for start, size in zip(*find_runs(left[order])):
            pairs = order[start : start + size]
            others = [self.texts[i] for i in right[pairs].tolist()]
            is_match[pairs] = batch_within_edits(
                self.texts[left[pairs[0]]], others, budgets[pairs]
            )
        return is_match

    def _by_diagonals(
        self, left: np.ndarray, right: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Fill all pairs' DP tables at once, on the diagonal band within budget (Ukkonen, 1985).

        Along the diagonal of a table's last cell, the cost never decreases and grows by at most
        one per step, so most pairs terminate early.
        """
        length_diffs = self.lengths[right] - self.lengths[left]
        start_diagonals = (budgets - length_diffs) // 2
        cost_cap = int(budgets.max()) + 1
        end_diagonals = start_diagonals + length_diffs
        height = (cost_cap + 1) // 2
        n_steps = min(2 * height + 8, 48)
        diagonals = 2 * np.arange(height + 1) - np.arange(2)[:, None]
        costs = np.abs(
            diagonals[..., None].astype(np.int16) - start_diagonals.astype(np.int16)
        )
        costs = costs.astype(np.min_scalar_type(cost_cap + n_steps + 1))
        costs[0, -1] = costs[1, 0] = cost_cap
        is_match = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        offset = 0
        while len(pairs) > _PAIR_BATCH_THRESHOLD:
            row_codes = self._characters(
                left[pairs], offset + 1 - height, n_steps + height - 1
            )
            col_codes = self._characters(
                right[pairs], offset - start_diagonals[pairs], n_steps + height
            )
            _advance_diagonals(
                costs.clip(0, cost_cap, out=costs), row_codes[::-1].copy(), col_codes
            )
            offset += n_steps
            row, parity = np.divmod(end_diagonals[pairs], 2)
            remaining_budget = (
                budgets[pairs] - costs[parity, row + parity, np.arange(len(pairs))]
            )
            is_match[pairs] = remaining_budget >= np.maximum(
                self.lengths[left[pairs]] - offset + row, 0
            )
            unresolved = np.flatnonzero((remaining_budget >= 0) & ~is_match[pairs])
            pairs = pairs[unresolved]
            costs = costs.take(unresolved, axis=2)
        is_match[pairs] = self._by_text(left[pairs], right[pairs], budgets[pairs])
        return is_match

    def _characters(
        self, rows: np.ndarray, offsets: np.ndarray | int, count: int
    ) -> np.ndarray:
        """Return a column of ``count`` character codes per text, zero-padded outside its bounds."""
        codes = self.windows[self.starts[rows] + offsets, :count].T.copy()
        positions = np.arange(count, dtype=np.int16)[:, None] + np.int16(offsets)
        codes *= positions.view(np.uint16) < self.lengths[rows].astype(np.uint16)
        return codes


class _Lanes:
    """Texts packed into one bit vector, each followed by a guard bit to stop carry propagation."""

    def __init__(self, texts: list[str], probe: str):
        self.probe = probe
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        codes = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.int32
        ).copy()
        codes[self.offsets[1:] - 1] = -1
        self.everywhere = self._vector(codes >= 0)
        self.places = {
            symbol: self._vector(codes == ord(symbol)) for symbol in set(probe)
        }

    def common(self) -> np.ndarray:
        """Return each text's ``longest_common_subsequence`` length with the probe."""
        unmatched = self.everywhere
        for symbol in self.probe:
            matched = unmatched & self.places[symbol]
            unmatched = (
                (unmatched + matched) | (unmatched ^ matched)
            ) & self.everywhere
        return self._counts(unmatched ^ self.everywhere)

    def distances(self) -> np.ndarray:
        """Return each text's ``levenshtein`` distance from the probe."""
        full_mask = self.everywhere
        vp = full_mask
        vn = 0
        start_bits = full_mask & ~(full_mask << 1)
        for symbol in self.probe:
            eq = self.places[symbol] | vn
            d0 = (((eq & vp) + vp) ^ vp) | eq
            hp = (vn | (full_mask ^ (d0 | vp))) << 1 | start_bits
            vp = ((d0 & vp) << 1 | (full_mask ^ (d0 | hp))) & full_mask
            vn = d0 & hp & full_mask
        return len(self.probe) + self._counts(vp) - self._counts(vn)

    @staticmethod
    def _vector(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def _counts(self, vector: int) -> np.ndarray:
        data = np.frombuffer(
            vector.to_bytes(self.offsets[-1] // 8 + 1, "little"), np.uint8
        )
        bits = np.unpackbits(data, bitorder="little")
        return np.add.reduceat(bits, self.offsets[:-1], dtype=np.int64)


def _advance_diagonals(
    costs: np.ndarray, row_codes: np.ndarray, col_codes: np.ndarray
) -> None:
    """Advance the even and odd diagonals' ``costs`` in place; ``row_codes`` is in reverse order."""
    height = costs.shape[1] - 1
    even = costs[0, :-1]
    next_even = costs[0, 1:]
    odd = costs[1, 1:]
    prev_odd = costs[1, :-1]
    indel_costs = np.empty_like(even)
    mismatches = np.empty(even.shape, bool)
    substitution_costs = mismatches.view(np.uint8)
    gap_cost = np.ones((), costs.dtype)
    for step in range(len(col_codes) - height):
        row_window = row_codes[len(row_codes) - step - height : len(row_codes) - step]
        for current, left, right, start in (even, prev_odd, odd, step), (
            odd,
            even,
            next_even,
            step + 1,
        ):
            np.not_equal(row_window, col_codes[start : start + height], out=mismatches)
            current += substitution_costs
            np.minimum(left, right, out=indel_costs)
            indel_costs += gap_cost
            np.minimum(current, indel_costs, out=current)


def _bigram_histograms(texts: list[str]) -> np.ndarray:
    """Count each text's character bigrams in 256 hash buckets, capping the counts at 255."""
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    buckets = (codes[:-1] * 0x85EBCA6B + codes[1:]) * 0x9E3779B1 >> 24
    flat_idx = (
        lengths_to_row_indices(np.array([len(text) + 1 for text in texts])) * 256
        + buckets
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * 256)
    return counts.clip(max=255).astype(np.uint8).reshape(-1, 256)


def _places(sequence: Sequence[Hashable]) -> dict[Hashable, int]:
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(sequence):
        symbol_masks[symbol] |= 1 << position
    return symbol_masks


def _upper_bounds(one: str, other: str, budget: int) -> Iterator[int]:
    """Yield upper bounds on the edit distance, from the cheapest to compute to the exact value.

    The texts are split breadth-first at common anchors, and a pair of differing segments costs at
    most the length of the longer one. Near-duplicates are resolved well before an exact distance
    is needed. Iteration stops early once the distance is known to exceed ``budget``.
    """
    cost = max(len(one), len(other))
    queue = deque([(one, other)])
    unsplit = []
    while queue:
        pair = queue.popleft()
        if halves := _split_at_anchor(*pair):
            cost -= max(map(len, pair))
            for left, right in halves:
                if left != right:
                    cost += max(len(left), len(right))
                    queue.append((left, right))
            yield cost
        elif pair != (one, other):
            unsplit.append(pair)
    if len(one) <= _LONG_TEXT_LENGTH and _lower_bound(one, other) > budget:
        return
    for pair in unsplit:
        cost += _banded_edit_distance(*pair, budget) - max(map(len, pair))
        yield cost
    yield _banded_edit_distance(one, other, budget)


def _banded_edit_distance(one: str, other: str, budget: int) -> int:
    """Return the ``levenshtein`` distance if it is within ``budget``, else a value over budget.

    Only DP rows reachable within budget are kept (Ukkonen, 1985). The cost never decreases along
    the diagonal of the last cell, so the computation stops once it exceeds the budget there.
    """
    other, one = sorted(_strip_common_affixes(one, other), key=len)
    length_diff = len(one) - len(other)
    if not other or length_diff > budget:
        return len(one)
    band_radius, symbol_masks = (budget - length_diff) // 2, {}
    top = bottom = top_cost = vp = vn = 0
    for start in range(0, len(other), _COLUMNS_AT_ONCE):
        end = min(start + _COLUMNS_AT_ONCE, len(other))
        n_dropped, new_chars = (
            max(start - band_radius, 0) - top,
            one[bottom : end + length_diff + band_radius],
        )
        top_cost += _sum_vertical_deltas(vp, vn, n_dropped) + end - start
        top, n_retained, bottom = (
            top + n_dropped,
            bottom - top - n_dropped,
            bottom + len(new_chars),
        )
        symbol_masks = {
            symbol: shifted
            for symbol, bits in symbol_masks.items()
            if (shifted := bits >> n_dropped)
        }
        for symbol, bits in _places(new_chars).items():
            symbol_masks[symbol] = symbol_masks.get(symbol, 0) | bits << n_retained
        full_mask = (1 << bottom - top) - 1
        vp = vp >> n_dropped | full_mask >> n_retained << n_retained
        vn = vn >> n_dropped
        for symbol in other[start:end]:
            eq = symbol_masks.get(symbol, 0) | vn
            d0 = (((eq & vp) + vp) ^ vp) | eq
            hp = (vn | (full_mask ^ (d0 | vp))) << 1 | 1
            vp = ((d0 & vp) << 1 | (full_mask ^ (d0 | hp))) & full_mask
            vn = d0 & hp & full_mask
        cost = top_cost + _sum_vertical_deltas(vp, vn, end + length_diff - top)
        if cost > budget:
            return len(one)
    return cost


def _sum_vertical_deltas(vp: int, vn: int, n_rows: int) -> int:
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _lower_bound(one: str, other: str) -> int:
    """Count the longer text's characters outside the LCS, skipping any common prefix and suffix."""
    one, other = _strip_common_affixes(one, other)
    return max(len(one), len(other)) - longest_common_subsequence(one, other)


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = len(commonprefix([one, other]))
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    return one, other


def _split_at_anchor(one: str, other: str) -> tuple[tuple[str, str], ...]:
    """Split both texts around a short common substring (the anchor) at a similar position.

    Repetitive text can contain the anchor many times, so use the occurrence that best balances
    the segment lengths.
    """
    size = min(_ANCHOR_LENGTH, len(one) // 4 + 2)
    length_diff = len(other) - len(one)
    tolerance = len(one) // 16 + size
    for quarters in (2, 1, 3, 0, 4) if len(one) >= size else ():
        anchor_pos = (len(one) - size) * quarters // 4
        anchor, expected_pos = one[anchor_pos : anchor_pos + size], max(
            anchor_pos + length_diff // 2, 0
        )
        low = max(anchor_pos + min(length_diff, 0) - tolerance, 0)
        high = anchor_pos + max(length_diff, 0) + tolerance
        candidates = {
            other.rfind(anchor, low, expected_pos + size),
            other.find(anchor, expected_pos, high + size),
        } - {-1}
        if candidates:
            match_pos = min(candidates, key=lambda pos: abs(pos - expected_pos))
            return (one[:anchor_pos], other[:match_pos]), (
                one[anchor_pos + size :],
                other[match_pos + size :],
            )
    return ()
