"""Alignment of hash sequences using banded longest common subsequence (LCS) or patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np

Match = tuple[int, int]
Block = tuple[int, int, int]

_STRIP_ROWS = 128
_INITIAL_BAND_MARGIN = 16


def _banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, margin: int) -> int:
    """Return a lower bound on the LCS length, computed within a diagonal band.

    The result is at least the match count of any alignment that skips `margin` items of `shorter`.
    Uses the bit-parallel LCS recurrence (Hyyrö 2004) on strips of rows restricted to the band's
    columns. Each set bit in `delta_bits` marks a column that adds a match.
    """
    end_offset = len(longer) - len(shorter) + margin + _STRIP_ROWS
    prefix_matches = delta_bits = col_start = 0
    for row_start in range(0, len(shorter), _STRIP_ROWS):
        shift = max(row_start - margin, 0) - col_start
        prefix_matches += (delta_bits & ((1 << shift) - 1)).bit_count()
        col_start += shift
        columns = longer[col_start : row_start + end_offset]
        column_mask = (1 << len(columns)) - 1
        state = column_mask ^ (delta_bits >> shift)
        match_masks = np.packbits(
            shorter[row_start : row_start + _STRIP_ROWS, None] == columns,
            1,
            bitorder="little",
        )
        for row_mask in match_masks.view(f"V{match_masks.shape[1]}").ravel().tolist():
            matched_bits = state & int.from_bytes(row_mask, "little")
            state = (state + matched_bits) | (state - matched_bits)
        delta_bits = column_mask & ~state
    return prefix_matches + delta_bits.bit_count()


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Check whether two sequences have a common subsequence of at least `min_length` items.

    The band starts narrow and widens until it covers every alignment with enough matches, so the
    result is exact.
    """
    shorter, longer = sorted((left, right), key=len)
    max_margin = len(shorter) - min_length
    margin = _INITIAL_BAND_MARGIN
    while margin < max_margin:
        if _banded_lcs_length(shorter, longer, margin) >= min_length:
            return True
        margin *= 8
    return (
        max_margin >= 0
        and _banded_lcs_length(shorter, longer, max_margin) >= min_length
    )


def _longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Find the longest subsequence of matches increasing in both indices, using patience sorting.

    `matches` must already be sorted by the first index.
    """
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        top_nodes[pile : pile + 1] = [(match, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def _index_line_positions(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in range(start, end):
        positions[lines[position]].append(position)
    return positions


class PatienceDiff:
    """Aligns new texts against one old text, in time that depends only on the new text's length."""

    def __init__(self, old: Sequence[Hashable]) -> None:
        self._old = old
        self._old_places = _index_line_positions(old, 0, len(old))

    def _anchors(
        self, new: Sequence[Hashable], start: Match, end: Match
    ) -> list[Match]:
        """Find anchors among lines unique in both ranges, or else pair repeated lines in order."""
        unique, repeated = [], []
        for line, new_positions in _index_line_positions(new, start[0], end[0]).items():
            if old_positions := self._old_places.get(line):
                lo = bisect_left(old_positions, start[1])
                hi = bisect_left(old_positions, end[1])
                candidates = unique if len(new_positions) == hi - lo == 1 else repeated
                candidates.extend(
                    zip(
                        new_positions,
                        old_positions[lo : min(hi, lo + len(new_positions))],
                    )
                )
        return _longest_increasing_subsequence(sorted(unique or repeated))

    def matches(self, new: Sequence[Hashable]) -> list[Match]:
        """Return the aligned lines as sorted `(new_index, old_index)` pairs."""
        old, matched_pairs = self._old, []
        pending_ranges = [((0, 0), (len(new), len(old)))]
        while pending_ranges:
            (i, j), (new_end, old_end) = pending_ranges.pop()
            while i < new_end and j < old_end and new[i] == old[j]:
                matched_pairs.append((i, j))
                i, j = i + 1, j + 1
            while i < new_end and j < old_end and new[new_end - 1] == old[old_end - 1]:
                new_end, old_end = new_end - 1, old_end - 1
                matched_pairs.append((new_end, old_end))
            if anchors := self._anchors(new, (i, j), (new_end, old_end)):
                matched_pairs += anchors
                starts = [
                    (i, j),
                    *((new_pos + 1, old_pos + 1) for new_pos, old_pos in anchors),
                ]
                pending_ranges += zip(starts, [*anchors, (new_end, old_end)])
        return sorted(matched_pairs)

    def blocks(self, new: Sequence[Hashable]) -> list[Block]:
        """Return runs of matches contiguous in both texts as `(new_start, old_start, length)`."""
        matching_blocks: list[Block] = []
        for i, j in self.matches(new):
            new_start, old_start, length = (
                matching_blocks[-1] if matching_blocks else (0, 0, 0)
            )
            if length and (i, j) == (new_start + length, old_start + length):
                matching_blocks[-1] = new_start, old_start, length + 1
            else:
                matching_blocks.append((i, j, 1))
        return matching_blocks
