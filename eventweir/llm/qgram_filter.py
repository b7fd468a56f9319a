"""Find every approximate occurrence of many short patterns in a batch of texts.

By the q-gram lemma, a pattern of m characters shares at least m - q + 1 - k * q of its q-grams with any string
within edit distance k, and those hits lie on at most k + 1 adjacent diagonals. Hits are counted in overlapping
diagonal bands, and only bands that meet the threshold are aligned. The filter has no false negatives. See Rasmussen,
Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given Length" (2006).

A pattern can also be matched by any of its sliding windows of m characters, using the threshold for one window.
Within each candidate band, the lemma is then reapplied to each window with shorter q-grams, which is stricter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np

from eventweir.llm.ragged import Ragged, code_points, sliding_uint64, ranges

# The low bytes of Q characters are packed into one integer. Character or slot collisions only add false hits.
Q = 8
_SHORT_Q = 3

HITS_AT_ONCE = 1_000_000
ALIGNMENT_BATCH_SIZE = 2_048
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def edit_budgets(lengths: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum edit distance for each pattern length, capped so at least one q-gram must match."""
    return np.minimum(lengths * percent // 100, lengths // Q - 1)


class PatternIndex:
    """A q-gram index over patterns of at least `Q` characters each.

    A pattern matches if any of its windows does. `windows` sets each pattern's window size (default: its length).
    """

    def __init__(
        self, patterns: list[str], edit_percent: int, windows: list[int] | None = None
    ) -> None:
        self._patterns = code_points(patterns)
        lengths = self._patterns.lengths
        self._windows = lengths if windows is None else np.array(windows)
        self._budgets = edit_budgets(self._windows, edit_percent)
        self._min_hits = self._windows - Q + 1 - Q * self._budgets
        # A band is two bins wide and starts at every bin, so any k + 1 adjacent diagonals fall within one band.
        self._bin = max(int(self._budgets.max()), 1)
        self._reach = int(lengths.max()) + self._bin

        grams = ranges(self._patterns.offsets[:-1], lengths - Q + 1)
        self._slot_bits = min(len(grams.values).bit_length() + 4, 23)
        slots = self._slots(self._patterns)[grams.values]
        order = np.argsort(slots)
        self._slot_starts = np.cumsum(
            np.bincount(slots + 1, minlength=2**self._slot_bits + 1), dtype=np.int32
        )
        self._is_filled = np.diff(self._slot_starts) > 0
        self._pattern_of = grams.row_numbers()[order]
        self._offset_of = grams.values[order] - self._patterns.offsets[self._pattern_of]

    def search(self, texts: list[str]) -> np.ndarray:
        """Return arrays of text index, pattern index and minimum edit distance for matches within the edit budget."""
        chars = code_points(texts)
        matches = np.empty((3, 0), np.int64)
        for bands in self._bands(chars):
            for start in range(0, bands.shape[1], ALIGNMENT_BATCH_SIZE):
                text, pattern, diagonal = bands[:, start : start + ALIGNMENT_BATCH_SIZE]
                edits = self._best_windows(chars, text, pattern, diagonal)
                verified = np.stack([text, pattern, edits])[
                    :, edits <= self._budgets[pattern]
                ]
                matches = _select_best_matches(np.hstack([matches, verified]))
        return matches

    def _slots(self, chars: Ragged) -> np.ndarray:
        """Return the hash table slot of the q-gram starting at each character."""
        grams = sliding_uint64(chars.values.astype(np.uint8))
        return (grams * _MULTIPLIER >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _bands(self, chars: Ragged) -> Iterator[np.ndarray]:
        """Yield the text index, pattern index and first diagonal of the bands that meet the hit threshold.

        Repetitive text can produce a huge number of hits, so they are counted in chunks that overlap by the
        maximum match length.
        """
        slots = self._slots(chars)
        positions = np.flatnonzero(self._is_filled[slots])
        slot_starts = self._slot_starts[slots[positions]]
        slot_sizes = self._slot_starts[slots[positions] + 1] - slot_starts
        cumulative_hits, start = np.cumsum(slot_sizes), 0
        while start < len(positions):
            end = np.searchsorted(
                cumulative_hits, cumulative_hits[start] + HITS_AT_ONCE
            )
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + self._reach)
            )
            yield self._count(
                chars, positions[chunk], ranges(slot_starts[chunk], slot_sizes[chunk])
            )
            start = end

    def _count(
        self, chars: Ragged, positions: np.ndarray, entries: Ragged
    ) -> np.ndarray:
        rows = chars.rows_at(positions)
        shape = (
            len(chars),
            len(self._patterns),
            (int(chars.lengths.max()) + self._reach) // self._bin + 2,
        )
        diagonals = (
            np.repeat(positions - chars.offsets[rows], entries.lengths)
            - self._offset_of[entries.values]
        )
        pairs = (
            np.repeat(rows * shape[1], entries.lengths)
            + self._pattern_of[entries.values]
        )
        bins, hits = np.unique(
            pairs * shape[2] + (diagonals + self._reach) // self._bin,
            return_counts=True,
        )
        hits[:-1] += hits[1:] * (np.diff(bins) == 1)
        is_dense = hits >= self._min_hits.min()
        text, pattern, band = np.unravel_index(bins[is_dense], shape)
        return np.stack([text, pattern, band * self._bin - self._reach])[
            :, hits[is_dense] >= self._min_hits[pattern]
        ]

    def _best_windows(
        self, chars: Ragged, text: np.ndarray, pattern: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return each band's minimum edit distance over its pattern's windows, or an over-budget value if none match.

        A region covers the band plus one bin on either side, which is as far as an alignment path can deviate.
        """
        offsets = np.arange(self._patterns.lengths[pattern].max() + 4 * self._bin)[
            :, None
        ]
        positions = diagonal - self._bin + offsets
        in_bounds = (positions >= 0) & (positions < chars.lengths[text])
        region = np.where(
            in_bounds,
            chars.values.take(chars.offsets[text] + positions, mode="clip"),
            -1,
        )
        expected = self._patterns.values.take(
            self._patterns.offsets[pattern] + offsets[: -4 * self._bin], mode="clip"
        )
        surplus = self._surplus(region, expected, pattern)
        edits = self._budgets[pattern] + 1

        # Align the top candidate window first: if it matches exactly, the others can be skipped.
        is_top_candidate = np.arange(len(surplus))[:, None] == surplus.argmax(axis=0)
        for is_selected in (is_top_candidate, ~is_top_candidate):
            candidates = np.argwhere(is_selected & (surplus >= 0) & (edits > 0)).T
            for batch_start in range(0, candidates.shape[1], ALIGNMENT_BATCH_SIZE):
                start, band = candidates[
                    :, batch_start : batch_start + ALIGNMENT_BATCH_SIZE
                ]
                window = region[np.minimum(start + offsets, len(offsets) - 1), band]
                np.minimum.at(edits, band, self._align(window, pattern[band], start))
        return edits

    def _surplus(
        self, region: np.ndarray, expected: np.ndarray, pattern: np.ndarray
    ) -> np.ndarray:
        """Return the short q-gram hit count minus the count required for a match, by window start and band."""
        is_hit = np.zeros((len(expected) - _SHORT_Q + 1, len(pattern)), bool)
        for diagonal in range(4 * self._bin):
            is_equal = region[diagonal : diagonal + len(expected)] == expected
            is_hit |= reduce(
                np.logical_and,
                (is_equal[shift : shift + len(is_hit)] for shift in range(_SHORT_Q)),
            )
        cum_hits = np.pad(np.cumsum(is_hit, axis=0), ((1, 0), (0, 0)))
        window_sizes = self._windows[pattern]
        last_start = self._patterns.lengths[pattern] - window_sizes
        n_grams = window_sizes - _SHORT_Q + 1
        starts = np.arange(last_start.max() + 1)[:, None]
        hits = (
            np.take_along_axis(
                cum_hits, np.minimum(starts, last_start) + n_grams, axis=0
            )
            - cum_hits[: len(starts)]
        )
        return np.where(
            starts <= last_start, hits - n_grams + _SHORT_Q * self._budgets[pattern], -1
        )

    def _align(
        self, region: np.ndarray, pattern: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Compute the edit distance from the window at each `start` to its region's closest substring (vectorized)."""
        lengths = self._windows[pattern]
        diagonals = np.arange(4 * self._bin, dtype=np.int32)[:, None]
        costs = np.zeros((len(diagonals), len(pattern)), np.int32)
        edits = np.zeros(len(pattern), np.int64)
        for row in range(lengths.max()):
            expected = self._patterns.values.take(
                self._patterns.offsets[pattern] + start + row, mode="clip"
            )
            prev_costs = costs
            costs = costs + (region[row : row + len(diagonals)] != expected)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            costs = np.minimum.accumulate(costs - diagonals) + diagonals
            is_done = lengths == row + 1
            edits[is_done] = costs[:, is_done].min(axis=0)
        return edits


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the match with the lowest edit distance for each (text, pattern) pair."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]
