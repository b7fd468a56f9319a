"""Executor-side logic for `flush_schedule`: size-or-timeout batching within one chunk of sorted arrival times.

The only state carried between chunks is the last size-triggered flush: its row number and its time, the
*anchor* from which timer ticks are measured. The next size-triggered flush occurs at the first later row that
brings a batch to `size` rows before the timer fires. That row must be a *candidate*: a row that arrived less
than one timeout after the row `size - 1` positions before it.

This module is pickled by value and sent to executors, so it must not import from the package.
"""

from __future__ import annotations

import numpy as np

# First-axis indices of a candidate array: the row number, the time of the row preceding its potential batch,
# and the times of that batch's first and last rows. A gate is a candidate that could be a chunk's first
# size-triggered flush. It also stores the resulting exit state: the chunk's last size-triggered flush.
ROW, PREVIOUS, FIRST, LAST, EXIT_ROW, EXIT_ANCHOR = range(6)
_SEARCH_BLOCK = 512


class FlushSimulator:
    """Simulate flushing after `size` rows or a `timeout`, given in the same unit as the arrival times."""

    def __init__(self, size: int, timeout: int) -> None:
        self.size, self.timeout = size, timeout

    def gates(self, times: np.ndarray, start: int) -> np.ndarray:
        """Build a chunk's transition table: each possible first size-triggered flush and its exit state.

        The chunk's rows are numbered from `start`. `times` also includes up to `size` preceding rows.
        """
        candidates = self._candidates(times, start)
        exit_indices: dict[int, int] = {}
        gate_indices = self._possible_first_flushes(
            candidates, times[min(start, self.size) :], start
        )
        for index in gate_indices:
            path = []
            while index is not None and index not in exit_indices:
                path.append(index)
                index = self._next_flush(
                    candidates, candidates[ROW, index], candidates[LAST, index]
                )
            exit_indices.update(
                dict.fromkeys(path, path[-1] if index is None else exit_indices[index])
            )
        return np.vstack(
            [
                candidates[:, gate_indices],
                candidates[[ROW, LAST]][:, [exit_indices[i] for i in gate_indices]],
            ]
        ).ravel()

    def cross(self, gates: np.ndarray, flush_row: int, anchor: int) -> tuple[int, int]:
        """Return the last size-triggered flush as of a chunk's end, given its gates and the last one before it."""
        gates = gates.reshape(EXIT_ANCHOR + 1, -1)
        index = self._next_flush(gates, flush_row, anchor)
        return (
            (flush_row, anchor)
            if index is None
            else (int(gates[EXIT_ROW, index]), int(gates[EXIT_ANCHOR, index]))
        )

    def batches(
        self, times: np.ndarray, start: int, flush_row: int, anchor: int, is_last: bool
    ) -> dict[str, np.ndarray]:
        """Return the batches that a row of this chunk fills or directly follows, plus the final batch if `is_last`."""
        candidates = self._candidates(times, start)
        flushes = [(flush_row, anchor)]
        while (index := self._next_flush(candidates, *flushes[-1])) is not None:
            flushes.append((candidates[ROW, index], candidates[LAST, index]))
        flush_rows, anchors = np.array(flushes).T

        row_numbers = np.arange(len(times)) + max(start - self.size, 0)
        row_numbers, times = (
            row_numbers[row_numbers > flush_row],
            times[row_numbers > flush_row],
        )
        previous_flush = np.searchsorted(flush_rows, row_numbers) - 1
        deadlines = (
            times + self.timeout - (times - anchors[previous_flush]) % self.timeout
        )
        last_batch_closed = is_last or flush_rows[-1] == row_numbers[-1]
        ends = np.flatnonzero(
            np.append(
                (np.diff(previous_flush) != 0) | (np.diff(deadlines) != 0),
                last_batch_closed,
            )
        )
        counts = np.diff(ends, prepend=-1)
        belongs_to_chunk = row_numbers[ends] >= start - 1
        ends = ends[belongs_to_chunk]
        counts = counts[belongs_to_chunk]
        return {
            "row_count": counts,
            "first_time": times[ends - counts + 1],
            "flush_time": np.where(counts == self.size, times[ends], deadlines[ends]),
        }

    def _candidates(self, times: np.ndarray, start: int) -> np.ndarray:
        overlap = min(start, self.size)
        ends = np.arange(max(overlap, self.size - 1), len(times))
        ends = ends[times[ends] - times[ends - self.size + 1] < self.timeout]
        previous_ends = np.maximum(ends - self.size, 0)
        return np.vstack(
            [
                ends - overlap + start,
                times[previous_ends],
                times[ends - self.size + 1],
                times[ends],
            ]
        )

    def _next_flush(
        self, candidates: np.ndarray, flush_row: int, anchor: int
    ) -> int | None:
        """Find the first candidate whose batch fits between two ticks and directly follows `flush_row` or a tick."""
        index = int(candidates[ROW].searchsorted(flush_row + self.size))
        if (
            index < candidates.shape[1]
            and candidates[ROW, index] == flush_row + self.size
        ):
            if (candidates[FIRST, index] - anchor) // self.timeout == (
                candidates[LAST, index] - anchor
            ) // self.timeout:
                return index
        for block_start in range(index, candidates.shape[1], _SEARCH_BLOCK):
            times = candidates[
                PREVIOUS : LAST + 1, block_start : block_start + _SEARCH_BLOCK
            ]
            previous_interval, first_interval, last_interval = (
                times - anchor
            ) // self.timeout
            matches = np.flatnonzero(
                (previous_interval < first_interval) & (first_interval == last_interval)
            )
            if matches.size:
                return block_start + int(matches[0])
        return None

    def _possible_first_flushes(
        self, candidates: np.ndarray, chunk_times: np.ndarray, start: int
    ) -> list[int]:
        """Return a superset of the candidate indices that could be the chunk's first size-triggered flush."""
        # 2 * `size` rows within one timeout guarantee a size-triggered flush, regardless of the timer's phase.
        span = 2 * self.size - 1
        burst_starts = np.flatnonzero(
            chunk_times[span:] - chunk_times[:-span] < self.timeout
        )
        max_flush_row = start + (
            burst_starts[0] + span if burst_starts.size else len(chunk_times)
        )
        early_count, end = candidates[ROW].searchsorted(
            [start + self.size, max_flush_row + 1]
        )

        # Early candidates may complete a batch started in a previous chunk. Each later one requires the timer's
        # phase to fall in a circular range, and is kept only if earlier candidates do not fully cover that range.
        _, previous_times, first_times, last_times = candidates[:, early_count:end]
        lower_bounds = np.maximum(previous_times, last_times - self.timeout)
        phase_ranges = np.vstack([lower_bounds + 1, first_times + 1]) % self.timeout
        boundaries = np.unique(phase_ranges)
        is_uncovered = np.ones(len(boundaries), dtype=bool)
        gate_indices = list(range(early_count))
        for index in np.flatnonzero(lower_bounds < first_times):
            low, high = boundaries.searchsorted(phase_ranges[:, index])
            segments = (
                [is_uncovered[low:high]]
                if low < high
                else [is_uncovered[low:], is_uncovered[:high]]
            )
            if any(segment.any() for segment in segments):
                gate_indices.append(int(early_count + index))
                for segment in segments:
                    segment[:] = False
        return gate_indices
