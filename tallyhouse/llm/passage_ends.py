"""Bounds for pruning the candidate boundaries and sources of duplicate passages not yet found.

Each distinct shingle scores 1 - `min_similarity` if it is in both ranges, and -`min_similarity` if
it is in only one. Two ranges meet the Jaccard threshold if and only if the total is non-negative.
Every total computed here is an upper bound, so pruning causes no false negatives.
"""

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.compact_windows import (
    sliding_distinct_sums,
    lookup_sorted_indices,
    previous_occurrence_indices,
)

_ROUNDING_TOLERANCE = 1e-3
_CELL_BATCH_SIZE = 1 << 20


class ShingleSpan:
    """A span of shingles to search for duplicate passages of at least `width` shingles."""

    def __init__(self, shingles: np.ndarray, width: int, min_similarity: float):
        self.shingles = shingles
        self.width = width
        self.min_similarity = min_similarity
        self.places = np.arange(len(shingles))
        self.previous = previous_occurrence_indices(shingles)
        self.is_new = self.previous < 0
        # After the first `width` shingles of a range, only these can be first occurrences in it.
        self.is_fresh = self.is_new | (self.places - self.previous > width)

    def nearest_stops(self, is_open: np.ndarray) -> np.ndarray:
        """Return each start's earliest stop that spans `width` and covers an `is_open` shingle."""
        open_positions = np.where(is_open, self.places, len(self.places))
        return np.maximum(
            self.places + self.width,
            np.minimum.accumulate(open_positions[::-1])[::-1] + 1,
        )

    def possible_members(
        self, in_source: np.ndarray, nearest_stops: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `in_source` shingles that could belong to a duplicate passage."""
        size = len(in_source)
        scores = in_source - self.min_similarity
        if not in_source.any():
            return in_source
        totals = np.cumsum(scores * np.where(in_source, self.is_fresh, self.is_new))
        max_totals = np.maximum.accumulate(np.where(in_source, totals, -np.inf)[::-1])
        thresholds = totals.take(self.places + self.width - 1, mode="clip")
        thresholds -= (
            sliding_distinct_sums(scores, self.previous, self.width)
            + _ROUNDING_TOLERANCE
        )
        stops = size - max_totals.searchsorted(thresholds)
        max_stops = np.maximum.accumulate(
            stops * (in_source & (stops >= nearest_stops))
        )
        return in_source & (max_stops > self.places)

    def telling_shingles(
        self, counts: np.ndarray, nearest_stops: np.ndarray
    ) -> np.ndarray:
        """Return a mask of shingles that could be the rarest one shared with a passage's source.

        `counts` holds each shingle's frequency, or 0 if no earlier document contains it.
        """
        levels = np.frexp(counts)[1]
        mask = np.zeros(len(counts), bool)
        for level in np.unique(levels[levels > 0]):
            if not (
                members := self.possible_members(levels >= level, nearest_stops)
            ).any():
                break
            mask |= members & (levels == level)
        return mask


class SourceShingleIndex:
    """An index of the first position of each query shingle in each source span.

    `query_shingles` must be sorted. Positions are 1-based offsets into the concatenated sources.
    They are negated for recurring shingles, which cannot anchor an alignment between two texts.
    """

    def __init__(self, source_spans: Sequence[np.ndarray], query_shingles: np.ndarray):
        sizes = np.array([len(span) for span in source_spans])
        shingles = np.concatenate(source_spans)
        source_idx = np.repeat(np.arange(len(source_spans)), sizes)
        previous = previous_occurrence_indices(shingles)
        is_new = previous < (sizes.cumsum() - sizes)[source_idx]
        recurs = np.zeros(len(shingles), bool)
        recurs[previous[~is_new]] = True
        first_idx = np.flatnonzero(
            is_new
            & (lookup_sorted_indices(query_shingles, shingles) < len(query_shingles))
        )
        self._keys, key_idx = np.unique(shingles[first_idx], return_inverse=True)
        often_recurs = 4 * np.bincount(key_idx, recurs[first_idx]) > np.bincount(
            key_idx
        )
        signs = np.where(recurs[first_idx] | often_recurs[key_idx], -1, 1)
        self._places = np.zeros((len(self._keys) + 1, len(source_spans)), np.int32)
        self._places[key_idx, source_idx[first_idx]] = signs * (first_idx + 1)
        self._new_before = _prefix_sums(is_new)

    def holding(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the sources that contain any of the given query shingles."""
        rows = lookup_sorted_indices(self._keys, keys)
        return self._places[rows[rows < len(self._keys)]].any(axis=0)

    def possible(
        self, candidates: np.ndarray, query: ShingleSpan, nearest_stops: np.ndarray
    ) -> np.ndarray:
        """Filter `candidates` to the sources that a range of `query` could duplicate."""
        batch_size = max(_CELL_BATCH_SIZE // len(query.shingles), 1)
        batches = (
            candidates[i : i + batch_size]
            for i in range(0, len(candidates), batch_size)
        )
        filtered = [
            batch[self._reached(batch, query, nearest_stops)] for batch in batches
        ]
        return np.concatenate([candidates[:0], *filtered])

    def _reached(
        self, candidates: np.ndarray, query: ShingleSpan, nearest_stops: np.ndarray
    ) -> np.ndarray:
        """Return a mask of sources where a range bounded by shared runs may meet the threshold."""
        cost = query.min_similarity
        size = len(query.shingles)
        # One row per source, padded with a leading zero so that runs cannot span rows.
        grid = np.zeros((len(candidates), size + 1), np.int32)
        source_positions = grid[:, 1:]
        source_positions[:] = self._places[
            lookup_sorted_indices(self._keys, query.shingles)[None, :],
            candidates[:, None],
        ]
        recurring = np.concatenate(
            [query.places[~query.is_new], query.previous[~query.is_new]]
        )
        source_positions[:, recurring] = -np.abs(source_positions[:, recurring])
        cells = np.maximum(grid.ravel(), -1)
        boundaries = np.append(
            np.flatnonzero(np.diff(cells) != (cells[:-1] > 0)) + 1, len(cells)
        )
        is_shared = cells[boundaries[:-1]] != 0
        flat_starts = boundaries[:-1][is_shared]
        flat_stops = boundaries[1:][is_shared]
        row, starts = np.divmod(flat_starts - 1, size + 1)
        sizes = flat_stops - flat_starts
        is_anchored = cells[flat_starts] > 0
        stops = starts + sizes

        unanchored = np.sort(
            -source_positions[(source_positions < 0) & query.is_new] - 1
        )
        gap_penalties = np.zeros(len(row))
        anchored_runs = (
            row[is_anchored],
            cells[flat_starts[is_anchored]] - 1,
            sizes[is_anchored],
        )
        gap_penalties[is_anchored] = cost * self._skipped(*anchored_runs, unanchored)
        new_counts = _prefix_sums(query.is_new)
        fresh_counts = _prefix_sums(query.is_fresh)
        gains = (1 - cost) * (fresh_counts[stops] - fresh_counts[starts])
        # Offset each row far enough below the previous one that running maxima cannot cross rows.
        row_offsets = row * 8.0 * (size + len(self._new_before))
        stop_scores = np.cumsum(
            gains + cost * (new_counts[stops] - new_counts[starts]) - gap_penalties
        )
        stop_scores -= cost * new_counts[stops] + row_offsets
        nearby_repeats = _prefix_sums(
            np.bincount(query.previous[~query.is_fresh], minlength=size)
        )
        start_scores = (
            stop_scores
            - gains
            - (1 - cost) * (nearby_repeats[starts] - starts + fresh_counts[starts])
        )

        # A range ending on a recurring shingle may include anchored shingles that its source range
        # omits. Each of those lowers the score by 1, and the gap penalties between them are waived.
        adjustment_after = np.cumsum(gap_penalties - sizes * is_anchored) - row_offsets
        adjustment_before = adjustment_after + sizes * is_anchored
        stop_scores += ~is_anchored * (
            adjustment_after - np.minimum.accumulate(adjustment_after)
        )
        start_scores -= ~is_anchored * (
            _suffix_max(adjustment_before) - adjustment_before
        )

        first_stop_run = flat_stops.searchsorted(
            flat_starts + nearest_stops[starts] - starts
        )
        meets_threshold = (
            np.append(_suffix_max(stop_scores), -np.inf)[first_stop_run]
            >= start_scores - _ROUNDING_TOLERANCE
        )
        return np.bincount(row[meets_threshold], minlength=len(candidates)) > 0

    def _skipped(
        self,
        row: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        unanchored: np.ndarray,
    ) -> np.ndarray:
        """Count the source-only shingles between each shared run and the previous one.

        Counts are 0 for sources that contain the runs in a different order.
        """

        def count_unshared(positions: np.ndarray) -> np.ndarray:
            return self._new_before[positions] - unanchored.searchsorted(positions)

        same_source = np.diff(row, prepend=-1) == 0
        prev_stops = np.roll(starts + sizes, 1)
        is_in_order = np.bincount(row, same_source & (starts < prev_stops))[row] == 0
        return (count_unshared(starts) - count_unshared(prev_stops)) * (
            same_source & is_in_order
        )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], values.cumsum()])


def _suffix_max(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(values[::-1])[::-1]
