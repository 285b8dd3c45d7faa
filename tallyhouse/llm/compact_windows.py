"""Task-local NumPy routines for passage search: hashing, compact windows and verification."""

from collections.abc import Iterator

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_HASH_SHIFT = np.uint64(32)
_ROUNDING_TOLERANCE = 1e-6
_RANGE_BATCH_SIZE = 1 << 17


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return np.fromiter(map(xxhash.xxh32_intdigest, text.lower().split()), np.uint32)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each n-gram of `ngram_size` words."""
    if len(word_hashes) < ngram_size:
        return np.empty(0, np.uint64)
    multipliers = rehash(
        np.arange(ngram_size, dtype=np.uint64), function=0
    ) | np.uint64(1)
    return np.convolve(word_hashes.astype(np.uint64), multipliers, "valid")


def rehash(values: np.ndarray, function: int) -> np.ndarray:
    """Apply a pseudorandom permutation of the 64-bit integers, seeded by `function`."""
    mixed = values + np.uint64(xxhash.xxh64_intdigest(b"", function))
    for _ in range(2):
        mixed ^= mixed >> _HASH_SHIFT
        mixed *= _HASH_MULTIPLIER
    return mixed


def compact_windows(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group the sliding windows of `width` values in each range by their minimum.

    A range's Cartesian tree has the minimum as its root and the values on either side as subtrees.
    Every window that lies within a subtree and contains its root has that root as its minimum.
    Trees are built level by level, vectorized across ranges, down to subtrees of `width` values.
    Each level yields its minima and the first and last start positions of their windows. Tied
    minima are processed on the same level to keep trees shallow on repetitive text.
    """
    candidates = _find_candidate_minima(values, width)
    while (fits_window := stops - starts >= width).any():
        starts = starts[fits_window]
        stops = stops[fits_window]
        lower_bounds = candidates.searchsorted(starts)
        sizes = candidates.searchsorted(stops) - lower_bounds
        offsets = np.cumsum(sizes) - sizes
        positions = candidates[
            np.repeat(lower_bounds - offsets, sizes) + np.arange(sizes.sum())
        ]
        range_values = values[positions]
        min_indices = np.flatnonzero(
            range_values == np.repeat(np.minimum.reduceat(range_values, offsets), sizes)
        )
        roots = positions[min_indices]
        tree_ids = np.searchsorted(offsets, min_indices, "right") - 1
        is_tree_start = np.diff(tree_ids, prepend=-1) > 0
        left_bounds = np.where(is_tree_start, starts[tree_ids], np.roll(roots, 1) + 1)

        first_starts = np.maximum(left_bounds, roots - width + 1)
        last_starts = np.minimum(roots, stops[tree_ids] - width)
        is_window_start = is_tree_start | (first_starts > left_bounds)
        yield values[roots[is_window_start]], first_starts[
            is_window_start
        ], last_starts[np.roll(is_window_start, -1)]

        starts = np.concatenate([left_bounds, roots[np.roll(is_tree_start, -1)] + 1])
        stops = np.concatenate([roots, stops])


def _find_candidate_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return a superset of the sliding-window minimum indices, about 10% of the input by default.

    Any window of `width` values that contains an index fully covers the previous or next block.
    """
    block_size = (width + 1) // 3
    if not block_size or not len(values):
        return np.arange(len(values))
    block_minima = np.pad(
        np.minimum.reduceat(values, np.arange(0, len(values), block_size)), 1
    )
    thresholds = np.repeat(np.maximum(block_minima[:-2], block_minima[2:]), block_size)
    return np.flatnonzero(values <= thresholds[: len(values)])


def find_similar_ranges(
    shingles_a: np.ndarray, shingles_b: np.ndarray, width: int, min_similarity: float
) -> Iterator[tuple[range, range, float]]:
    """Yield range pairs of at least `width` shingles with Jaccard similarity >= `min_similarity`.

    Both ranges are trimmed to start and end on shared shingles. If they are still below the
    threshold, all aligned subranges are searched. To also detect reordered text, the pair is then
    split at the longest unmatched gap and each part is searched separately.
    """
    stack = [(range(len(shingles_a)), range(len(shingles_b)))]
    is_unsplit = True
    while stack:
        spans = stack.pop()
        if min(map(len, spans)) < width:
            continue
        a = shingles_a[spans[0].start : spans[0].stop]
        b = shingles_b[spans[1].start : spans[1].stop]
        vocabulary, shingle_ids = np.unique(np.concatenate([a, b]), return_inverse=True)
        in_a, in_b = np.zeros((2, len(vocabulary)), bool)
        in_a[shingle_ids[: len(a)]] = in_b[shingle_ids[len(a) :]] = True
        shared_indices = [
            np.flatnonzero(in_b[shingle_ids[: len(a)]]),
            np.flatnonzero(in_a[shingle_ids[len(a) :]]),
        ]
        if not len(shared_indices[0]):
            continue
        trimmed = tuple(
            span[indices[0] : indices[-1] + 1]
            for span, indices in zip(spans, shared_indices, strict=True)
        )
        if trimmed != spans:
            stack.append(trimmed)
        elif (similarity := float((in_a & in_b).mean())) >= min_similarity:
            yield *spans, similarity
        else:
            if is_unsplit:
                is_unsplit = False
                aligned = _find_aligned_ranges(
                    shingle_ids, len(a), in_a & in_b, width, min_similarity
                )
                yield from (
                    (spans[0][i], spans[1][j], score) for i, j, score in aligned
                )
                common = a[shared_indices[0]]
                if len(common) == (in_a & in_b).sum() and np.array_equal(
                    common, b[shared_indices[1]]
                ):
                    return
            gaps = [np.diff(indices, append=indices[-1]) for indices in shared_indices]
            split_side = int(gaps[1].max() > gaps[0].max())
            split_index = shared_indices[split_side][gaps[split_side].argmax()] + 1
            for part in (
                spans[split_side][:split_index],
                spans[split_side][split_index:],
            ):
                stack.append((spans[0], part) if split_side else (part, spans[1]))


def _find_aligned_ranges(
    shingle_ids: np.ndarray,
    split_index: int,
    is_common: np.ndarray,
    width: int,
    min_similarity: float,
) -> Iterator[tuple[slice, slice, float]]:
    """Yield ranges covering all similar range pairs that share their first and last shingles.

    `shingle_ids` holds both sequences, with the second starting at `split_index`. Adding the same
    shingle to both ranges never lowers their similarity, so only ranges from the start of one
    matching run to the end of another are checked. A range is yielded only if it extends past all
    previous results.
    """
    a = shingle_ids[:split_index]
    b = shingle_ids[split_index:]
    previous_a = previous_occurrence_indices(a)
    previous_b = previous_occurrence_indices(b)
    # Prefix sums give an upper bound on a range's similarity, which prunes most starts cheaply.
    hits_a, hits_b, misses_a, misses_b = (
        np.concatenate([[0], mask.cumsum()])
        for mask in (
            is_common[a],
            is_common[b],
            ~is_common[a] & (previous_a < 0),
            ~is_common[b] & (previous_b < 0),
        )
    )
    # Repetitive text has many starts but few distinct shingles, so a few misses rule out a range.
    covered_stop, total_common = 0, is_common.sum()
    max_misses = total_common / min_similarity - total_common + _ROUNDING_TOLERANCE
    window_misses_a = sliding_distinct_sums(~is_common[a], previous_a, width)[
        : len(a) - width + 1
    ]
    window_misses_b = sliding_distinct_sums(~is_common[b], previous_b, width)[
        : len(b) - width + 1
    ]
    if window_misses_a.min() + window_misses_b.min() > max_misses:
        return
    starts = _find_match_starts(a[: len(window_misses_a)], b[: len(window_misses_b)])
    starts = starts[
        window_misses_a[starts[:, 0]] + window_misses_b[starts[:, 1]] <= max_misses
    ]
    reversed_starts = np.asfortranarray(_find_match_starts(a[::-1], b[::-1]))

    def find_longest_match(
        i: int, j: int, sizes_a: np.ndarray, sizes_b: np.ndarray
    ) -> tuple | None:
        first_seen_a = np.flatnonzero(previous_a[i : i + sizes_a[0]] < i)
        first_seen_b = np.flatnonzero(previous_b[j : j + sizes_b.max()] < j)
        b_offset_by_id = np.full(len(is_common), len(b))
        b_offset_by_id[b[j + first_seen_b]] = first_seen_b
        match_offsets = b_offset_by_id[a[i + first_seen_a]]
        distinct_a = first_seen_a.searchsorted(sizes_a)
        totals = distinct_a + first_seen_b.searchsorted(sizes_b)
        max_intersection = np.minimum(
            first_seen_a[match_offsets < len(b)].searchsorted(sizes_a),
            np.sort(match_offsets).searchsorted(sizes_b),
        )
        for n in np.flatnonzero(
            max_intersection / (totals - max_intersection) >= min_similarity
        ):
            intersection = np.count_nonzero(match_offsets[: distinct_a[n]] < sizes_b[n])
            if (
                similarity := float(intersection / (totals[n] - intersection))
            ) >= min_similarity:
                return (
                    slice(i, i + int(sizes_a[n])),
                    slice(j, j + int(sizes_b[n])),
                    similarity,
                )
        return None

    batch_size = max(_RANGE_BATCH_SIZE // len(reversed_starts), 1)
    for batch in (
        starts[offset : offset + batch_size]
        for offset in range(0, len(starts), batch_size)
    ):
        starts_a, starts_b = batch[:, :1], batch[:, 1:]
        min_stop = max(covered_stop + 1, batch[0, 0] + width)
        stop_limit = misses_a.searchsorted(
            misses_a[batch[-1, 0]] + int(max_misses), "right"
        )
        bounds = reversed_starts[:, 0].searchsorted(
            [len(a) - stop_limit, len(a) - min_stop], "right"
        )
        if bounds[0] >= bounds[1]:
            continue
        stops_a, stops_b = ((len(a), len(b)) - reversed_starts[slice(*bounds)]).T
        hits = np.minimum(
            hits_a[stops_a] - hits_a[starts_a], hits_b[stops_b] - hits_b[starts_b]
        )
        hits = hits.clip(1, total_common)
        misses = (
            misses_a[stops_a]
            + misses_b[stops_b]
            - (misses_a[starts_a] + misses_b[starts_b])
        )
        is_candidate = hits / (hits + np.abs(misses)) >= min_similarity
        is_candidate &= (stops_a >= starts_a + width) & (stops_b >= starts_b + width)
        max_stops = (is_candidate * stops_a).max(axis=1).tolist()
        for (i, j), max_stop, stop_mask in zip(
            batch.tolist(), max_stops, is_candidate, strict=True
        ):
            if max_stop > covered_stop:
                stop_mask &= stops_a > covered_stop
                if longest_match := find_longest_match(
                    i, j, stops_a[stop_mask] - i, stops_b[stop_mask] - j
                ):
                    covered_stop = longest_match[0].stop
                    yield longest_match


def _find_match_starts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the index pairs where a maximal matching run starts, ordered by index in `a`."""
    base = max(a.max(), b.max()) + 3
    keys_a = a * base + np.concatenate([[base - 1], a[:-1]])
    keys_b = b * base + np.concatenate([[base - 2], b[:-1]])
    order = keys_b.argsort(kind="stable")
    # Select entries of `b` with the same value, skipping those that also have the same predecessor.
    boundary_keys = np.array([a * base, keys_a, keys_a + 1, (a + 1) * base]).T
    lower_bounds, upper_bounds = (
        keys_b[order].searchsorted(boundary_keys).reshape(-1, 2).T
    )
    sizes = upper_bounds - lower_bounds
    indices = np.repeat(upper_bounds - sizes.cumsum(), sizes) + np.arange(sizes.sum())
    return np.array([np.repeat(np.arange(len(sizes)) // 2, sizes), order[indices]]).T


def previous_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    previous = np.full(len(values), -1)
    previous[order[1:]] = np.where(np.diff(values[order]) == 0, order[:-1], -1)
    return previous


def sliding_distinct_sums(
    weights: np.ndarray, previous: np.ndarray, width: int
) -> np.ndarray:
    """Sum the weights of the distinct values in the `width`-sized window starting at each index."""
    first_window = np.maximum(previous, np.arange(len(weights)) - width) + 1
    return (
        np.cumsum(np.bincount(first_window, weights, len(weights)) - weights) + weights
    )


def lookup_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in `sorted_keys`, or `len(sorted_keys)` if it is missing."""
    indices = sorted_keys.searchsorted(values)
    if len(sorted_keys):
        indices[sorted_keys[np.minimum(indices, len(sorted_keys) - 1)] != values] = len(
            sorted_keys
        )
    return indices


def group_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_group_start)
