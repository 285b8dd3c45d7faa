import random
import time

import numpy as np
import pytest

from tallyhouse.llm.compact_windows import hash_ngrams, find_similar_ranges
from tallyhouse.llm.passage_ends import SourceShingleIndex, ShingleSpan


def test_finds_similar_passage_next_to_heavily_edited_text():
    source = np.arange(72, dtype=np.uint32)
    query = source.copy()
    query[[30, 61]] = 1000, 2000
    actual = list(
        find_similar_ranges(hash_ngrams(query, 5), hash_ngrams(source, 5), 46, 0.8)
    )
    assert actual == [(range(57), range(57), 52 / 62)]


@pytest.mark.parametrize("kinds", [6, 20, 1000])
def test_covers_all_aligned_ranges_found_by_brute_force(kinds):
    def jaccard_similarity(left: list[int], right: list[int]) -> float:
        return len(set(left) & set(right)) / len(set(left) | set(right))

    rng, min_length = random.Random(kinds), 8
    for _ in range(100):
        source = rng.choices(range(kinds), k=40)
        edits = [
            rng.choices([[v], [], [-n], [v, -n]], [12, 1, 1, 1])
            for n, v in enumerate(source)
        ]
        query = [value for (edit,) in edits for value in edit]
        covered_positions = set()
        for query_range, source_range, score in find_similar_ranges(
            np.array(query), np.array(source), min_length, 0.8
        ):
            assert (
                score
                == jaccard_similarity(
                    [query[i] for i in query_range], [source[j] for j in source_range]
                )
                >= 0.8
            )
            assert min(len(query_range), len(source_range)) >= min_length
            covered_positions.update(query_range)
        matches = [
            (i, j)
            for i in range(len(query))
            for j in range(len(source))
            if query[i] == source[j]
        ]
        for i, j in matches:
            for last_i, last_j in matches:
                windows = query[i : last_i + 1], source[j : last_j + 1]
                if (
                    min(map(len, windows)) >= min_length
                    and jaccard_similarity(*windows) >= 0.8
                ):
                    assert covered_positions.issuperset(range(i, last_i + 1))


def test_rejects_long_dissimilar_periodic_sequences_quickly():
    source = np.tile(np.arange(30, dtype=np.uint32), 200)
    query = np.where(source == 7, 99, source)
    start_time = time.process_time()
    assert not list(
        find_similar_ranges(hash_ngrams(query, 5), hash_ngrams(source, 5), 46, 0.8)
    )
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("kinds", [4, 25, 120, 5000])
def test_pruning_retains_every_source_matching_an_uncovered_shingle(kinds):
    rng = random.Random(kinds)
    min_length = 8
    n_checked = 0

    def apply_random_edits(text: list[int]) -> np.ndarray:
        rotation = rng.choice([0, 0, rng.randrange(len(text))])
        edits = (
            rng.choices([[v], [], [rng.randrange(2 * kinds)], [v, -n]], [12, 1, 1, 1])[
                0
            ]
            for n, v in enumerate(
                text[rotation:] + text[:rotation], rng.randrange(1000)
            )
        )
        return np.array([value for edit in edits for value in edit])

    for _ in range(150):
        base = rng.choices(range(kinds), k=40)
        query_span, texts = ShingleSpan(apply_random_edits(base), min_length, 0.8), [
            apply_random_edits(base) for _ in range(8)
        ]
        is_uncovered = query_span.places == rng.choice(query_span.places)
        nearest_stops = query_span.nearest_stops(is_uncovered)
        doc_frequencies = sum(np.isin(query_span.shingles, text) for text in texts)
        source_index = SourceShingleIndex(texts, np.sort(query_span.shingles))
        candidate_mask = source_index.holding(
            query_span.shingles[
                query_span.telling_shingles(doc_frequencies, nearest_stops)
            ]
        )
        candidates = source_index.possible(
            np.flatnonzero(candidate_mask), query_span, nearest_stops
        )
        for n, text in enumerate(texts):
            if any(
                is_uncovered[query_range].any()
                for query_range, _, _ in find_similar_ranges(
                    query_span.shingles, text, min_length, 0.8
                )
            ):
                n_checked += 1
                assert n in candidates
    assert n_checked > 100


def test_prunes_near_duplicates_by_source_only_shingles_before_verification():
    base = np.arange(122, dtype=np.uint32)
    query_span = ShingleSpan(
        hash_ngrams(np.where(np.isin(base, [39, 43, 78, 82]), 999, base), 5), 46, 0.8
    )
    near_duplicates = [
        hash_ngrams(np.where(base == n, 1000, base), 5) for n in range(122)
    ]
    source_index = SourceShingleIndex(
        [*near_duplicates, query_span.shingles], np.sort(query_span.shingles)
    )
    nearest_stops = query_span.nearest_stops(np.ones(len(query_span.places), bool))
    assert query_span.possible_members(
        np.isin(query_span.shingles, near_duplicates[121]), nearest_stops
    ).any()
    assert source_index.possible(
        np.arange(123), query_span, nearest_stops
    ).tolist() == [122]
