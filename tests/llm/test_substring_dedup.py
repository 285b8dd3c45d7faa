import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, substring_dedup
from tallyhouse.llm.compact_windows import compact_windows
from tallyhouse.llm.substring_dedup import remove_passages, find_duplicate_passages
from tests.llm.support import make_documents, make_random_text, read_stored_rows
from tests.support import LARGE_DATA_CONF, make_df, collect_sorted_rows


def assert_sound_and_complete(passages: list[tuple], rows) -> None:
    """Assert that Jaccard similarities are correct and all exact 50-word duplicates are covered."""
    words = {
        n: tuple((text or "").encode().lower().split())
        for n, text in rows
        if n is not None
    }

    def get_shingles(doc_id: int, start: int, stop: int) -> set:
        assert start >= 0 and start + 50 <= stop <= len(words[doc_id])
        return {words[doc_id][pos : pos + 5] for pos in range(start, stop - 4)}

    covered = defaultdict(set)
    for *spans, similarity in passages:
        shingles = get_shingles(*spans[:3])
        source_shingles = get_shingles(*spans[3:])
        assert similarity == pytest.approx(
            len(shingles & source_shingles) / len(shingles | source_shingles)
        )
        assert similarity >= 0.8 and spans[3] < spans[0]
        covered[spans[0]].update(range(*spans[1:3]))
    first_doc_by_hash = {}
    for doc_id, text in sorted(words.items()):
        for pos in range(len(text) - 49):
            if (
                first_doc_by_hash.setdefault(hash(text[pos : pos + 50]), doc_id)
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(pos, pos + 50)), (doc_id, pos)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1), st.integers(1, 8)
)
def test_compact_windows_yield_each_sliding_minimum_exactly_once(texts, width):
    values = np.array([value for text in texts for value in text], np.uint64)
    stops = np.cumsum([len(text) for text in texts])
    starts = stops - [len(text) for text in texts]
    actual = [
        (pos, key)
        for level in compact_windows(values, starts, stops, width)
        for key, first, last in zip(*level, strict=True)
        for pos in range(first, last + 1)
    ]
    positions = [
        pos
        for a, b in zip(starts, stops, strict=True)
        for pos in range(a, b - width + 1)
    ]
    assert sorted(actual) == [
        (pos, values[pos : pos + width].min()) for pos in positions
    ]


def test_sample_corpus_matches_brute_force(spark, corpus):
    passages = collect_sorted_rows(queries.substring_duplicates(spark, str(corpus)))
    assert passages
    assert_sound_and_complete(
        passages, read_stored_rows(corpus, "documents", "doc_id", "text")
    )


def test_finds_near_duplicates_without_long_exact_match(spark):
    rows = []
    for n in range(100):
        passage = make_random_text(n, 100).split()
        rows.append(
            (
                n,
                " ".join(
                    [
                        make_random_text(1000 + n, 70),
                        *passage,
                        make_random_text(2000 + n, 70),
                    ]
                ),
            )
        )
        passage[30], passage[64] = "changed", "two words"
        rows.append(
            (
                100 + n,
                " ".join(
                    [
                        make_random_text(3000 + n, n),
                        *passage,
                        make_random_text(4000 + n, 40),
                    ]
                ),
            )
        )
    passages = collect_sorted_rows(find_duplicate_passages(make_documents(spark, rows)))
    assert_sound_and_complete(passages, rows)
    expected = {(100 + n, n, n + 101, n, 70, 170) for n in range(100)}
    actual = {passage[:6] for passage in passages}
    assert actual <= expected and len(actual) >= 95


def test_finds_duplicates_when_earlier_documents_contain_only_fragments(
    spark, as_if_huge
):
    rng = random.Random(0)
    lines = [make_random_text(n, 18) for n in range(6)]
    rows = [
        (
            n,
            " ".join(
                [
                    make_random_text(n + 9, 30),
                    *rng.choices(lines, k=1 + n // 100),
                    make_random_text(n + 900, 9),
                ]
            ),
        )
        for n in range(400)
    ]
    passages = collect_sorted_rows(find_duplicate_passages(make_documents(spark, rows)))
    assert passages
    assert_sound_and_complete(passages, rows)


@pytest.mark.parametrize("is_huge", [False, True])
def test_finds_near_duplicates_when_earlier_documents_share_lines(
    spark, configure, is_huge
):
    configure(LARGE_DATA_CONF if is_huge else {})
    rows = []
    for n in range(0, 300, 10):
        lines = [make_random_text(n + k, 20) for k in range(3)]
        passage = " ".join(lines).split()
        edited = [*passage[:30], "changed", *passage[31:]]
        texts = [*lines, " ".join(passage), " ".join(edited)]
        for k, text in enumerate(texts, n):
            rows.append(
                (
                    k,
                    f"{make_random_text(1000 + k, 40)} {text} {make_random_text(2000 + k, 40)}",
                )
            )
    passages = collect_sorted_rows(find_duplicate_passages(make_documents(spark, rows)))
    assert_sound_and_complete(passages, rows)
    expected = [(n + 4, 40, 100, n + 3, 40, 100) for n in range(0, 300, 10)]
    assert [passage[:6] for passage in passages] == expected
    covered = {(p[0], pos) for p in passages for pos in range(*p[1:3])}
    assert covered == find_near_duplicate_word_positions(rows)


def test_near_duplicate_passages_do_not_depend_on_batch_size(spark, monkeypatch):
    rng = random.Random(0)
    base_words = make_random_text(0, 150).split()
    rows = [
        (
            n,
            " ".join(
                word if rng.random() > 0.04 else f"edit{n % 7}" for word in base_words
            ),
        )
        for n in range(200)
    ]
    passages = collect_sorted_rows(find_duplicate_passages(make_documents(spark, rows)))
    assert passages
    assert_sound_and_complete(passages, rows)
    monkeypatch.setattr(substring_dedup, "_WORDS_AT_ONCE", 1_000)
    monkeypatch.setattr(substring_dedup, "_SOURCE_CELLS", 20_000)
    assert (
        collect_sorted_rows(find_duplicate_passages(make_documents(spark, rows)))
        == passages
    )


def find_near_duplicate_word_positions(rows) -> set[tuple[int, int]]:
    """Return the (doc_id, position) of every word in a near-duplicate 50-word window.

    Each window is compared with those in earlier documents that share its first and last shingle.
    """
    seen_windows = defaultdict(list)
    duplicate_positions = set()
    for doc_id, text in sorted(rows):
        words = tuple(text.split())
        shingles = [words[pos : pos + 5] for pos in range(len(words) - 4)]
        for pos in range(len(words) - 49):
            window, candidates = (
                set(shingles[pos : pos + 46]),
                seen_windows[shingles[pos], shingles[pos + 45]],
            )
            if any(
                n < doc_id and len(window & s) / len(window | s) >= 0.8
                for n, s in candidates
            ):
                duplicate_positions.update(
                    (doc_id, word_pos) for word_pos in range(pos, pos + 50)
                )
            candidates.append((doc_id, window))
    return duplicate_positions


def test_finds_and_removes_passages_in_edge_case_rows(spark):
    passage = make_random_text(1, 50)
    too_short = make_random_text(2, 49)
    long_text = make_random_text(3, 120_000)
    first = f"{passage} {make_random_text(4, 60)} {too_short}"
    second = f" a\n{passage.upper()}\nb {too_short}"
    texts = [None, "", first, second, f"{long_text} {passage}"]
    rows = list(enumerate([*texts, "la " * 5_000, "la " * 60 + "end"]))
    docs = make_documents(spark, [*rows, rows[2], rows[3], (None, passage)])
    passages = find_duplicate_passages(docs)
    assert collect_sorted_rows(
        passages, "doc_id", "start", "stop", "source_doc_id"
    ) == [
        (3, 1, 51, 2),
        (4, 120_000, 120_050, 2),
        (6, 0, 60, 5),
    ]
    expected_texts = dict(rows) | {
        3: f" a\nb {too_short}",
        4: f"{long_text} ",
        6: "end",
    }
    assert (
        dict(collect_sorted_rows(remove_passages(docs, passages), "doc_id", "text"))
        == expected_texts
    )


def test_empty_table_has_no_passages(spark):
    assert find_duplicate_passages(make_documents(spark, [])).count() == 0


def test_removes_many_passages_from_very_long_text(spark):
    num_lines = 50_000
    text = "".join(f"kept{n} gone  too\n" for n in range(num_lines))
    docs = make_documents(
        spark, [(1, text), (2, " all gone "), (3, "\tfirst second third"), (4, None)]
    )
    spans = [(1, 3 * n + 1, 3 * n + 3) for n in range(num_lines)] + [
        (2, 0, 2),
        (3, 1, 9),
    ]
    cleaned = remove_passages(
        docs, make_df(spark, "doc_id bigint, start int, stop int", spans)
    )
    (_, long_text), *other_rows = collect_sorted_rows(cleaned, "doc_id", "text")
    assert long_text.split(" ") == [*(f"kept{n}" for n in range(num_lines)), ""]
    assert other_rows == [(2, ""), (3, "\tfirst "), (4, None)]
