import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import compute_benchmark_overlap
from tallyhouse.llm.expected_sql import BENCHMARK_CONTAMINATION
from tests.llm.support import (
    make_documents,
    make_random_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows


def compute_overlap(spark, docs, items):
    benchmark_df = with_clashing_columns(
        make_df(spark, "item_id bigint, text string", items)
    )
    return compute_benchmark_overlap(make_documents(spark, docs), benchmark_df)


def reference_overlap(docs, items) -> list[tuple]:
    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    ngram_index = {}
    for item_id, words in ((n, tokenize(text)) for n, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    rows = []
    for doc_id, words in {
        n: tokenize(text) for n, text in docs if n is not None
    }.items():
        matched_positions, matched_item_ids = set(), set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions |= set(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids),
                is_contaminated,
            )
        )
    return sorted(rows)


OVERLAP_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def test_sample_corpus_matches_reference_sql(spark, corpus):
    actual = collect_sorted_rows(queries.benchmark_contamination(spark, str(corpus)))
    assert actual == run_duckdb_query(
        BENCHMARK_CONTAMINATION, corpus, "documents", "benchmark"
    )
    assert any(row[-1] for row in actual)


def test_finds_all_ngram_matches_with_repeated_hashes(spark):
    rng = random.Random(0)

    def make_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices("ab", weights=[4, 1], k=n_words))

    docs = [(n, make_repetitive_text(rng.randrange(80))) for n in range(150)]
    items = [
        (n, make_repetitive_text(n_words))
        for n, n_words in enumerate([9, 11, 12, 13, 13, 14, 20, 40])
    ]
    assert collect_sorted_rows(
        compute_overlap(spark, docs, items), *OVERLAP_COLUMNS
    ) == reference_overlap(docs, items)


def test_handles_edge_case_rows_and_threshold_boundaries(spark, as_if_huge):
    question = make_random_text(1, 13)
    items = [
        (1, question),
        (1, question),
        (2, "Ünï"),
        (3, None),
        (4, "?!"),
        (None, "no name"),
    ]
    docs = [
        (1, f"{make_random_text(2, 247)} {question.upper().replace(' ', ', ')}"),
        (2, f"{question} {make_random_text(3, 248)}"),
        (3, question.rpartition(" ")[0]),
        (4, "ÜNï_ünï no-name"),
        (4, "ÜNï_ünï no-name"),
        (5, None),
        (6, ""),
        (7, f"{make_random_text(4, 150_000)} {question}"),
        (None, question),
    ]
    overlap_df = compute_overlap(spark, docs, items)
    assert collect_sorted_rows(overlap_df, *OVERLAP_COLUMNS) == reference_overlap(
        docs, items
    )
    assert collect_sorted_rows(
        overlap_df.filter("contaminated"), "doc_id", "spans"
    ) == [
        (1, [{"start": 247, "stop": 260}]),
        (4, [{"start": 0, "stop": 1}, {"start": 2, "stop": 4}]),
    ]


def test_handles_empty_tables(spark):
    assert collect_sorted_rows(
        compute_overlap(spark, [(1, "a b")], []), *OVERLAP_COLUMNS
    ) == [(1, 2, 0, [], False)]
    assert compute_overlap(spark, [], [(1, "a b")]).count() == 0
