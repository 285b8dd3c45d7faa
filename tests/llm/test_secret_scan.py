"""Tests for secret scanning and redaction. All credentials here are fake."""

import random
import re
from hashlib import sha256

from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import redact, scan_secrets
from tests.llm.support import make_documents, make_random_text, read_stored_rows
from tests.support import make_df, collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
OWN_TOKEN = "zq_7Kx2Vb9Lm4Rt8Yw3Hn6Pd"
COPIED_TOKEN = "zq_5Gs1Jc8Uf3Wn7Ek2Bz9Mt"


def reference_scan_row(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_sample_corpus_spans_match_reference_regex(spark, corpus):
    expected = sorted(
        reference_scan_row(*row)
        for row in read_stored_rows(corpus, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.secret_spans(spark, str(corpus)).drop("spans"))
        == expected
    )


def test_handles_edge_case_rows_and_length_boundaries(spark, tmp_path, as_if_huge):
    texts = [
        None,
        "",
        "😀é PassWord' : \"abcdefgh secret=1234567 API_key=12345678",
        "token:token: abcdefghij ſecret=abcdefghij",
        f"AKIA{'7' * 11} AKIA{'7' * 12}x {'a' * 31} {'b' * 32}",
        f"token={'c' * 40} AKIA{'1' * 32}",
        f"{make_random_text(1, 100_000)} " + "passwd=abcdefgh " * 2_000,
    ]
    rows = list(enumerate(texts))
    docs = make_documents(spark, [*rows, rows[2], (None, texts[2])])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    assert [row[:-1] for row in actual] == [reference_scan_row(*row) for row in rows]
    assert actual[5][-1] == "assign:0:46,hex:6:46,access:47:83,hex:51:83"


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    docs = make_documents(spark, [(1, f"😀 my_API_KEY' = 'abcdefgh' {OWN_TOKEN}")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digest = sha256(b"assign:5:25").hexdigest()
    actual = collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    assert actual == [(1, 1, 0, 0, digest, "assign:5:25,opaque:27:51")]


def test_fuzzed_input_spans_match_reference_regex(spark, tmp_path):
    fragments = [
        "token",
        "PASSWD=",
        "Secret: ",
        "apikey",
        "api_\u212aey=",
        "AKIA",
        "Q7" * 6,
        "a1" * 8,
    ]
    fragments += ["0f" * 16, "password", *"=:'\" .-/\t\n\0é😀\u0301\u2028"]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(2_000)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("spans")
    )
    assert actual == [reference_scan_row(*row) for row in rows]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [(n, f"use {COPIED_TOKEN} here", ["a", "b", None][n % 3]) for n in range(5)]
    rows += [(n, f"use {OWN_TOKEN} here", "a") for n in range(5, 45)]
    rows += [
        (45, "password=your_password_here", "a"),
        (46, "db://me:k3J9x!q2Zp@host", "b"),
    ]
    findings_df = scan_secrets(
        make_documents(spark, rows), repository="doc_id", owner="source"
    )
    grouped_findings = findings_df.groupBy(
        "kind", "verdict", "n_repositories", "n_owners", "is_reported"
    )
    assert collect_sorted_rows(grouped_findings.count()) == [
        ("assign", "placeholder", 1, 1, True, 1),
        ("login", "live", 1, 1, True, 1),
        ("opaque", "example", 5, 3, False, 5),
        ("opaque", "live", 40, 1, True, 40),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    text_with_secrets = f"é token={'ab12' * 10} and {OWN_TOKEN}"
    docs = make_documents(
        spark,
        [(1, text_with_secrets), (2, "a_long_but_quite_ordinary_name"), (3, None)],
    )
    redacted_df = redact(
        docs, scan_secrets(docs, "doc_id", "source").filter("is_reported")
    )
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars", "ranges") == [
        (1, "é token=[SECRET] and [SECRET]", 29, "extra"),
        (2, "a_long_but_quite_ordinary_name", 30, "extra"),
        (3, None, None, "extra"),
    ]


def test_redacts_all_secrets_in_long_document(spark):
    def make_config_text(value_fn) -> str:
        return "\r\n".join(
            f"{'é😀' * (n % 7)} token={value_fn(n)}" for n in range(40_000)
        )

    docs = make_documents(spark, [(1, make_config_text(lambda n: f"made-up-{n}"))])
    redacted_df = redact(
        docs, scan_secrets(docs, "doc_id", "source").filter("is_reported")
    )
    assert (
        redacted_df.first().text.splitlines()
        == make_config_text(lambda n: "[SECRET]").splitlines()
    )


def test_redaction_is_exact_at_boundary_offsets(spark):
    text = ("aé😀\n\u2028" * 200)[:768]
    offsets = (0, 1, 255, 256, 257, 511, 512, 767, 768)
    spans = list(enumerate((a, b) for a in offsets for b in offsets if a < b))
    findings_df = make_df(
        spark, "doc_id bigint, start int, stop int", [(n, *s) for n, s in spans]
    )
    redacted_df = redact(
        make_documents(spark, [(n, text) for n, _ in spans]), findings_df, mask="#"
    )
    expected = [(n, f"{text[:start]}#{text[stop:]}") for n, (start, stop) in spans]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == expected


def test_empty_table_has_no_findings(spark):
    assert scan_secrets(make_documents(spark, []), "doc_id", "source").count() == 0
