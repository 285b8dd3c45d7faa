"""Tests for excluding and editing documents when the ID list is too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import left

from tallyhouse.execution import save_table
from tallyhouse.llm.corpus import apply_text_edits, exclude_documents
from tallyhouse.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.support import make_documents
from tests.support import collect_sorted_rows

IDS = range(2000)


@pytest.fixture
def docs(spark, configure, tmp_path):
    configure(
        {BROADCAST_LIMIT_SETTING: 4096, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    rows = [(None, "no id"), *((n, f"text {n}") for n in IDS)]
    return save_table(make_documents(spark, rows), str(tmp_path / "documents"))


def test_excludes_documents_and_prefilters_before_shuffle(docs, capsys):
    filtered_df = exclude_documents(docs, docs.filter("doc_id % 4 = 0"))
    filtered_df.explain()
    plan = capsys.readouterr().out
    (pre_shuffle_plan,) = re.findall(
        r"Exchange hash(?:(?!Scan).)*FileScan", plan, re.DOTALL
    )
    assert "BroadcastHashJoin" in pre_shuffle_plan
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (n, f"text {n}") for n in IDS if n % 4
    ]


def test_applies_edits_only_to_matching_documents(docs):
    spans_df = docs.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "0 AS start", "2 AS stop"
    )
    edited_df = apply_text_edits(
        docs, spans_df, lambda text, ranges: left(text, ranges[0]["stop"])
    )
    assert edited_df.dtypes == docs.dtypes
    texts = [f"text {n}" if n % 4 else "te" for n in IDS]
    expected = [(n, text, len(text)) for n, text in enumerate(texts)]
    assert collect_sorted_rows(edited_df, "doc_id", "text", "n_chars") == expected
