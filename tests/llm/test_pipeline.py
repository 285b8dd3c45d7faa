import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.execution import materialize_as_table
from tallyhouse.llm.corpus import read_table
from tests.llm.support import make_documents, read_stored_rows, with_clashing_columns
from tests.support import make_df, collect_sorted_rows

COPY, JUNK, LEAK, SECRET, BLANK = range(10_000, 10_005)


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Return the input, with a synthetic case injected per stage, and each stage's output."""
    texts = dict(read_stored_rows(corpus, "documents", "doc_id", "text"))
    high_quality_texts = [
        texts[n]
        for n, label in read_stored_rows(corpus, "labels", "doc_id", "quality")
        if label
    ]
    clean_texts = [
        " ".join(reversed(text.split()[:200]))
        for text in high_quality_texts
        if len(text) > 2_000
    ]
    benchmark_text = max(
        (text for (text,) in read_stored_rows(corpus, "benchmark", "text")), key=len
    )
    injected_rows = [
        (-1, clean_texts[0]),
        (-1, clean_texts[0]),
        (None, clean_texts[1]),
        (COPY, clean_texts[0].replace(" ", "\n", 3)),
        (JUNK, clean_texts[2].upper().replace(" ", "!! ")),
        (LEAK, f"{clean_texts[3]} {benchmark_text}"),
        (SECRET, f"{clean_texts[4]} password=q7Zk29xTm4"),
        (BLANK, None),
    ]
    injected_df = make_df(spark, "doc_id bigint, text string", injected_rows)
    docs = read_table(spark, str(corpus), "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    stage_dfs = [with_clashing_columns(docs)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_as_table(stage(spark, stage_dfs[-1], str(corpus))))
    return stage_dfs


def test_each_stage_removes_expected_documents(outputs):
    injected_filter = "doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 9999"
    assert [
        [n for (n,) in collect_sorted_rows(docs.filter(injected_filter), "doc_id")]
        for docs in outputs[1:5]
    ] == [
        [None, -1, -1, COPY, LEAK, SECRET],
        [-1, LEAK, SECRET],
        [-1, SECRET],
        [-1, SECRET],
    ]
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[1:5])
    assert outputs[4].count() > 0.7 * outputs[0].count()


def test_redacts_secrets_and_preserves_other_text(outputs):
    before, after = (
        dict(collect_sorted_rows(docs, "doc_id", "text")) for docs in outputs[3:5]
    )
    assert after[SECRET] == before[SECRET].replace("q7Zk29xTm4", "[SECRET]")
    assert all(after[n] == text or "[SECRET]" in after[n] for n, text in before.items())


def test_shards_preserve_token_count_and_contain_only_retained_text(outputs):
    retained_texts = dict(collect_sorted_rows(outputs[4], "doc_id", "text"))
    blocks = outputs[5].collect()
    total_tokens = sum(len(text.split()) for text in retained_texts.values())
    assert sum(block.n_tokens for block in blocks) == pytest.approx(
        total_tokens, abs=11
    )
    for block in blocks:
        for doc_id, segment in zip(block.doc_ids, block.text.split("\n"), strict=True):
            assert segment in " ".join(retained_texts[doc_id].split())


def test_handles_empty_corpus(spark, corpus, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        empty_df = read_table(spark, str(corpus), name).filter(lit(False))
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
