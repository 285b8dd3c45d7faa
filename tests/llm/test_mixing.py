from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import assign_cyclic_weights, permute_index, plan_mix
from tests.llm.support import make_documents, read_stored_rows
from tests.support import make_df, collect_sorted_rows


def make_numbered_text(doc_id: int, n_words: int) -> str:
    return " ".join(f"{doc_id}:{n}" for n in range(n_words))


def reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (source_sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            over_cap := [
                s
                for s, weight in uncapped_weights.items()
                if weight * scale > 3 * source_sizes[s]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * source_sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(usage_df, rows):
    doc_sizes = {n: len((text or "").encode().split()) for n, text, _ in rows}
    source_sizes = Counter()
    sampled_tokens = Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    targets = reference_targets(source_sizes)
    usage_rows = usage_df.collect()
    assert sorted((row.doc_id, row.size) for row in usage_rows) == sorted(
        doc_sizes.items()
    )
    for row in usage_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = targets[row.source] / max(source_sizes[row.source], 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=0.5)


def test_sample_corpus_meets_token_targets(spark, corpus):
    rows = read_stored_rows(corpus, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, str(corpus)), rows)


def test_handles_edge_cases_and_redistributes_excess_from_capped_sources(
    spark, as_if_huge
):
    source_sizes = {
        "": 7,
        "B": 0,
        "a": 900,
        "b": 3_000,
        "é": 60_000,
        "😀": 9_000,
        None: 5_000,
    }
    rows = [
        (n, make_numbered_text(n, size), source)
        for n, (source, size) in enumerate(source_sizes.items())
    ]
    rows += [(10, None, "a"), (11, " \t", None), (12, "no\u00a0break", "\uffff")]
    docs = make_documents(spark, [*rows, rows[2], (None, "lost", "a")])
    assert_meets_targets(plan_mix(docs, assign_cyclic_weights(docs)).usage(), rows)


def test_blocks_contain_planned_tokens_regardless_of_partitioning(spark):
    rows = [
        (n, make_numbered_text(n, n % 37), "abc"[min(n % 9, 2)]) for n in range(900)
    ]
    weights_df = make_df(
        spark, "source string, weight double", [("a", 1.0), ("b", 0.0), ("c", 3.0)]
    )
    docs = make_documents(spark, [*rows, rows[5]])
    mix = plan_mix(docs, weights_df, block_tokens=8, blocks_per_shard=64)
    blocks = collect_sorted_rows(mix.blocks(docs))
    repartitioned_mix = plan_mix(
        docs.repartition(5), weights_df, block_tokens=8, blocks_per_shard=64
    )
    assert collect_sorted_rows(repartitioned_mix.blocks(docs)) == blocks

    assert [block[:2] for block in blocks] == [
        divmod(n, 64) for n in range(len(blocks))
    ]
    assert all(len(text.split()) == n_tokens for *_, n_tokens, _, text in blocks)
    assert sum(n_tokens != 8 for *_, n_tokens, _, _ in blocks) <= 4
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for *_, text in blocks for token in text.split()
    )
    assert tokens_per_doc == dict(
        collect_sorted_rows(mix.usage().filter("taken > 0"), "doc_id", "taken")
    )

    epochs = [epoch for _, _, source, epoch, *_ in blocks if source == "a"]
    assert epochs == sorted(epochs) and set(epochs) == {0, 1, 2}
    counts_per_shard = np.bincount(
        [shard for shard, _, source, *_ in blocks if source == "a"]
    )[:-1]
    assert counts_per_shard.mean() == pytest.approx(64 / 4, rel=0.05)
    assert counts_per_shard.var() == pytest.approx(64 * 1 / 4 * 3 / 4, rel=0.6)


def test_permutations_are_bijective_and_key_dependent(spark):
    cases = [
        (size, key, n)
        for size in (1, 2, 7, 1000)
        for key in (1, 2)
        for n in range(size)
    ]
    permuted_df = make_df(spark, "size long, key long, n long", cases).withColumn(
        "to", permute_index(col("n"), col("size"), col("key"))
    )
    rows = collect_sorted_rows(permuted_df)
    assert sorted((size, key, new_index) for size, key, _, new_index in rows) == cases
    permutations = [
        range(1000),
        *([row[3] for row in rows if row[:2] == (1000, key)] for key in (1, 2)),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.1


def test_handles_corpora_without_tokens(spark):
    for rows, expected in [([], []), ([(1, "")], [(1, 0, 0, 0.0, 0, "web")])]:
        docs = make_documents(spark, rows)
        assert (
            collect_sorted_rows(plan_mix(docs, assign_cyclic_weights(docs)).usage())
            == expected
        )
