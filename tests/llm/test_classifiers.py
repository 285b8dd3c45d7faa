"""Tests for the quality and toxicity classifiers. Inline insults and junk text are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.folding import normalize_text
from tallyhouse.llm.quality import fit_quality_model, filter_by_quality
from tallyhouse.llm.toxicity import Lexicon, TermMatcher, fit_lexicon
from tallyhouse.llm.training import (
    SparseFeatures,
    fit_logistic,
    is_held_out,
    sample_labelled_documents,
    sigmoid,
)
from tests.llm.support import make_documents, make_random_text
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
CLASSIFIERS = [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS, ids=["quality", "toxicity"])
def test_predicts_both_classes_on_held_out_documents(spark, data_dir, query, label):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = query(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_rows(
            scored_df.filter("held_out").groupBy(label).avg("predicted")
        )
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.85


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS, ids=["quality", "toxicity"])
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, data_dir, tmp_path, query, label
):
    corpus_dir = str(data_dir / "sf0.001")
    flipped_label = when(is_held_out(), 1 - col(label)).otherwise(col(label))
    labels_df = read_table(spark, corpus_dir, "labels").withColumn(label, flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, corpus_dir)
    )


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOTS!!",
        "1d10t5",
        "іdіоts",
        "ｉｄｉｏｔｓ",
        "id\u200biots",
        "ídïots$$$",
        "!id!ots",
    ],
)
def test_normalizes_obfuscated_spellings(disguised):
    assert normalize_text(disguised) == "idiots"


def test_normalization_preserves_standalone_numbers():
    assert (
        normalize_text("room 455, 1oser, $cum")
        == f"room 455 {normalize_text('loser')} scum"
    )


def test_matcher_finds_words_and_stems_and_skips_exceptions():
    matcher = TermMatcher(["scum", "idiot*", "shut up"], ["pond scum", "idiot proof"])

    def match_term_indices(text: str) -> list[int]:
        return sorted(matcher.rates(text))

    assert match_term_indices("Scum! idiotic, SHUT  UP") == [0, 1, 2]
    assert match_term_indices("scumble hibiscum p0nd scum, an idiot-proof lid") == []
    assert matcher.rates("pond scum scum") == matcher.rates("you are scum")
    assert matcher.rates("scum scum")[0] == 2 * matcher.rates("scum here")[0]


def test_toxicity_score_is_length_normalized_and_handles_edge_cases(spark):
    texts = [
        None,
        "",
        "you sc\u0443m",
        "you 5cum",
        f"{make_random_text(1, 100_000)} scum",
    ]
    score_col = Lexicon({"scum": 40.0}).score()
    scores = [
        row[1]
        for row in collect_sorted_rows(
            make_documents(spark, enumerate(texts)).select("doc_id", score_col)
        )
    ]
    assert scores[0] == scores[1] == scores[2] < scores[4] < 0.1 and scores[3] > 0.9


def test_lexicon_learns_toxic_terms_but_not_context_words(spark):
    def make_text(n: int) -> str:
        insult = f" blorf{'aeo'[n % 3]}n blorf{'aeo'[n % 3]}s" if n < 60 else ""
        return (
            make_random_text(0 if n < 15 else n, 40)
            + f" {make_random_text(-n - 500, 1)}{insult}"
        )

    docs = make_documents(spark, [(n, make_text(n)) for n in range(400)])
    lexicon = fit_lexicon(
        docs, make_df(spark, LABELS_SCHEMA, [(n, int(n < 60)) for n in range(400)])
    )
    unseen_rows = [
        (0, "bl0rfish blorfy"),
        (1, f"{make_random_text(0, 2)} {make_random_text(999, 40)}"),
    ]
    assert collect_sorted_rows(
        make_documents(spark, unseen_rows).filter(lexicon.score() > 0.7), "doc_id"
    ) == [(0,)]


def test_quality_filter_scores_full_text_and_handles_edge_cases(spark):
    vocabulary = make_random_text(0, 300).split()

    def make_clean_text(seed: int, n_words: int) -> str:
        return " ".join(random.Random(seed).choices(vocabulary, k=n_words))

    def make_junk_text(seed: int, n_words: int) -> str:
        return make_clean_text(seed, n_words).upper().replace(" ", "### ")

    labelled_rows = [
        (n, (make_junk_text, make_clean_text)[n % 2](n, 30 + n)) for n in range(200)
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (200, None),
        (201, 1),
        (None, 0),
        (999, 1),
    ]
    edge_cases = [
        (200, make_clean_text(1, 50_000)),
        (201, None),
        (202, " "),
        (203, make_clean_text(2, 500) + make_junk_text(3, 9_000)),
    ]
    docs = make_documents(
        spark,
        [*labelled_rows, *edge_cases, edge_cases[0], (None, make_random_text(4, 80))],
    )
    filtered_df = filter_by_quality(
        docs, fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert filtered_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        *range(1, 200, 2),
        200,
        200,
    ]


def test_models_fall_back_to_priors_without_labels(spark):
    empty_df = make_documents(spark, [])
    labels_df = make_df(spark, LABELS_SCHEMA, [])
    score_cols = (
        fit_quality_model(empty_df, labels_df).score(),
        fit_lexicon(empty_df, labels_df).score() > 0.7,
    )
    docs = make_documents(spark, [(1, "good day"), (2, "stupid idiot")])
    assert collect_sorted_rows(docs.select("doc_id", *score_cols)) == [
        (1, 0.5, False),
        (2, 0.5, True),
    ]
    assert empty_df.select(*score_cols).count() == 0


def test_stratified_sample_is_capped_per_class_and_reweighted(spark):
    docs = make_documents(spark, [(n, f"text {n}") for n in range(1_010)])
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n >= 1_000)) for n in range(1_010)]
    )
    sample = sample_labelled_documents(docs, labels_df, rows_per_class=50)
    assert collect_sorted_rows(sample.rows.groupBy("label").count()) == [
        (0, 50),
        (1, 10),
    ]
    assert sample.row_weights(np.array([0, 1])).tolist() == [20, 1]


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(values @ [2.0, -1.0] + 0.5)
    features = SparseFeatures(*np.indices(values.shape).reshape(2, -1), values.ravel())
    weights = fit_logistic(features, labels, np.ones(20_000), np.zeros(3), ridge=0.01)
    assert weights == pytest.approx([2.0, -1.0, 0.5], abs=0.07)
