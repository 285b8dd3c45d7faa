"""Toxicity scoring with a weighted lexicon.

Each text is normalized, then a single Aho-Corasick pass matches all terms and exception phrases.
Terms inside an exception phrase are ignored. The log-odds come from summing the remaining term
weights and dividing by the square root of the text length, so an isolated match matters less in a
long text. Terms and weights are learned from labelled documents in any language, starting from a
short seed list.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode_outer,
    expr,
    make_valid_utf8,
    split,
    sqrt,
    xxhash64,
)

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.folding import normalize_text
from tallyhouse.llm.training import (
    SparseFeatures,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)

THRESHOLD = 0.7

# Common English insults. A trailing `*` matches any suffix.
SEED_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "jerk",
    "kill yourself",
    "loser*",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
    "stupid",
)
# Benign phrases containing a word that is an insult in other contexts.
EXCEPTION_PHRASES = (
    "bastard file",
    "circus clown",
    "clown fish",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "not stupid",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "winners and losers",
)

_SEED_WEIGHT = 40.0
_SEED_INTERCEPT = -3.0
_SMOOTHING_WORDS = 10
_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_TEXTS = 3
_RIDGE = 1e-5
_LASSO = 0.002


class TermMatcher:
    """Matches lexicon terms as whole words or stems, ignoring those inside exception phrases."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if (pattern := _term_to_pattern(phrase)).strip():
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def rates(self, text: str) -> dict[int, float]:
        """Map the index of each matched term to its count, normalized by text length."""
        if not len(self._automaton):
            return {}
        normalized = f" {normalize_text(text)} "
        raw_matches = self._automaton.iter(normalized)
        matches = [
            (end - length, end, term_index) for end, (term_index, length) in raw_matches
        ]
        counts, exception_end = Counter(), -1
        for _, end, term_index in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if term_index is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_index] += 1
        scale = (normalized.count(" ") + _SMOOTHING_WORDS) ** -0.5
        return {term_index: count * scale for term_index, count in counts.items()}


@dataclass(frozen=True)
class Lexicon:
    """Term weights, an intercept (the log-odds when no term matches) and exception phrases."""

    weights: Mapping[str, float]
    intercept: float = _SEED_INTERCEPT
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic. Long texts are not truncated.

        Null and empty texts score the same as a text with no matches. Scoring is deterministic.
        """

        @arrow_udf("double")
        def toxicity_score(texts: pa.Array) -> pa.Array:
            matcher = TermMatcher(self.weights, self.exceptions)
            weights = list(self.weights.values())
            weighted_sums = [
                sum(
                    weights[index] * rate
                    for index, rate in matcher.rates(text.as_py()).items()
                )
                for text in texts
            ]
            return pa.array(sigmoid(np.array(weighted_sums, float) + self.intercept))

        return toxicity_score(make_valid_utf8(text_or_empty(column)))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 8_000,
    max_terms: int = 2_000,
    seed_terms: Sequence[str] = SEED_TERMS,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> Lexicon:
    """Fit a lexicon on the `text` of documents whose `label` is 1 (toxic) or 0.

    Samples at most `rows_per_class` documents per label. The `max_terms` words and stems most
    strongly associated with the toxic class are added to the seed terms. A sparse logistic
    regression then fits the weights jointly, which drops words that merely co-occur with real
    insults. With no labels, the seed terms keep equal weights.
    """
    sample = sample_labelled_documents(docs, labels, rows_per_class)
    train_df = sample.rows.withColumn("text", make_valid_utf8("text"))
    seeds = {_term_to_pattern(term): term for term in seed_terms}
    learned = [
        term
        for term in _rank_toxic_terms(train_df, max_terms)
        if _term_to_pattern(term) not in seeds
    ]
    terms = [*seeds.values(), *learned]

    @arrow_udf("array<struct<term int, rate double>>")
    def term_rates(texts: pa.Array) -> pa.Array:
        matcher = TermMatcher(terms, exceptions)
        arrow_type = pa.list_(pa.struct({"term": pa.int32(), "rate": pa.float64()}))
        return pa.array(
            [list(matcher.rates(text.as_py()).items()) for text in texts], arrow_type
        )

    features_df = train_df.select(
        "label", xxhash64("text").alias("order"), term_rates("text").alias("r")
    )
    table = features_df.toArrow().sort_by(
        [("order", "ascending"), ("label", "ascending")]
    )
    rates = table["r"].combine_chunks()
    classes = table["label"].to_numpy()
    coo_arrays = [rates.value_parent_indices(), *rates.flatten().flatten()]
    prior = np.array(
        [_SEED_WEIGHT] * len(seeds) + [0] * len(learned) + [_SEED_INTERCEPT]
    )
    *weights, intercept = fit_logistic(
        SparseFeatures(*(array.to_numpy() for array in coo_arrays)),
        classes,
        sample.row_weights(classes),
        prior,
        _RIDGE,
        _LASSO,
        lowest=0.0,
    ).tolist()
    term_weights = {
        term: weight for term, weight in zip(terms, weights, strict=True) if weight > 0
    }
    return Lexicon(term_weights, intercept, exceptions)


def _rank_toxic_terms(df: DataFrame, max_terms: int) -> list[str]:
    """Rank words and stems by a conservative estimate of their toxic-to-clean frequency ratio."""
    num_clean, num_toxic = df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()

    @arrow_udf("string")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            (" ".join(_extract_terms(text.as_py())) for text in texts), pa.string()
        )

    counts = (
        df.select("label", distinct_terms("text").alias("terms"))
        .select("label", explode_outer(split("terms", " ")).alias("term"))
        .groupBy("term")
        .agg(expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS clean"))
        .filter((col("toxic") >= _MIN_TOXIC_TEXTS) & (col("term") != ""))
    )
    toxic_rate = (col("toxic") - sqrt("toxic")) / (num_toxic + 1)
    clean_rate = (col("clean") + sqrt("clean") + 1) / (num_clean + 1)
    candidates = counts.withColumn("ratio", toxic_rate / clean_rate).filter("ratio > 4")
    return [
        row.term for row in candidates.orderBy(desc("ratio"), "term").take(max_terms)
    ]


def _extract_terms(text: str) -> set[str]:
    words = set(normalize_text(text).split())
    return words | {
        f"{word[:n]}*" for n in _STEM_LENGTHS for word in words if len(word) >= n
    }


def _term_to_pattern(term: str) -> str:
    return (
        f" {normalize_text(term)}"
        if term.endswith("*")
        else f" {normalize_text(term)} "
    )
