"""URL filtering with allow/block rules, falling back to a word-based classifier.

Site names concatenate words, so a unigram model segments them using the Viterbi path through all
known words in the name. Multinomial naive Bayes then scores the words in the host and path. Word
counts and weights are joined as DataFrames, so the vocabulary never has to fit in memory.
"""

import html
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    when,
)

from tallyhouse.execution import materialize, materialize_as_table
from tallyhouse.llm.corpus import lower_ascii, extract_matches, text_or_empty
from tallyhouse.operators.lookup import join_lookup

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate adult, gambling, drug-selling, piracy and advertising sites.
BLOCK_WORDS = (
    "adult",
    "escort",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "poker",
    "pills",
    "viagra",
    "keygen",
    "warez",
    "ads",
    "adserver",
    "spam",
)

# Consecutive letters, in chunks of up to the maximum DNS label length.
_NAME_PATTERN = r"\p{L}{1,63}"
_MAX_WORD_LENGTH = 24
# Each letter makes an out-of-vocabulary word ten times less likely.
_UNKNOWN_LETTER_COST = math.log(10)
# Total pseudocount added to each class, distributed by word frequency across both classes.
_SMOOTHING_WORDS = 1.0

_TAG_END_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?:>|\z)"""
# Group 2 is empty for inline tags that can occur inside a word, and a separator for other tags.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|template)[\s/>].*?(?:</\1\s*>|\z)"
    rf"|</?(?:b|i|u|em|strong|span|mark|wbr)(?=[\s/>]){_TAG_END_PATTERN}|(<)[a-z/!?]{_TAG_END_PATTERN}"
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class NaiveBayes:
    """Models the log-odds of blocking as `prior` plus the `weight` of each `word` occurrence."""

    weights: DataFrame
    prior: float

    def score(self, words: DataFrame) -> DataFrame:
        """Return the `log_odds` for each `page_id`. Unseen words have zero weight."""
        weighted_words = join_lookup(words, self.weights, ["word"], "left")
        weight_sum = coalesce(F.sum("weight"), lit(0)).cast("double")
        return weighted_words.groupBy("page_id").agg(
            (weight_sum + self.prior).alias("log_odds")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    vocabulary: DataFrame,
    labels: DataFrame | None = None,
    block_words: Sequence[str] = BLOCK_WORDS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_score` for every `url`.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a page
    is blocked when its score exceeds 0.5. The classifier is trained on `labels` (`page_id`,
    `is_blocked`). If omitted, URLs containing any of `block_words` are labelled as blocked.
    `vocabulary` holds the `count` of each `word`, as returned by `count_words`.

    A null URL or one without `://` has an empty host and path, and is scored by the prior alone.
    URLs are never truncated. Pages are deduplicated by `page_id`, a score of exactly 0.5 is
    allowed, and empty input produces empty output.
    """
    urls = (
        pages.filter("page_id IS NOT NULL")
        .groupBy("page_id")
        .agg(F.max("url").alias("url"))
    )
    urls = materialize_as_table(urls.select("page_id", *_parse_host_and_path()))
    block_word_array = array(*map(lit, block_words)).cast("array<string>")
    block_vocab = pages.sparkSession.range(1).select(explode(block_word_array), lit(1))
    words = materialize_as_table(
        tokenize_urls(urls, vocabulary.select("word", "count").union(block_vocab))
    )
    if labels is None:
        has_block_word = bool_or(col("word").isin(*block_words))
        labels = words.groupBy("page_id").agg(has_block_word.alias("is_blocked"))
    model = fit_naive_bayes(words, labels)

    log_odds = coalesce("log_odds", lit(model.prior))
    model_verdict = when(log_odds > 0, BLOCK).otherwise(ALLOW)
    return (
        urls.join(model.score(words), "page_id", "left")
        .withColumn("fit", _match_longest_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            coalesce("fit.verdict", model_verdict).alias("verdict"),
            (0.5 + 0.5 * tanh(log_odds / 2)).alias("block_score"),
        )
    )


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return the `count` of each lowercased `word` in a text column."""
    words = df.select(
        explode(extract_matches(lower(text), _NAME_PATTERN)).alias("word")
    )
    return words.groupBy("word").count()


def extract_page_text() -> Column:
    """Extract the title and body of `html`, decoding entities and stripping markup.

    Scripts and styles are removed. Each tag that separates words is replaced with `<`.
    """

    @arrow_udf("string")
    def unescape_html(texts: pa.Array) -> pa.Array:
        return pa.array((html.unescape(text.as_py()) for text in texts), pa.string())

    return unescape_html(
        make_valid_utf8(regexp_replace(text_or_empty("html"), _MARKUP_PATTERN, "$2"))
    )


def tokenize_urls(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Tokenize `host` and `path` into (`page_id`, `word`) rows, segmenting each name only once."""
    names = extract_matches(lower(concat("host", "path")), _NAME_PATTERN)
    page_names = urls.select("page_id", explode(names).alias("name"))
    segmented = segment(page_names.select("name").distinct(), vocabulary)
    return join_lookup(page_names, segmented, ["name"]).select(
        "page_id", explode("words").alias("word")
    )


def segment(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each distinct `name` into its most likely `words` under a unigram model."""
    counts = materialize(vocabulary.groupBy("word").agg(F.sum("count").alias("count")))
    total_count = counts.selectExpr("coalesce(sum(count), 1)").first()[0]
    max_stop_expr = f"least(length(name), start + {_MAX_WORD_LENGTH})"
    substrings = (
        names.selectExpr("name", "explode(sequence(0, length(name) - 1)) AS start")
        .selectExpr("*", f"explode(sequence(start + 1, {max_stop_expr})) AS stop")
        .selectExpr("*", "substring(name, start + 1, stop - start) AS word")
    )
    lattices = (
        join_lookup(substrings, counts, ["word"], "left")
        .groupBy("name")
        .agg(
            expr(
                "collect_list(IF(count > 0, struct(start, stop, count), NULL)) AS known"
            )
        )
    )

    @arrow_udf("array<string>")
    def segment_names(name_batch: pa.Array, lattice_batch: pa.Array) -> pa.Array:
        pairs = zip(name_batch, lattice_batch, strict=True)
        paths = [
            _viterbi_segment(name.as_py(), words.as_py(), total_count)
            for name, words in pairs
        ]
        return pa.array(paths, pa.list_(pa.string()))

    return lattices.select("name", segment_names("name", "known").alias("words"))


def fit_naive_bayes(words: DataFrame, labels: DataFrame) -> NaiveBayes:
    """Fit on per-class word counts of labelled pages. A class with no pages is never predicted."""
    labels = materialize(labels.select("page_id", "is_blocked").dropna().distinct())
    count_exprs = [
        expr("count_if(is_blocked) blocked"),
        expr("count_if(NOT is_blocked) allowed"),
    ]
    num_blocked, num_allowed = labels.agg(*count_exprs).first()
    counts = materialize(
        words.join(labels, "page_id").groupBy("word").agg(*count_exprs)
    )
    totals = counts.agg(
        *(expr(f"coalesce(sum({c}), 0) {c}") for c in counts.columns[1:])
    ).first()
    smoothing = expr("blocked + allowed") * (_SMOOTHING_WORDS / max(sum(totals), 1))

    def likelihood(label: str) -> Column:
        return (col(label) + smoothing) / (totals[label] + _SMOOTHING_WORDS)

    # Cast to decimal so that sums do not depend on aggregation order.
    weight = log(likelihood("blocked") / likelihood("allowed")).cast("decimal(12, 8)")
    prior = math.log((num_blocked + 1) / (num_allowed + 1))
    return NaiveBayes(counts.select("word", weight.alias("weight")), prior)


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None)).cast("struct<rule string, verdict string>")


def _viterbi_segment(name: str, known_words: list[dict], total_count: int) -> list[str]:
    log_counts = {
        (word["start"], word["stop"]): math.log(word["count"]) for word in known_words
    }

    def neg_log_prob(start: int, stop: int) -> float:
        unknown_log_count = (start - stop) * _UNKNOWN_LETTER_COST
        return math.log(total_count + 1) - log_counts.get(
            (start, stop), unknown_log_count
        )

    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for stop in range(1, len(name) + 1):
        cost, start = min(
            (best[start][0] + neg_log_prob(start, stop), start) for start in range(stop)
        )
        best.append((cost, [*best[start][1], name[start:stop]]))
    return best[-1][1]
