"""Finding benchmark text in training documents by winnowing, with built-in functions only.

Each window of words is fingerprinted by the smallest hash among its k-grams (Schleimer, Wilkerson
and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Neighbouring windows
mostly choose the same k-gram, so a document has few fingerprints, yet equal windows always have
equal ones. A fingerprint that the benchmark has too is extended to the windows around it, and
those are compared word for word. So every shared window is found, and nothing else.

The documents are read once and their texts are never shuffled: a Bloom filter of fixed size lets
only the likely hits through, each with the few words around it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    concat,
    expr,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
)

from tallyhouse.execution import materialize, materialize_as_table
from tallyhouse.llm.corpus import (
    drop_null_doc_ids,
    lower_ascii,
    extract_matches,
    merge_ranges,
    collect_sorted_ranges,
    text_or_empty,
)
from tallyhouse.operators.lookup import join_lookup

# Digits, lower-case letters and everything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Bloom filter is a table of at most 2 ** 20 rows of 64 bits, whatever the benchmark's size.
_FILTER_SLOT_BITS = 20


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 7,
    max_percent: int = 5,
) -> DataFrame:
    """Say for each document which of its words lie in a window that a benchmark item has too.

    A window is `window_words` consecutive words of an item's `text`, or all of a shorter item. A
    to Z are lower-cased and ASCII punctuation parts words. There is one row per `doc_id`, with
    `n_words`, the merged word ranges `spans` (from 0, without `stop`), their total `n_hit`, the
    sorted distinct `item_ids`, and `contaminated` if at least `max_percent` of the words are hit.

    Texts of any length are searched whole. Null texts have no words and are clean, as is
    everything if the benchmark is empty. An item without an id hits words but is not listed.
    Repeated documents and items count once, and without documents there are no rows.
    """
    if not 0 < gram_words < window_words:
        raise ValueError("gram_words must be positive and less than window_words")
    items = materialize(benchmark.select("item_id", _words()).filter("size(words) > 0"))
    shortest = items.selectExpr("min(size(words))").first()[0] or window_words
    # Winnowing promises nothing for items shorter than a window, so they meet every k-gram.
    short_gram = shortest if shortest < window_words else None
    windows = materialize(
        _build_benchmark_windows(items, window_words, gram_words, short_gram)
    )

    texts = drop_null_doc_ids(docs).select("doc_id", _words())
    anchors = _winnow_documents(texts, window_words, gram_words, short_gram)
    sifted = materialize_as_table(_prefilter_candidates(anchors, windows, window_words))
    hits = materialize(_extend(sifted.filter("context IS NOT NULL"), windows))

    covered = merge_ranges(
        hits.select("doc_id", "start", "stop").distinct(), ["doc_id"]
    )
    spans = covered.groupBy("doc_id").agg(
        collect_sorted_ranges(), expr("sum(stop - start)")
    )
    found = hits.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        sifted.groupBy("doc_id")
        .agg(F.max("n_words").cast("bigint").alias("n_words"))
        .join(spans.toDF("doc_id", "spans", "n_hit"), "doc_id", "left")
        .join(found, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            f"n_hit IS NOT NULL AND 100 * n_hit >= {max_percent} * n_words AS contaminated",
        )
    )


def _words() -> Column:
    return extract_matches(lower_ascii(text_or_empty()), _WORD_PATTERN).alias("words")


def _pack_kgram_hashes(length: int) -> Column:
    """Pack each k-gram's hash above its position, so that a minimum gives both, leftmost first."""
    gram = ", ".join(["word", *(f"get(words, i + {n})" for n in range(1, length))])
    return expr(f"transform(words, (word, i) -> shiftleft(xxhash64({gram}), 32) | i)")


def _unpack_kgram_columns() -> dict[str, Column]:
    return {
        "fingerprint": expr("shiftrightunsigned(gram, 32)"),
        "position": expr(f"int(gram & {2**32 - 1})"),
    }


def _build_benchmark_windows(
    items: DataFrame, window_words: int, gram_words: int, short_gram: int | None
) -> DataFrame:
    """List each window's `wording` and `length`, its `fingerprint`, and that one's `offset`."""

    def windows_of(some: DataFrame, k: int) -> DataFrame:
        length = least(size("words"), lit(window_words))
        return (
            some.withColumns({"grams": _pack_kgram_hashes(k), "length": length})
            .withColumn(
                "start", expr("explode_outer(sequence(0, size(words) - length))")
            )
            .withColumn(
                "gram", expr(f"array_min(slice(grams, start + 1, length - {k} + 1))")
            )
            .withColumns(_unpack_kgram_columns())
            .selectExpr(
                "item_id",
                "concat_ws(' ', slice(words, start + 1, length)) AS wording",
                "length",
                "fingerprint",
                "position - start AS offset",
            )
        )

    is_short = size("words") < window_words
    windows = windows_of(items.filter(~is_short), gram_words)
    return (
        windows.union(windows_of(items.filter(is_short), short_gram))
        if short_gram
        else windows
    )


def _winnow_documents(
    texts: DataFrame, window_words: int, gram_words: int, short_gram: int | None
) -> DataFrame:
    """Give a row to each chosen k-gram of a document, and one to a document without any."""
    in_window = ", ".join(
        f"grams[i + {n}]" for n in range(window_words - gram_words + 1)
    )
    minima = (
        f"transform(sequence(0, size(grams) - {window_words}), i -> least({in_window}))"
    )
    chosen = expr(
        f"IF(size(grams) < {window_words}, array(), array_distinct({minima}))"
    )
    if short_gram:
        chosen = concat(chosen, _pack_kgram_hashes(short_gram))
    return (
        texts.withColumn("grams", _pack_kgram_hashes(gram_words))
        .select("doc_id", "words", chosen.alias("chosen"))
        .select("doc_id", "words", posexplode_outer("chosen").alias("rank", "gram"))
        .withColumns(_unpack_kgram_columns())
    )


def _prefilter_candidates(
    anchors: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Keep the likely hits with their `context`, and a row of every document for its length."""
    mixed = "xxhash64(fingerprint)"
    slot = expr(f"shiftrightunsigned({mixed}, {64 - _FILTER_SLOT_BITS})")
    bits = f"(shiftleft(1L, int({mixed} & 63)) | shiftleft(1L, int(shiftright({mixed}, 6) & 63)))"
    bloom = windows.groupBy(slot.alias("slot")).agg(expr(f"bit_or({bits}) AS taken"))
    return (
        anchors.withColumn("slot", slot)
        .join(broadcast(bloom), "slot", "left")
        .withColumn("is_likely", expr(f"taken & {bits} = {bits}"))
        .filter("is_likely OR coalesce(rank, 0) = 0")
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "fingerprint",
            "position",
            f"greatest(position - {window_words - 1}, 0) AS context_start",
            f"IF(is_likely, slice(words, context_start + 1, {2 * window_words - 1}), NULL) context",
        )
    )


def _extend(likely: DataFrame, windows: DataFrame) -> DataFrame:
    """Extend hits to the windows that chose their fingerprint, and keep the equal ones."""
    shapes = windows.select("fingerprint", "offset", "length").distinct()
    extended = (
        join_lookup(likely, shapes, ["fingerprint"])
        .withColumn("start", expr("position - offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .selectExpr(
            "doc_id",
            "start",
            "start + length AS stop",
            "concat_ws(' ', slice(context, greatest(start - context_start, 0) + 1, length))"
            " AS wording",
        )
    )
    wordings = windows.select("wording", "item_id").distinct()
    return join_lookup(extended, wordings, ["wording"]).drop("wording")
