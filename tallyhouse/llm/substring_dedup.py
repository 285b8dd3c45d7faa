"""Find exact and near-duplicate passages across documents.

The tokens are word shingles. For each hash function, a Cartesian tree groups a document's passages
into a small number of *compact windows* with one min-hash each (Peng, Wang and Deng, "Near-Duplicate
Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023). Every window is
paired with the first window in the corpus that has the same min-hash, so the cost stays linear
regardless of how many documents share a passage. An interval join finds the spans where enough hash
functions agree on one source. Only those spans are re-read and verified.

When more than two windows share a min-hash, the first may contain only part of what the others
share. These frequent spans are also compared by full-passage hash, so no exact duplicate is missed.
Those that could still contain unreported duplicate words are then verified against every earlier
frequent span that could be their source, with no cap on candidates. Similar spans are verified in
groups, so each source is shuffled once per group and pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.execution import (
    materialize,
    materialize_as_table,
    save_table,
    new_scratch_path,
    scratch_scope,
)
from tallyhouse.llm.compact_windows import (
    compact_windows,
    group_start_indices,
    rehash,
    hash_ngrams,
    find_similar_ranges,
    hash_words,
)
from tallyhouse.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    drop_null_doc_ids,
    joined_pieces,
    extract_matches,
    merge_ranges,
    collect_sorted_ranges,
    extract_text_between_ranges,
    text_or_empty,
    apply_text_edits,
)
from tallyhouse.llm.passage_ends import SourceShingleIndex, ShingleSpan
from tallyhouse.llm.run_tallies import count_ngrams_per_span, apply_with_ngram_counts
from tallyhouse.operators.lookup import Lookup, join_lookup
from tallyhouse.operators.running import running_sum, with_window_columns
from tallyhouse.session import temporary_settings

_WORDS_AT_ONCE = 100_000
# Upper bound on the number of sources in memory at once multiplied by their total word count.
_SOURCE_CELLS = 1 << 24
# Keys that recur in a sample of this fraction of rows are salted across tasks. Results are unaffected.
_HOT_KEY_SAMPLE_FRACTION = 0.02
_MAX_HOT_KEYS = 100_000
# Each step is saved to shared storage, after which its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_WINDOW_SCHEMA = "doc_id bigint, function tinyint, key bigint, first int, last int"
_WINDOW_FIELDS = {"doc_id": pa.int64(), "first": pa.int32(), "last": pa.int32()}
_SHARED_WINDOW_SCHEMA = pa.schema(
    _WINDOW_FIELDS
    | {f"source_{name}": dtype for name, dtype in _WINDOW_FIELDS.items()}
    | {"function": pa.int8(), "holders": pa.int64(), "hot_key": pa.int64()}
)
_SPAN_FIELDS = {"doc_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
_SOURCE_SPAN_FIELDS = {f"source_{name}": dtype for name, dtype in _SPAN_FIELDS.items()}
_SPAN_SCHEMA = pa.schema({**_SPAN_FIELDS, "request": pa.int32(), "words": pa.binary()})
_PASSAGE_SCHEMA = pa.schema(
    {**_SPAN_FIELDS, **_SOURCE_SPAN_FIELDS, "similarity": pa.float64()}
)
_CANDIDATE_SCHEMA = pa.schema({**_SPAN_FIELDS, **_SOURCE_SPAN_FIELDS})
_EXACT_MATCH_SCHEMA = pa.schema(
    {**_SPAN_FIELDS, "source_doc_id": pa.int64(), "shift": pa.int32()}
)
_QUERY_SPAN_FIELDS = {
    "words": pa.binary(),
    "unreported": pa.binary(),
    "asked": pa.list_(pa.int64()),
}
_PROBE_SCHEMA = pa.schema(
    {
        **_SPAN_FIELDS,
        **_QUERY_SPAN_FIELDS,
        "offered": pa.list_(pa.int64()),
        "family": pa.int64(),
    }
)
_OWN = list(_SPAN_FIELDS)
_SOURCE = list(_SOURCE_SPAN_FIELDS)


@dataclass
class _QuerySpan:
    """A span with `unreported` words. Any source for them must contain a shingle from `asked`."""

    place: tuple[int, int]
    stretch: ShingleSpan
    asked: np.ndarray
    unreported: np.ndarray
    nearest_stops: np.ndarray


@dataclass(frozen=True)
class PassageSearch:
    """Duplicate passage thresholds, and the search steps that run on executors.

    With the defaults, two passages at the minimum similarity become candidates with 98% probability.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 6
    min_agreeing: int = 3

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    def windows(self, docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Generate compact windows: passages starting from `first` to `last` have min-hash `key`."""
        for ids, texts in _iter_hashed_chunks(docs):
            stops = np.cumsum([len(words) for words in texts])
            starts = np.concatenate([[0], stops[:-1]])
            shingles = hash_ngrams(np.concatenate(texts), self.shingle_words)
            bounds = starts, stops - self.shingle_words + 1, self.min_shingles
            for function in range(self.hashes):
                if levels := list(compact_windows(rehash(shingles, function), *bounds)):
                    keys, first, last = map(np.concatenate, zip(*levels, strict=True))
                    order = np.argsort(first)
                    doc_indices = np.searchsorted(stops, first[order], "right")
                    first = first[order] - starts[doc_indices]
                    last = last[order] - starts[doc_indices]
                    yield _build_window_batch(
                        ids[doc_indices], function, keys[order], first, last
                    )

    def candidates(self, windows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Generate candidate (span, source span) pairs from shared windows sorted by document.

        A frequent span is emitted with itself as the source.
        """
        for table in _rebatch_by_key(windows, "doc_id"):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            has_earlier_source = columns["source_doc_id"] < columns["doc_id"]
            matched_windows = {
                name: column[has_earlier_source] for name, column in columns.items()
            }
            yield self._agreeing_stretches(matched_windows, min_holders=2)
            # A single frequent window among the matching ones is enough to hide a source.
            self_source = {
                f"source_{name}": columns[name] for name in ("doc_id", "first", "last")
            }
            yield self._agreeing_stretches(columns | self_source, min_holders=3)

    def _agreeing_stretches(self, windows: dict, min_holders: int) -> pa.RecordBatch:
        """Find the document and source spans where windows from enough hash functions overlap.

        This is a sweep-line interval join. Windows of one hash function never overlap within a
        document, so when a window starts, only the latest window of each function can be active.
        At least one overlapping window must have a min-hash with `min_holders` or more occurrences.
        """
        sort_cols = "function", "first", "source_doc_id", "doc_id"
        order = np.lexsort([windows[name] for name in sort_cols])
        (
            function,
            first,
            source_ids,
            doc_ids,
            last,
            source_first,
            source_last,
            key_counts,
        ) = (
            windows[name][order]
            for name in (*sort_cols, "last", "source_first", "source_last", "holders")
        )
        rows = np.arange(len(order))
        group_starts = group_start_indices(doc_ids, source_ids)
        pair_start = np.repeat(group_starts, np.diff(group_starts, append=len(rows)))

        def overlaps(
            other: np.ndarray, current: np.ndarray | slice, tolerance: int
        ) -> np.ndarray:
            return (
                (other >= pair_start[current])
                & (last[other] + tolerance >= first[current])
                & (source_last[other] + tolerance >= source_first[current])
                & (source_first[other] - tolerance <= source_last[current])
            )

        match_counts = np.zeros(len(rows), int)
        meets_min_count = np.zeros(len(rows), bool)
        for n in range(self.hashes):
            latest = np.maximum.accumulate(np.where(function == n, rows, -1))
            is_active = overlaps(latest, slice(None), 0)
            match_counts += is_active
            meets_min_count |= is_active & (key_counts[latest] >= min_holders)
        seeds = np.flatnonzero((match_counts >= self.min_agreeing) & meets_min_count)
        run_starts = np.flatnonzero(
            ~overlaps(np.append(-1, seeds)[:-1], seeds, self.min_words)
        )

        def merge_windows(
            ids: np.ndarray, lows: np.ndarray, highs: np.ndarray
        ) -> list[np.ndarray]:
            stops = np.maximum.reduceat(highs[seeds], run_starts) + self.min_words
            return [
                ids[seeds[run_starts]],
                np.minimum.reduceat(lows[seeds], run_starts),
                stops,
            ]

        columns = merge_windows(doc_ids, first, last) + merge_windows(
            source_ids, source_first, source_last
        )
        return pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)

    def probes(
        self, block: pa.Table, _own: np.ndarray, overall: np.ndarray
    ) -> pa.Table:
        """Select each span's shingle join keys, both as a query (`asked`) and as a source (`offered`).

        `family` is a min-hash of the span's more frequent shingles, which near-duplicates usually share.
        """
        probe_rows = []
        stops = count_ngrams_per_span(block, self.shingle_words).cumsum()
        for row, shingle_stats in zip(
            block.to_pylist(), np.split(overall, stops[:-1]), strict=True
        ):
            keys = shingle_stats["key"].astype(np.int64)
            counts = shingle_stats["count"]
            in_earlier_doc = shingle_stats["doc_id"] < row["doc_id"]
            in_later_doc = shingle_stats["last_doc_id"] > row["doc_id"]
            if (
                len(keys) < self.min_shingles
                or not (is_shared := in_earlier_doc | in_later_doc).any()
            ):
                continue
            span = self._stretch(keys)
            unreported = _unreported_words(row)
            query_keys = keys[:0]
            if unreported.any():
                nearest_stops = self._nearest_stops(span, unreported)
                query_keys = keys[
                    span.telling_shingles(counts * in_earlier_doc, nearest_stops)
                ]
            source_keys = keys[
                span.possible_members(in_later_doc, span.places + span.width)
            ]
            if len(query_keys) or len(source_keys):
                blocking_key = keys[
                    is_shared & (2 * counts >= np.median(counts[is_shared]))
                ].min()
                row |= {
                    "asked": np.unique(query_keys),
                    "offered": source_keys,
                    "family": blocking_key,
                }
                probe_rows.append(row | {"unreported": unreported.tobytes()})
        return pa.Table.from_pylist(probe_rows, _PROBE_SCHEMA)

    def verify_unreported(
        self, spans: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find additional passages in groups of query spans, each followed by its sorted sources."""
        rows = (row.as_py() for batch in spans for row in batch.to_struct_array())
        queries = []
        for (_, is_source), group_rows in groupby(
            rows, itemgetter("group", "is_source")
        ):
            if not is_source:
                queries = [self._seeker(row) for row in group_rows]
                continue
            query_shingles = np.sort(
                np.concatenate([query.stretch.shingles for query in queries])
            )
            for chunk in _chunk_spans(group_rows):
                places = np.array([(row["doc_id"], row["start"]) for row in chunk])
                source_shingles = [self._shingles(row["words"]) for row in chunk]
                index = SourceShingleIndex(source_shingles, query_shingles)
                if passages := [
                    p
                    for q in queries
                    for p in self._added(q, index, places, source_shingles)
                ]:
                    yield _build_passage_batch(passages)

    def _added(
        self,
        query: _QuerySpan,
        index: SourceShingleIndex,
        places: np.ndarray,
        source_shingles: list[np.ndarray],
    ) -> Iterator[tuple]:
        """Verify candidate sources in order, yielding passages that cover an unreported word."""
        (doc_id, start), span = query.place, query.stretch
        pending = np.flatnonzero((places[:, 0] < doc_id) & index.holding(query.asked))
        pending = index.possible(pending, span, query.nearest_stops)
        while len(pending):
            n = pending[0]
            pending = pending[1:]
            coverage_changed = False
            for passage in self._in(
                query.place, span.shingles, places[n].tolist(), source_shingles[n]
            ):
                if (
                    unreported_view := query.unreported[
                        passage[1] - start : passage[2] - start
                    ]
                ).any():
                    unreported_view[:], coverage_changed = False, True
                    yield passage
            if coverage_changed:
                query.nearest_stops = self._nearest_stops(span, query.unreported)
                pending = index.possible(pending, span, query.nearest_stops)

    def _seeker(self, row: dict) -> _QuerySpan:
        span = self._stretch(self._shingles(row["words"]))
        query_keys = np.array(row["asked"], np.int64).view(np.uint64)
        unreported = np.frombuffer(row["unreported"], bool).copy()
        nearest_stops = self._nearest_stops(span, unreported)
        return _QuerySpan(
            (row["doc_id"], row["start"]), span, query_keys, unreported, nearest_stops
        )

    def _stretch(self, shingles: np.ndarray) -> ShingleSpan:
        return ShingleSpan(shingles, self.min_shingles, self.min_similarity)

    def _nearest_stops(self, span: ShingleSpan, unreported: np.ndarray) -> np.ndarray:
        has_unreported_word = np.convolve(
            unreported, np.ones(self.shingle_words, bool), "valid"
        )
        return span.nearest_stops(has_unreported_word)

    def _shingles(self, words: bytes) -> np.ndarray:
        return hash_ngrams(np.frombuffer(words, np.uint32), self.shingle_words)

    def verify(self, candidates: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the passages that meet the similarity threshold from candidate span pairs."""

        def unpack_span(pair: dict, prefix: str) -> tuple:
            location = pair[f"{prefix}doc_id"], pair[f"{prefix}start"]
            return location, self._shingles(pair[f"{prefix}words"])

        for batch in candidates:
            rows = (row.as_py() for row in batch.to_struct_array())
            pairs = (unpack_span(row, "") + unpack_span(row, "source_") for row in rows)
            yield _build_passage_batch(
                passage for pair in pairs for passage in self._in(*pair)
            )

    def _in(
        self,
        location: Iterable[int],
        shingles: np.ndarray,
        source_location: Iterable[int],
        source_shingles: np.ndarray,
    ) -> Iterator[tuple]:
        def to_word_span(
            doc_id: int, start: int, shingle_range: range
        ) -> tuple[int, int, int]:
            return (
                doc_id,
                start + shingle_range.start,
                start + shingle_range.stop + self.shingle_words - 1,
            )

        for a, b, score in find_similar_ranges(
            shingles, source_shingles, self.min_shingles, self.min_similarity
        ):
            yield *to_word_span(*location, a), *to_word_span(*source_location, b), score


def find_duplicate_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Find the passages in each document that also appear in a document with a smaller ID.

    Each row has `doc_id`, `start` and `stop` (zero-based word offsets, `stop` exclusive), the earlier
    passage's `source_doc_id`, `source_start` and `source_stop`, and the Jaccard `similarity` of their
    shingles. Both passages begin and end with a shared shingle. Passages may overlap, but nested
    passages are dropped. Words are split on ASCII whitespace, and only ASCII letters are lowercased.

    Texts are searched in full, regardless of length. Null and short texts produce no passages, and
    duplicate rows of a document do not match each other. Ties between equally similar sources found
    for a passage go to the earliest. Empty input produces no passages.
    """
    spark = docs.sparkSession
    texts = drop_null_doc_ids(docs).select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    output_path = new_scratch_path(spark, "passages")
    with scratch_scope(), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        candidates = materialize_as_table(
            _find_shared_windows(texts, search.windows)
            .repartition("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(search.candidates, from_arrow_schema(_CANDIDATE_SCHEMA))
        )
        pairs = candidates.where("source_doc_id < doc_id")
        frequent_candidates = candidates.where("source_doc_id = doc_id")

        query_spans, source_spans, frequent_spans = _fetch_span_words(
            texts,
            pairs.select(*_OWN),
            pairs.select(*_SOURCE),
            frequent_candidates.select(*_OWN),
        )
        verified = materialize(
            join_lookup(pairs, source_spans.toDF(*_SOURCE, "source_words"), _SOURCE)
            .join(query_spans, _OWN)
            .mapInArrow(search.verify, from_arrow_schema(_PASSAGE_SCHEMA))
        )
        passages = materialize_as_table(
            _drop_nested_passages(
                verified.unionByName(_find_exact_duplicates(frequent_spans, search))
            )
        )
        additional_passages = _find_near_duplicates(
            _deduplicate_spans(frequent_spans), passages, search
        )
        return save_table(
            _drop_nested_passages(passages.unionByName(additional_passages)),
            output_path,
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages found by `find_duplicate_passages` from `text`, keeping first occurrences.

    Each word is removed with its trailing whitespace. Runtime is linear in text length, regardless
    of the number of passages. Texts without passages, including nulls, are unchanged.
    """

    def remove_spans(text: Column, spans: Column) -> Column:
        tokens = extract_matches(text, rf"(?:\A\s+)?{NON_WHITESPACE_PATTERN}\s*")
        return array_join(
            extract_text_between_ranges(spans, F.size(tokens), tokens, joined_pieces),
            "",
        )

    return apply_text_edits(docs, passages, remove_spans)


def _find_shared_windows(rows: DataFrame, to_windows: Callable) -> DataFrame:
    """Keep windows with a shared key, adding its count (`holders`) and first occurrence (`source_*`).

    The full set of windows is shuffled only once. Hot keys are salted by `doc_id`, and their sources
    are then resolved by a broadcast join of at most `_MAX_HOT_KEYS` rows.
    """
    sample = rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).mapInArrow(
        to_windows, _WINDOW_SCHEMA
    )
    recurring_keys = (
        sample.groupBy("key").count().where("count > 1").orderBy(desc("count"))
    )
    hot_keys = materialize(
        recurring_keys.limit(_MAX_HOT_KEYS).selectExpr("key", "true AS is_hot")
    )
    shared_windows = materialize_as_table(
        rows.mapInArrow(to_windows, _WINDOW_SCHEMA)
        .join(broadcast(hot_keys), "key", "left")
        .fillna({"is_hot": False})
        .repartition("key", when(col("is_hot"), col("doc_id")))
        .sortWithinPartitions("key")
        .mapInArrow(_attach_first_occurrence, from_arrow_schema(_SHARED_WINDOW_SCHEMA))
    )
    source_cols = [f"source_{name}" for name in _WINDOW_FIELDS]
    hot_key_stats = (
        shared_windows.where("hot_key IS NOT NULL")
        .groupBy("hot_key", *source_cols)
        .count()
        .groupBy("hot_key")
        .agg(
            F.min(struct(*source_cols)).alias("earliest"),
            F.sum("count").alias("all_holders"),
        )
    )
    return shared_windows.join(broadcast(hot_key_stats), "hot_key", "left").selectExpr(
        "function",
        *_WINDOW_FIELDS,
        *(f"coalesce(earliest.{name}, {name}) AS {name}" for name in source_cols),
        "coalesce(all_holders, holders) AS holders",
    )


def _attach_first_occurrence(
    windows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter key-sorted windows to hot or multi-document keys and attach each key's first occurrence."""
    for table in _rebatch_by_key(windows, "key"):
        keys, ids, is_hot = (
            table[name].to_numpy() for name in ("key", "doc_id", "is_hot")
        )
        starts = group_start_indices(keys)
        sizes = np.diff(starts, append=len(keys))
        keep_mask = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        keep_mask |= is_hot[starts]
        rows, sizes = np.flatnonzero(np.repeat(keep_mask, sizes)), sizes[keep_mask]
        window_cols = [table[name].to_numpy()[rows] for name in _WINDOW_FIELDS]
        first_indices = np.repeat(
            np.lexsort([*window_cols[::-1], keys[rows]])[sizes.cumsum() - sizes], sizes
        )
        source_cols = [column[first_indices] for column in window_cols]
        hot_key = pa.array(keys[rows], mask=~is_hot[rows])
        extra_cols = [
            table["function"].to_numpy()[rows],
            np.repeat(sizes, sizes),
            hot_key,
        ]
        yield pa.record_batch(
            window_cols + source_cols + extra_cols, schema=_SHARED_WINDOW_SCHEMA
        )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `key_col` so that no key is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        if split_index := int(keys.searchsorted(keys[-1])):
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer = []
        buffer.append(batch[split_index:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _fetch_span_words(texts: DataFrame, *span_dfs: DataFrame) -> list[DataFrame]:
    """Add hashed `words` to the distinct spans of each DataFrame in a single pass over `texts`."""
    tagged = [
        df.toDF(*_OWN).withColumn("request", lit(n)) for n, df in enumerate(span_dfs)
    ]
    spans_by_doc = reduce(DataFrame.union, tagged).groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(
        expr("collect_set(struct(start, stop, request)) AS stretches")
    )
    joined = Lookup(spans_by_doc).join_wide(texts, ["doc_id"])
    fetched = materialize_as_table(
        joined.mapInArrow(_extract_spans, from_arrow_schema(_SPAN_SCHEMA))
    )
    return [
        fetched.where(col("request") == n).drop("request") for n in range(len(span_dfs))
    ]


def _extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc in (row.as_py() for row in batch.to_struct_array()):
            words = hash_words(doc["text"])
            for span in doc["stretches"]:
                span_words = words[span["start"] : span["stop"]].tobytes()
                rows.append({"doc_id": doc["doc_id"], "words": span_words, **span})
        yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)


def _find_exact_duplicates(spans: DataFrame, search: PassageSearch) -> DataFrame:
    """Match each passage in `spans` to its first exact occurrence and merge consecutive matches."""
    start_ranges = apply_with_ngram_counts(
        spans, search.min_words, _find_duplicate_start_ranges, _EXACT_MATCH_SCHEMA
    )
    return merge_ranges(start_ranges, ["doc_id", "source_doc_id", "shift"]).selectExpr(
        "doc_id",
        "start",
        f"stop + {search.min_words - 1} AS stop",
        "source_doc_id",
        "start + shift AS source_start",
        f"stop + shift + {search.min_words - 1} AS source_stop",
        "1D AS similarity",
    )


def _find_duplicate_start_ranges(
    _block: pa.Table, own: np.ndarray, overall: np.ndarray
) -> pa.Table:
    """Return start offset ranges of passages found in an earlier document, offset by `shift` words."""
    is_duplicate = overall["doc_id"] < own["doc_id"]
    doc_ids = own["doc_id"][is_duplicate]
    source_ids = overall["doc_id"][is_duplicate]
    offsets = own["at"][is_duplicate]
    shift = overall["at"][is_duplicate] - offsets
    run_starts = group_start_indices(
        doc_ids, source_ids, shift, offsets - np.arange(len(offsets))
    )
    stops = offsets[run_starts] + np.diff(run_starts, append=len(offsets))
    return pa.table(
        [
            doc_ids[run_starts],
            offsets[run_starts],
            stops,
            source_ids[run_starts],
            shift[run_starts],
        ],
        schema=_EXACT_MATCH_SCHEMA,
    )


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Drop spans that exactly duplicate a span in an earlier document."""
    hashed = spans.withColumn("digest", sha2("words", 256))
    earliest = hashed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return hashed.join(earliest, ["digest", "doc_id"], "left_semi").select(
        *_OWN, "words"
    )


def _find_near_duplicates(
    spans: DataFrame, known_passages: DataFrame, search: PassageSearch
) -> DataFrame:
    """Find near-duplicate passages in `spans` that cover a word outside `known_passages`."""
    reported = known_passages.groupBy("doc_id").agg(
        collect_sorted_ranges().alias("reported")
    )
    spans = spans.join(reported, "doc_id", "left").withColumn(
        "reported", expr("filter(reported, p -> p.start < stop AND start < p.stop)")
    )
    spans = materialize_as_table(spans)
    probes = _assign_probe_groups(
        apply_with_ngram_counts(
            spans, search.shingle_words, search.probes, _PROBE_SCHEMA
        )
    )
    queries = probes.where("size(asked) > 0").select(
        "group", *_OWN, *_QUERY_SPAN_FIELDS
    )
    # Set the partition count explicitly, or AQE would coalesce these small groups into one task.
    num_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        queries.unionByName(_find_candidate_sources(probes), allowMissingColumns=True)
        .withColumn("is_source", col("asked").isNull())
        .repartition(num_partitions, "group")
        .sortWithinPartitions("group", "is_source", *_OWN)
        .mapInArrow(search.verify_unreported, from_arrow_schema(_PASSAGE_SCHEMA))
    )


def _assign_probe_groups(probes: DataFrame) -> DataFrame:
    """Split each `family` of spans into groups that fit in one task. Results are unaffected."""
    with_size = probes.withColumn("size", expr("stop - start"))
    with_running_size = with_window_columns(
        with_size, ["family"], _OWN, so_far=running_sum("size")
    )
    group = expr(f"xxhash64(family, so_far DIV {_WORDS_AT_ONCE})")
    return materialize_as_table(
        with_running_size.withColumn("group", group).drop("family", "size", "so_far")
    )


def _find_candidate_sources(probes: DataFrame) -> DataFrame:
    """Return, per `group`, a superset of the earlier spans that could match its unreported words."""
    query_keys = probes.select("group", "doc_id", explode("asked").alias("key"))
    query_keys = query_keys.groupBy("key", "group").agg(
        F.max("doc_id").alias("last_doc_id")
    )
    source_spans = probes.withColumnRenamed("group", "source_group").where(
        "size(offered) > 0"
    )
    source_keys = source_spans.select(
        "source_group", "doc_id", explode("offered").alias("key")
    )
    source_keys = source_keys.groupBy("key", "source_group").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    group_pairs = (
        join_lookup(source_keys, query_keys, ["key"])
        .where("first_doc_id < last_doc_id")
        .groupBy("group", "source_group")
        .agg(
            F.min("first_doc_id").alias("first_doc_id"),
            F.max("last_doc_id").alias("last_doc_id"),
        )
    )
    sources = join_lookup(
        source_spans.select("source_group", *_OWN, "words"),
        group_pairs,
        ["source_group"],
    )
    sources_in_range = sources.where("first_doc_id <= doc_id AND doc_id < last_doc_id")
    return sources_in_range.select("group", *_OWN, "words")


def _unreported_words(span: dict) -> np.ndarray:
    start = span["start"]
    words = np.frombuffer(span["words"], np.uint32)
    unreported = np.ones(len(words), bool)
    for passage in span["reported"] or ():
        unreported[
            max(passage["start"] - start, 0) : max(passage["stop"] - start, 0)
        ] = False
    return unreported


def _chunk_spans(spans: Iterator[dict]) -> Iterator[list[dict]]:
    chunk, num_words = [], 0
    for span in spans:
        size = span["stop"] - span["start"]
        if chunk and (len(chunk) + 1) * (num_words + size) > _SOURCE_CELLS:
            yield chunk
            chunk, num_words = [], 0
        chunk.append(span)
        num_words += size
    yield chunk


def _build_passage_batch(passages: Iterable[tuple]) -> pa.RecordBatch:
    rows = [
        dict(zip(_PASSAGE_SCHEMA.names, passage, strict=True)) for passage in passages
    ]
    return pa.RecordBatch.from_pylist(rows, _PASSAGE_SCHEMA)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    sort_cols = ["start", desc("stop"), desc("similarity"), *_SOURCE]
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_stop = passages.withColumn("reach", F.max("stop").over(preceding_rows))
    return with_max_stop.where("reach IS NULL OR stop > reach").drop("reach")


def _iter_hashed_chunks(
    docs: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield document IDs and hashed words in chunks, never splitting a document."""
    ids, texts, size = [], [], 0
    for batch in docs:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            ids.append(doc_id)
            texts.append(hash_words(text.as_py()))
            if (size := size + len(texts[-1]) + 1) >= _WORDS_AT_ONCE:
                yield np.array(ids), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids), texts


def _build_window_batch(
    ids: np.ndarray,
    function: int,
    keys: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": ids,
            "function": np.full(len(ids), function, np.int8),
            "key": keys.view(np.int64),
            "first": first.astype(np.int32),
            "last": last.astype(np.int32),
        }
    )
