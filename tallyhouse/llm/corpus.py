"""Corpus table reader and helpers shared across operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.folder import literal_path

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a corpus directory."""
    return spark.read.parquet(literal_path(f"{corpus_dir}/{name}.parquet"))


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop documents with a null `doc_id`."""
    return docs.filter(col("doc_id").isNotNull())


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is null or in `excluded_docs`, preserving all columns."""
    flag_col = unique_column_name(docs, "is_unwanted")
    exclusions = Lookup(excluded_docs.select("doc_id", lit(True).alias(flag_col)))
    # Spark would push an anti join below the filter that keeps most text out of the shuffle.
    flagged_docs = exclusions.join_wide(drop_null_doc_ids(docs), ["doc_id"], "left")
    return flagged_docs.filter(col(flag_col).isNull()).select(*_quoted_columns(docs))


def apply_text_edits(
    docs: DataFrame, edit_ranges: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply `edit_fn(text, ranges)` to each document that has rows in `edit_ranges`.

    `edit_ranges` has columns `doc_id`, `start` and `stop`; `edit_fn` receives the ranges merged
    and sorted. All columns are preserved, and `n_chars`, if present, is recomputed for edited text.
    """
    ranges_col = unique_column_name(docs, "ranges")
    merged = merge_ranges(edit_ranges.select("doc_id", "start", "stop"), ["doc_id"])
    ranges_by_doc = merged.groupBy("doc_id").agg(
        collect_sorted_ranges().alias(ranges_col)
    )
    ranges, text = col(ranges_col), col("text")
    edited = Lookup(ranges_by_doc).join_wide(
        drop_null_doc_ids(docs), ["doc_id"], "left"
    )
    edited = edited.withColumn(
        "text", when(ranges.isNull(), text).otherwise(edit_fn(text, ranges))
    )
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        length = when(ranges.isNull(), col("n_chars")).otherwise(
            F.length(text).cast(n_chars_type)
        )
        edited = edited.withColumn("n_chars", length)
    return edited.select(*_quoted_columns(docs))


def extract_text_between_ranges(
    ranges: Column,
    end: Column,
    pieces: Column,
    extract_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Return `extract_fn(pieces, start, stop)` for each gap in the sorted ranges, from 0 to `end`.

    `pieces` is evaluated once rather than per gap, so the cost is linear in the text length.
    """
    starts = concat(array(lit(0)), ranges["stop"])
    stops = concat(ranges["start"], array(end))

    def extract_gaps(evaluated_pieces: Column) -> Column:
        return zip_with(
            starts, stops, lambda start, stop: extract_fn(evaluated_pieces, start, stop)
        )

    return transform(array(pieces), extract_gaps)[0]


def joined_pieces(pieces: Column, start: Column, stop: Column) -> Column:
    """Concatenate the strings in `pieces[start:stop]` without accessing the other elements."""
    selected = transform(sequence(start, stop - 1), lambda index: get(pieces, index))
    return when(start < stop, array_join(selected, "")).otherwise("")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def merge_ranges(
    ranges: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent `[start, stop)` ranges for each key.

    All ranges for a key are sorted in a single task, so a key should identify one document or file.
    """
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        prev_max_stop.isNull() | (col("start") > prev_max_stop), col("start")
    )
    return (
        ranges.withColumn("opening", group_start)
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*keys, "opening")
        .agg(F.max("stop").alias("stop"), *aggregates)
        .withColumnRenamed("opening", "start")
    )


def collect_sorted_ranges() -> Column:
    """Aggregate `start` and `stop` into a sorted array of distinct structs."""
    return sort_array(collect_set(struct("start", "stop")))


def _quoted_columns(df: DataFrame) -> list[str]:
    return [f"`{column.replace('`', '``')}`" for column in df.columns]
