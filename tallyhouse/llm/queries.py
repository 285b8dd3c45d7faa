"""Queries that run each operator with production settings on the full tables of a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count_if,
    expr,
    format_string,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from tallyhouse.execution import new_scratch_path
from tallyhouse.llm import quality, toxicity
from tallyhouse.llm.corpus import drop_null_doc_ids, read_table
from tallyhouse.llm.decontamination import compute_benchmark_overlap
from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tallyhouse.llm.mixing import assign_cyclic_weights, plan_mix
from tallyhouse.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallyhouse.llm.simhash import cluster_by_simhash
from tallyhouse.llm.substring_dedup import find_duplicate_passages
from tallyhouse.llm.training import is_held_out, get_training_labels
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    count_words,
    classify_urls,
    extract_page_text,
)
from tallyhouse.llm.warc import extract_page_id, read_archives, write_archives

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page URL, segmenting names using word counts from the page text."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(pages, URL_RULES, count_words(pages, extract_page_text()))


def substring_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of at least 50 words that have a near-duplicate in an earlier document."""
    return find_duplicate_passages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and count the tokens used from each document."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).usage()


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to temporary WARC files, read them back and return the record metadata."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    records = read_archives(
        spark, archive_path, keep_payloads=False
    ).with_revisits_resolved()
    return records.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    labels = get_training_labels(read_table(spark, folder, "labels"), "toxic")
    return _predict_labels(
        docs, toxicity.fit_lexicon(docs, labels).score(), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with compression dictionaries fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    labels = get_training_labels(read_table(spark, folder, "labels"), "quality")
    return _predict_labels(
        docs, quality.fit_quality_model(docs, labels).score(), quality.THRESHOLD
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate secrets, treating documents as repositories and sources as owners.

    Base pattern spans cover the full match, so an assignment's span starts at its keyword.
    """
    docs = read_table(spark, folder, "documents")
    findings = scan_secrets(docs, repository="doc_id", owner="source").filter(
        "is_reported"
    )
    findings = findings.withColumn("start", expr("IF(is_base, match_start, start)"))

    def format_spans(condition: Column) -> Column:
        label = concat_ws(":", "kind", "start", "stop").alias("label")
        spans = collect_set(when(condition, struct("start", "kind_rank", label)))
        return array_join(sort_array(spans)["label"], ",")

    counts = {
        f"n_{p.name}": count_if(col("kind") == p.name)
        for p in SECRET_PATTERNS
        if p.is_base
    }
    by_document = findings.groupBy("doc_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        format_spans(col("is_base")).alias("base"),
        format_spans(lit(True)).alias("spans"),
    )
    all_docs = (
        drop_null_doc_ids(docs)
        .select("doc_id")
        .distinct()
        .join(by_document, "doc_id", "left")
    )
    return all_docs.fillna(
        {**dict.fromkeys(counts, 0), "base": "", "spans": ""}
    ).select("doc_id", *counts, sha2("base", 256).alias("base_sha256"), "spans")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose SimHashes of three-word shingles are within Hamming distance 2."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark overlap and hash the ids of the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
