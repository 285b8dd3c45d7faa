"""Pipeline that turns raw documents into sharded training text.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder holds `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage
reads the previous stage's full output back from Parquet. All but the last preserve the input
columns, whatever their names, and empty input gives empty output. Texts are processed in full.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import build_session
from tallyhouse.execution import save_table, new_scratch_path, scratch_scope
from tallyhouse.llm.corpus import read_table, exclude_documents
from tallyhouse.llm.decontamination import compute_benchmark_overlap
from tallyhouse.llm.mixing import assign_cyclic_weights, plan_mix
from tallyhouse.llm.quality import fit_quality_model, filter_by_quality
from tallyhouse.llm.secret_scan import redact, scan_secrets
from tallyhouse.llm.simhash import deduplicate_by_cluster, cluster_by_simhash
from tallyhouse.llm.training import get_training_labels


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and blank texts."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null ids are dropped."""
    return deduplicate_by_cluster(
        docs, cluster_by_simhash(docs, shingle_words=3, max_distance=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap or a null id."""
    overlap = compute_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, overlap.filter("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all unambiguous credentials, and tokens whose distribution suggests they are live.

    All rows with an id are kept, and texts without secrets are unchanged.
    """
    findings = scan_secrets(docs, repository="doc_id", owner="source")
    return redact(docs, findings.filter("is_reported"))


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3 and return one row per shard block.

    Null is treated as a regular source, blank texts are ignored, and duplicate rows count once.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).blocks(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("mixing sources", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the shard blocks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = new_scratch_path(spark, stage.__name__)
        with scratch_scope():
            docs = save_table(stage(spark, docs, sf_dir), output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of training text."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the blocks, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
