import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    find_near_duplicate_pairs,
    deduplicate_by_cluster,
    cluster_by_simhash,
)
from tests.llm.support import (
    make_documents,
    make_random_text,
    reference_components,
    read_stored_rows,
)
from tests.support import make_df, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes, strict=True)
    )
    return int("0" + "".join(majority_bits), 2)


def reference_duplicate_groups(rows) -> list[tuple]:
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    cluster_ids = reference_components(fingerprints, edges)
    return sorted(
        (n, f"{fingerprints[n]:016x}", cluster_ids[n]) for n, _ in rows if n is not None
    )


def test_sample_corpus_clusters_match_brute_force(spark, corpus):
    expected = reference_duplicate_groups(
        read_stored_rows(corpus, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.simhash_duplicates(spark, str(corpus))) == expected
    )


def test_clusters_and_deduplicates_edge_case_rows(spark, as_if_huge):
    long_text = make_random_text(1, 70_000)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one  TWO",
        "a b c d",
        "É\u00a0x",
        "é\u00a0x",
        long_text,
    ]
    rows = [
        *enumerate([*texts, f"{long_text} end"]),
        (3, "One"),
        (-5, "ONE\ntwo"),
        (None, "one"),
    ]
    docs = make_documents(spark, rows)
    clusters_df = cluster_by_simhash(docs)
    actual = [
        (n, f"{fingerprint % 2**64:016x}", cluster_id)
        for n, fingerprint, cluster_id in collect_sorted_rows(clusters_df)
    ]
    assert actual == reference_duplicate_groups(rows)
    deduplicated_df = deduplicate_by_cluster(docs, clusters_df)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (-5,),
        (0,),
        (3,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(1, 1000), (2, 1000), (2, 8), (4, 40)]
)
def test_finds_all_near_duplicate_pairs_in_skewed_buckets(spark, distance, bucket_rows):
    rng = random.Random(distance)
    flippable_bits = rng.sample(range(64), 20) + [0, 63]
    fingerprints = set()
    for base_fingerprint in (rng.getrandbits(64) for _ in range(2)):
        for _ in range(200):
            fingerprints.add(
                base_fingerprint
                ^ sum({1 << bit for bit in rng.choices(flippable_bits, k=3)})
            )
    values = sorted(fingerprints)
    signed_rows = [
        (n, (value + 2**63) % 2**64 - 2**63) for n, value in enumerate(values)
    ]
    fingerprints_df = make_df(spark, "doc_id long, fingerprint long", signed_rows)
    pairs_df = find_near_duplicate_pairs(fingerprints_df, distance, bucket_rows)
    all_pairs = combinations(range(len(values)), 2)
    expected = {
        (a, b) for a, b in all_pairs if (values[a] ^ values[b]).bit_count() <= distance
    }
    assert (
        {tuple(sorted(pair)) for pair in collect_sorted_rows(pairs_df)}
        == expected
        != set()
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_by_simhash(make_documents(spark, [])).count() == 0
