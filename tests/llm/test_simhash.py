"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from batchgauge.llm.components import connected_components
from batchgauge.llm.queries import simhash_groups
from batchgauge.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from batchgauge.session import clone_session
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes))
        or "0",
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_sample_corpus_matches_reference(spark, sample_corpus):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(sample_corpus)
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    groups = reference_connected_components(fingerprints, near_pairs)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert set(simhash_groups(spark, sample_corpus).collect()) == {
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in fingerprints
    }


@pytest.mark.parametrize(("max_distance", "bucket_variants"), [(4, 20_000), (3, 2**20)])
def test_hamming_edges_give_same_components_as_brute_force_under_skew(
    spark, max_distance, bucket_variants
):
    rng, fingerprints = random.Random(0), set()
    for centre, cluster_size, bits in [
        (rng.getrandbits(64), 6, 64) for _ in range(40)
    ] + [(2**64 - 1, 150, 36)]:
        for _ in range(cluster_size):
            fingerprints.add(
                (
                    centre
                    ^ sum(
                        1 << bit for bit in rng.sample(range(bits), rng.randint(0, 6))
                    )
                )
                - 2**63
            )
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = find_hamming_edges(df, max_distance, bucket_variants).collect()

    near_pairs = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    }
    assert len(edges) == len(set(edges)) and set(edges) <= near_pairs
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_finds_connected_components_across_partitions(spark):
    uncoalesced_spark = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (-5, -7),
    ]
    roots_df = connected_components(
        uncoalesced_spark.createDataFrame(edges, "a long, b long")
    )
    assert dict(roots_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_handles_edge_case_texts_null_ids_and_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 40_000), "One", "One", "nameless"]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, None]
    rows = find_near_duplicate_groups(
        make_documents_df(spark, texts, ids).withColumn("fingerprint", F.lit("clash"))
    ).collect()
    expected_groups = {1: 0, 2: 0, 3: 0, 50: 4}
    assert Counter(
        (n, fingerprint % 2**64, group) for n, fingerprint, group in rows
    ) == Counter(
        (n, reference_simhash(text), expected_groups.get(n, n))
        for n, text in zip(ids, texts)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(2, 3000)
    texts = [
        long_text,
        long_text + " more",
        long_text,
        "twice",
        "twice",
        "other text",
        None,
        "",
        "nameless",
    ]
    df = make_documents_df(spark, texts, [7, 3, None, 8, 8, 8, 10, 9, None]).withColumn(
        "identity", F.lit(1)
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(
        [
            (3, long_text + " more"),
            (8, "twice"),
            (8, "other text"),
            (9, ""),
            (None, "nameless"),
        ]
    )
