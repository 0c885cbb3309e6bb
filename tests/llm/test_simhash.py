import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from spokewise.llm import vantage
from spokewise.llm.queries import read_corpus_table, simhash_dedup
from spokewise.llm.simhash import drop_near_duplicates, fingerprint, cluster_by_simhash
from tests.llm.samples import (
    documents,
    prose,
    connected_component_labels,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    fingerprints = np.asarray(fingerprints).astype(np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a B\vc",
        "a b c d e",
        "Ä \u00a0x\x1cy \U0001f600 z",
    ]
    texts += ["a b c d " * 50, prose(1, 70_000)]
    result = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint("text").alias("bits")
    )
    assert [bits % 2**64 for _, bits in collect_sorted_rows(result)] == list(
        map(plain_fingerprint, texts)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, "a b")])
    actual, expected = docs.select(fingerprint("text"), xxhash64("text")).first()
    assert actual == expected


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(4, 10_000), (4, 400), (4, 50), (0, 400), (9, 400)]
)
def test_vp_tree_pairs_match_brute_force(spark, monkeypatch, distance, shard_size):
    monkeypatch.setattr(vantage, "_LEAF_PAIRS", 500)
    monkeypatch.setattr(vantage, "_BUFFER", 100)
    rng = np.random.default_rng(0)
    centres = rng.integers(-(2**63), 2**63, 700)
    fingerprints = np.concatenate([np.repeat(centres, 3), np.repeat(centres[:1], 1000)])
    for _ in range(3):
        fingerprints ^= rng.integers(0, 2, len(fingerprints)) << rng.integers(
            0, 64, len(fingerprints)
        )
    fingerprints = np.unique(fingerprints)

    nodes = create_df(spark, "node long", zip(fingerprints.tolist()))
    edges = collect_sorted_rows(
        vantage.find_near_duplicate_edges(nodes, distance, shard_size, every_pair=True)
    )
    assert {tuple(sorted(pair)) for pair in edges} == set(
        map(
            tuple, fingerprints[brute_force_near_pairs(fingerprints, distance)].tolist()
        )
    )


def test_sample_clusters_match_brute_force(spark, sample_data):
    docs = read_corpus_table(spark, sample_data / "sf0.01", "documents")
    ids, texts = zip(*collect_sorted_rows(docs, "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (ids[i], ids[j])
        for i, j in brute_force_near_pairs(np.array(fingerprints, np.uint64), 4)
    ]
    components = connected_component_labels(ids, edges)
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in zip(ids, fingerprints)
    ]
    assert collect_sorted_rows(simhash_dedup(spark, sample_data / "sf0.01")) == expected


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark, as_if_large):
    long_text = prose(1, 3000)
    short_text = prose(2, 50)
    null_id_text = prose(3, 50)
    rows = [
        (7, long_text),
        (5, f"{long_text} more"),
        *((n, long_text.upper()) for n in range(10, 40)),
    ]
    rows += [
        (None, long_text),
        (2, None),
        (3, ""),
        (4, short_text),
        (4, short_text),
        *[(None, null_id_text)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "fingerprint"
    )
    clusters = cluster_by_simhash(docs)
    cluster_sizes = clusters.groupBy("component_id").count()
    assert collect_sorted_rows(cluster_sizes) == [(2, 2), (4, 2), (5, 33), (None, 2)]

    deduped = drop_near_duplicates(docs, clusters)
    assert deduped.columns == docs.columns
    assert collect_sorted_rows(deduped, "doc_id", "text") == [
        (2, None),
        (4, short_text),
        rows[1],
        (None, null_id_text),
    ]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert drop_near_duplicates(docs, cluster_by_simhash(docs)).isEmpty()
