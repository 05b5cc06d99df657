"""Tests SimHash near-duplicate grouping against an all-pairs fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from firstuse.llm import bk_tree, queries
from firstuse.llm.components import connected_components
from firstuse.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    smallest_reachable,
    with_clashing_columns,
)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def all_pairs_groups(fingerprints: dict[int, int], radius: int = 3) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return smallest_reachable(fingerprints, edges)


def clustered_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints, each within a few bit flips of one of three cluster centres."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [1 << bit for bit in range(64)]
    flip_masks = [sum(rng.sample(bits, rng.randint(0, 6))) for _ in range(count)]
    return [(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks]


def test_query_matches_all_pairs(spark, corpus, tmp_path):
    near_duplicate_cols = {
        "doc_id": -1 - F.col("doc_id"),
        "text": F.concat("text", F.lit(" more")),
    }
    docs = corpus.union(
        corpus.filter("n_chars > 6000").withColumns(near_duplicate_cols)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {row.doc_id: fingerprint(row.text) for row in docs.collect()}
    groups = all_pairs_groups(fingerprints)
    expected = {
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            groups[doc_id],
            doc_id == groups[doc_id],
        )
        for doc_id in fingerprints
    }
    assert (
        set(map(tuple, queries.simhash_near_dedup(spark, str(tmp_path)).collect()))
        == expected
    )
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.unique(clustered_fingerprints(400))
    ids = np.arange(len(fingerprints))
    forest = bk_tree.build_forest(ids % 2, fingerprints, ids)
    hits = bk_tree.search_forest(forest, ids % 2, fingerprints, radius)
    actual = [
        (a, b) for probes, nodes in hits for a, b in zip(probes, forest.ids[nodes])
    ]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert sorted(actual) == [
        (a, b) for a, b in np.argwhere(distances <= radius) if a % 2 == b % 2
    ]


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 5_000)
    tree_ids = np.zeros_like(fingerprints)
    forest = bk_tree.build_forest(tree_ids, fingerprints, fingerprints)
    hamming = bk_tree._hamming
    visits = []
    monkeypatch.setattr(
        bk_tree, "_hamming", lambda a, b: visits.append(len(a)) or hamming(a, b)
    )
    list(bk_tree.search_forest(forest, tree_ids[:20], fingerprints[:20], 3))
    assert sum(visits) < 20 * len(fingerprints) / 3


def test_sharded_buckets_match_all_pairs_without_broadcast(spark, without_broadcasts):
    fingerprints = dict(enumerate(clustered_fingerprints(500)))
    df = spark.createDataFrame(fingerprints.items(), "doc_id long, fingerprint long")
    grouped = group_fingerprints(df, shard_size=16).collect()
    assert {row.doc_id: row.component_id for row in grouped} == all_pairs_groups(
        fingerprints
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (700, 700),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


def edge_case_rows() -> list[tuple]:
    long_text = random_text("long", 60_000)
    return [
        *[(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "oNE\n"), (6, "É a b")],
        *[(7, long_text), (8, f"{long_text} tail"), (None, "one"), (None, "one")],
        *[(9, "same row twice over"), (9, "same row twice over"), (10, "é a b")],
    ]


def test_groups_edge_case_rows(spark):
    rows = edge_case_rows()
    result = near_duplicate_groups(
        with_clashing_columns(make_documents(spark, rows), "fingerprint")
    )
    components = [1, 1, 1, 4, 4, 6, 7, 7, None, None, 9, 9, 10]
    expected = [
        (doc_id, fingerprint(text), component)
        for (doc_id, text), component in zip(rows, components)
    ]
    actual = [
        (doc_id, signed_hash % 2**64, component)
        for doc_id, signed_hash, component in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduped = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, edge_case_rows()))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduped) == [0, 0, 1, 4, 6, 7, 9, 10]
    assert_passed_through(deduped)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
