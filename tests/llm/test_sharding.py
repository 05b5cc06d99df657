"""Tests that shards are balanced, follow the hash ring, and move few rows when a shard is added."""

import math
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firstuse.llm import queries
from firstuse.llm.sharding import (
    assign_shards,
    build_ring,
    compute_shard_capacities,
    write_shards,
)
from firstuse.sources.files import child_names
from firstuse.sources.scratch import checkpoint_root
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    shard_sizes = [
        sum(row.shard == shard for row in rows) for shard in range(num_shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def reference_ring_assignment(
    positions: dict[int, int], ring: list, capacities: list[int]
) -> dict[int, tuple]:
    """Assign each key by probing the ring clockwise, one node per round, until a shard has capacity."""
    assignments, shard_sizes, hops = {}, Counter(), 0
    while len(assignments) < len(positions):
        for key in sorted(positions.keys() - assignments.keys(), key=positions.get):
            _, shard = ring[(bisect_left(ring, (positions[key],)) + hops) % len(ring)]
            if shard_sizes[shard] < capacities[shard]:
                assignments[key] = shard, shard_sizes[shard], hops
                shard_sizes[shard] += 1
        hops += 1
    return assignments


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shard_assignment_matches_reference(spark, slack):
    df = spark.range(3_001).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash")
    )
    assigned = assign_shards(df, 7, slack=slack, virtual_nodes=8).collect()
    expected = reference_ring_assignment(
        dict(df.collect()), build_ring(7, 8), compute_shard_capacities(3_001, 7, slack)
    )
    assert {row.doc_id: (row.shard, row.slot, row.hops) for row in assigned} == expected
    assert max(row.slot for row in assigned) < math.ceil((1 + slack) * 3_001 / 7)
    assert any(row.hops for row in assigned)


def test_adding_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before = dict(assign_shards(df, 24).select("doc_id", "shard").collect())
    after = dict(assign_shards(df, 25).select("doc_id", "shard").collect())
    assert (
        1 / 25 <= sum(before[key] != after[key] for key in before) / len(before) < 0.1
    )


def test_manifest_lists_every_document(spark, data_dir, corpus):
    manifest = queries.ring_sharding(spark, data_dir).collect()
    assert_balanced_contiguous_shards(manifest, 24)
    encoded = {row.doc_id: (row.text or "").encode() for row in corpus.collect()}
    expected = {
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    }
    assert {row[:4] for row in manifest} == expected


def test_shards_stay_balanced_with_edge_case_rows_and_hot_key(spark):
    rows = [(1, "hot")] * 400 + [(None, None)] * 50 + [(n, "") for n in range(2, 500)]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (0, random_text("long", 100_000))]), "shard"
    )
    assigned = assign_shards(docs, 5).collect()
    assert len(assigned) == len(rows) + 1
    assert_balanced_contiguous_shards(assigned, 5)
    assert_passed_through(assigned)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assigned = assign_shards(
        make_documents(spark, [(n, "a") for n in range(count)]), 24
    ).collect()
    assert len(assigned) == count
    assert_balanced_contiguous_shards(assigned, 24)


def test_written_shards_contain_assigned_rows(spark, corpus, tmp_path):
    assigned = assign_shards(corpus, 4)
    output_dir = str(tmp_path / "shards")
    write_shards(assigned, output_dir)
    written = spark.read.parquet(output_dir).select(*assigned.columns)
    assert set(written.collect()) == set(assigned.collect())


def test_query_reads_shard_files_containing_full_documents(spark, data_dir, corpus):
    files = queries.ring_sharding(spark, data_dir).inputFiles()
    assert {file.split("/")[-2] for file in files} == {f"shard={n}" for n in range(24)}
    written = spark.read.parquet(*files).select(*corpus.columns)
    assert Counter(written.collect()) == Counter(corpus.collect())


def test_query_retains_only_assigned_rows_checkpoint_and_shards(spark, data_dir):
    root = checkpoint_root(spark)
    before = set(child_names(spark, root))
    queries.ring_sharding(spark, data_dir)
    retained = sorted(
        name.rsplit("-", 1)[0] for name in set(child_names(spark, root)) - before
    )
    assert retained == ["assigned-rows", "shards"]
