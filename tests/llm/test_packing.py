"""Tests that each token is packed exactly once, into the best-fit sequence the constraints allow."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firstuse.llm import queries, tokens
from firstuse.llm.frames import materialize
from firstuse.llm.packing import (
    PackingConstraints,
    pack_best_fit,
    pack_documents,
    build_packed_sequences,
)
from firstuse.llm.tokens import Tokenizer
from tests.llm.corpus import make_documents, random_text, with_clashing_columns

SOURCES = st.sampled_from(["a", "b", None])
PIECES = st.tuples(st.integers(1, 10), SOURCES, st.none() | st.integers(0, 5))
RULES = st.builds(
    PackingConstraints, st.just(10), st.booleans(), st.none() | st.integers(1, 2)
)


def satisfies_packing_rules(
    pieces: list[tuple], constraints: PackingConstraints
) -> bool:
    sizes, sources, clusters = zip(*pieces)
    clusters = [cluster for cluster in clusters if cluster is not None]
    return (
        sum(sizes) <= constraints.capacity
        and len(set(clusters)) == len(clusters)
        and (not constraints.distinct_sources or len(set(sources)) == len(sources))
        and len(set(sources)) <= (constraints.max_sources or len(sources))
    )


def assert_valid_bins(placements: list, constraints: PackingConstraints) -> int:
    bins = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sum(piece[0] for piece in bins[row.bin_id])
        bins[row.bin_id].append((row.n_tokens, row.source, row.cluster))
    assert all(satisfies_packing_rules(pieces, constraints) for pieces in bins.values())
    return len(bins)


@given(st.lists(PIECES, max_size=40), RULES)
@settings(max_examples=300, deadline=None)
def test_best_fit_matches_brute_force(pieces, constraints):
    bins, expected = [], []
    for piece in pieces:
        candidates = [*bins, []]
        feasible_ids = [
            i
            for i, contents in enumerate(candidates)
            if satisfies_packing_rules([*contents, piece], constraints)
        ]
        bin_id = max(
            feasible_ids, key=lambda i: sum(size for size, *_ in candidates[i])
        )
        expected.append((bin_id, sum(size for size, *_ in candidates[bin_id])))
        candidates[bin_id].append(piece)
        bins = [contents for contents in candidates if contents]
    assert list(pack_best_fit(pieces, constraints)) == expected


def test_query_packs_all_tokens_with_high_utilization(spark, data_dir, corpus):
    placements = queries.best_fit_packing(spark, data_dir).collect()
    total_tokens = corpus.agg(F.sum(Tokenizer(spark).count("text"))).first()[0]
    assert sum(row.n_tokens for row in placements) == total_tokens
    assert (
        total_tokens / (assert_valid_bins(placements, PackingConstraints()) * 2_048)
        > 0.98
    )


def test_packing_skewed_groups_is_independent_of_partitioning(spark):
    rows = [
        (n, "copy" if n % 3 == 0 else random_text(n, n % 30), "en", f"s{n % 3}")
        for n in range(900)
    ]
    docs = make_documents(spark, rows)
    constraints = PackingConstraints(64, distinct_sources=False, max_sources=2)
    first, second = (
        pack_documents(df, F.length("text"), constraints, pool_pieces=200).collect()
        for df in (docs, docs.repartition(7))
    )
    assert set(first) == set(second)
    assert_valid_bins(first, constraints)


def test_utilization_stays_high_with_skewed_source(spark):
    rows = [
        (n, str(n), "en", "hot" if n % 3 == 0 else f"s{n % 20}") for n in range(3_000)
    ]
    length = F.pmod(F.hash("doc_id"), F.lit(1_500)) + 1
    placements = pack_documents(make_documents(spark, rows), length).collect()
    num_bins = assert_valid_bins(placements, PackingConstraints())
    assert sum(row.n_tokens for row in placements) / (num_bins * 2_048) > 0.98


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "<|endoftext|>"),
    ]
    rows += [
        (4, random_text("long", 30_000), "en", "books"),
        (5, " " * 1_500_000, "en", "web"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "cluster")
    tokenizer = Tokenizer(spark)
    constraints = PackingConstraints(capacity=50_000, distinct_sources=False)
    placements = pack_documents(docs, tokenizer.count("text"), constraints)
    sequences = build_packed_sequences(docs, placements, tokenizer).select(
        "bin_id", "token_ids"
    )
    sequences = dict(sequences.collect())
    restored = defaultdict(list)
    for row in placements.orderBy("token_start").collect():
        piece = sequences[row.bin_id][row.offset : row.offset + row.n_tokens]
        restored[row.doc_id, row.version, row["copy"]] += piece
    expected = [row[0] for row in docs.select(tokenizer.ids("text")).collect()]
    assert sorted(restored.values()) == sorted(expected)
    assert expected[0] == expected[1] == [50_256]
    assert_valid_bins(placements.collect(), constraints)


def test_slicing_long_text_preserves_tokens(spark, monkeypatch):
    text = "It's  a\n\n test,   of  slices. ".join(
        random_text(n, 5) for n in range(50)
    ).encode()
    expected = Tokenizer(spark)._encode(text)
    monkeypatch.setattr(tokens, "_SLICE_CHARACTERS", 40)
    assert Tokenizer(spark)._encode(text) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert pack_documents(make_documents(spark, rows), F.length("text")).collect() == []


def test_shuffles_only_once_after_tokenization(spark, without_broadcasts, capsys):
    rows = [(n, random_text(n, 50), "en", "web") for n in range(5)] + [
        (None, "often")
    ] * 20
    docs = make_documents(spark, rows)
    tokenizer = Tokenizer(spark)
    placements = materialize(
        pack_documents(docs, tokenizer.count("text")), "placements"
    )
    sequences = build_packed_sequences(docs, placements, tokenizer)
    sequences.explain()
    downstream_plan, _ = capsys.readouterr().out.split("ArrowEvalPython")
    assert downstream_plan.count("Exchange") == 1
    expected = [
        token
        for (ids,) in docs.select(tokenizer.ids("text")).collect()
        for token in ids
    ]
    packed = [token for row in sequences.collect() for token in row.token_ids]
    assert sorted(packed) == sorted(expected)
