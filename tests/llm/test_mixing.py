"""Tests that source mixing reaches the target weights using exact Poisson sampling."""

import math
from collections import Counter
from itertools import count, product

import pytest
from pyspark.sql import functions as F

from firstuse.llm import queries
from firstuse.llm.frames import repeat_rows
from firstuse.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)


def quantile(rate: float, probability: float) -> int:
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1
        if cdf >= probability:
            return k


@pytest.fixture(scope="module")
def lopsided(spark):
    sources = ["web"] * 7 + ["books", "code", None]
    return make_documents(
        spark, [(n, "x" * 9, "en", sources[n % 10]) for n in range(10_000)]
    )


def test_poisson_quantile_matches_reference(spark):
    rates = (0.0, 0.01, 1.0, 7.5, 2_000.0)
    probabilities = (1e-9, 0.2, 0.5, 0.995, 1 - 1e-7)
    cases = spark.createDataFrame(product(rates, probabilities), "r double, p double")
    quantiles = cases.withColumn("k", poisson_quantile(cases.r, cases.p))
    for rate, probability, actual in quantiles.collect():
        assert actual == quantile(rate, probability)


def test_source_shares_match_weights_and_copy_counts_are_poisson(lopsided):
    mixed = mix_sources(
        lopsided, {"web": 2, "books": 5, None: 3, "absent": 9}, epochs=2
    ).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"web": 4_000, "books": 10_000, None: 6_000}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in mixed if row.source == "web")
    assert len(copy_counts) == pytest.approx(7_000 * (1 - math.exp(-4 / 7)), rel=0.05)
    assert all(
        row.n_copies == copy_counts[row.doc_id] for row in mixed if row.source == "web"
    )
    assert len({(row.doc_id, row["copy"]) for row in mixed}) == len(mixed)


def test_order_is_shuffled_and_depends_only_on_seed(lopsided):
    order = [row.doc_id for row in mix_sources(lopsided).collect()]
    assert order == [
        row.doc_id for row in mix_sources(lopsided.repartition(5)).collect()
    ]
    assert order != [row.doc_id for row in mix_sources(lopsided, seed=1).collect()]
    assert sum(a < b for a, b in zip(order, order[1:])) == pytest.approx(
        len(order) / 2, rel=0.05
    )


def test_heavily_duplicated_row_reaches_target_share(spark, without_broadcasts):
    rows = [(n, "x", "en", "web") for n in range(1, 6_000)] + [
        (0, "y", "en", "ads")
    ] * 3_000
    docs = make_documents(spark, rows)
    weights = {"web": 1, "ads": 1}
    mixed = mix_sources(docs, weights).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx({"web": 4_500, "ads": 4_500}, rel=0.05)
    assert len({row.shuffle_key for row in mixed}) == len(mixed)
    assert mixed == mix_sources(docs.repartition(5, "doc_id"), weights).collect()


def test_temperature_upsamples_small_sources(lopsided):
    rates = {row.source: row for row in compute_source_rates(lopsided).collect()}
    assert rates["web"].target_share == pytest.approx(math.sqrt(7) / (math.sqrt(7) + 3))
    assert rates["web"].rate < 1 < rates[None].rate
    assert sum(row.rate * row.volume for row in rates.values()) == pytest.approx(
        100_000
    )


def test_query_returns_whole_documents(spark, data_dir, corpus):
    mixed = queries.source_mixing(spark, data_dir).select(*corpus.columns).collect()
    assert set(mixed) <= set(corpus.collect())
    assert len(mixed) == pytest.approx(corpus.count(), rel=0.15)


def test_copy_indices_are_contiguous_across_chunks(spark):
    df = spark.createDataFrame([(0,), (1,), (65_536,), (70_000,)], "copies long")
    grouped = repeat_rows(df, "copies", "copy").groupBy("copies")
    stats = grouped.agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy") + 1
    ).collect()
    assert sorted(map(set, stats), key=min) == [{1}, {65_536}, {70_000}]


def test_mixes_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, random_text("long", 100_000)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "copy")
    mixed = mix_sources(docs, epochs=20).collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts) == {1, 2, None, 3, 4}
    first_copies = [row for row in mixed if row["copy"] == 0]
    assert Counter(row.doc_id for row in first_copies) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert copy_counts == Counter(
        row.doc_id for row in first_copies for _ in range(row.n_copies)
    )
    assert_passed_through(mixed)


def test_handles_empty_input_and_unmatched_or_negative_weights(spark, lopsided):
    assert mix_sources(make_documents(spark, [])).collect() == []
    assert mix_sources(lopsided, {"absent": 1}).collect() == []
    with pytest.raises(ValueError, match="weights"):
        mix_sources(lopsided, {"web": -1})
