"""Test that stateful streaming deduplication matches a group-by on the full text."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from firstuse.llm import queries, queries_sql
from firstuse.llm.exact import ExactDeduplicator, drop_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    run_sql,
    with_clashing_columns,
)


def test_query_matches_reference_sql(spark, data_dir, corpus):
    result = queries.exact_dedup(spark, data_dir).collect()
    assert_same_rows(result, run_sql(queries_sql.EXACT_DEDUP, corpus))
    assert not all(row.kept for row in result)


def test_state_persists_across_restarts(spark, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    state_dir = str(tmp_path / "state")
    make_documents(spark, [(5, "Alpha"), (6, "beta"), (7, "ALPHA")]).write.parquet(
        corpus_dir
    )
    ExactDeduplicator(spark, corpus_dir, state_dir, files_per_batch=2).ingest()
    make_documents(spark, [(1, "alpha"), (9, "Beta"), (2, "gamma")]).write.mode(
        "append"
    ).parquet(corpus_dir)

    result = (
        ExactDeduplicator(spark, corpus_dir, state_dir)
        .decisions()
        .drop("locator")
        .collect()
    )
    assert_same_rows(
        result, run_sql(queries_sql.EXACT_DEDUP, spark.read.parquet(corpus_dir))
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "state/progress/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, tmp_path, without_broadcasts
):
    rows = [
        (n, "a third of all rows" if n % 3 == 0 else random_text(n % 40, 2))
        for n in range(150)
    ]
    docs = make_documents(spark, rows)
    corpus_dir = str(tmp_path / "corpus")
    docs.write.parquet(corpus_dir)
    deduplicator = ExactDeduplicator(
        spark, corpus_dir, str(tmp_path / "state"), digest=F.length
    )
    expected = [row[:4] for row in run_sql(queries_sql.EXACT_DEDUP, docs)]
    assert_same_rows([row[:4] for row in deduplicator.decisions().collect()], expected)


def test_handles_edge_cases(spark):
    long_text = random_text("long", 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "ÉA"),
        (4, "éa"),
        (5, "Éa"),
        (6, long_text),
        (7, long_text.upper()),
    ]
    rows += [(8, f"{long_text}."), (9, "twice"), (9, "twice"), (10, " ")]
    rows += [(None, "twice"), (None, "alone")]
    docs = with_clashing_columns(make_documents(spark, rows), "digest", "locator")
    deduplicated = drop_exact_duplicates(docs).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 2, 4, 5, 7, 8, 9, 10]
    assert {(row.doc_id, row.text) for row in deduplicated} <= set(rows)
    assert_passed_through(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []


def write_corpus_batch(spark, corpus_dir, batch_name: str, rows: list[tuple]) -> None:
    corpus_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_documents(spark, rows).toArrow(), corpus_dir / f"{batch_name}.parquet"
    )


def test_incremental_run_reads_only_new_files_and_files_with_matching_digests(
    spark, tmp_path
):
    corpus_dir = tmp_path / "growing corpus"
    write_corpus_batch(
        spark, corpus_dir, "a", [(1, "one"), (2, "ONE"), (3, "four"), (9, "seven")]
    )
    write_corpus_batch(
        spark, corpus_dir, "b", [(4, "never hit again"), (5, "never hit again")]
    )
    deduplicator = ExactDeduplicator(
        spark, str(corpus_dir), str(tmp_path / "state"), digest=F.length
    )
    assert deduplicator.decisions().filter("kept").count() == 4

    # Deliberately corrupt this file so that any further read of it fails.
    (corpus_dir / "b.parquet").write_bytes(b"not parquet")
    write_corpus_batch(spark, corpus_dir, "c", [(6, "two"), (7, "Four"), (8, "eight")])
    expected = {1: 2, 2: 2, 3: 7, 4: 5, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    for _ in ("with a new file", "with none"):
        decisions = deduplicator.decisions().select("doc_id", "keep_id").collect()
        assert sorted(decisions) == list(expected.items())


def test_verified_rows_are_plain_parquet_and_incomplete_writes_are_retried(
    spark, tmp_path
):
    corpus_dir = tmp_path / "corpus"
    checked_dir = tmp_path / "state/checked"
    write_corpus_batch(spark, corpus_dir, "a", [(1, "one"), (2, "ONE"), (3, "two")])
    deduplicator = ExactDeduplicator(spark, str(corpus_dir), str(tmp_path / "state"))
    deduplicator.decisions()
    assert not list(checked_dir.rglob("*.json"))
    (success_marker,) = checked_dir.glob("*/_SUCCESS")
    success_marker.unlink()
    decisions = deduplicator.decisions().select("doc_id", "keep_id").collect()
    assert sorted(decisions) == [(1, 2), (2, 2), (3, 3)]
