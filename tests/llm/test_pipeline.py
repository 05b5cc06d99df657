"""Tests for each corpus pipeline stage on typical, edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from firstuse.llm.frames import materialize
from firstuse.llm.tokens import Tokenizer
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)


def stage_results(spark, docs, data_dir) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    return results


def test_each_stage_consumes_previous_stage_output(spark, data_dir, corpus):
    # Add synthetic rows: a duplicate that differs only in whitespace and case, plus edge cases.
    original = max(
        corpus.filter("lang = 'en'").take(50), key=lambda row: len(row.text)
    ).text
    words = original.split()[::-1]
    extra_rows = [
        (-2, " ".join(words)),
        (5_000, "\t".join(words).upper()),
        (5_001, None),
        (5_002, ""),
    ]
    extra_rows += [
        (5_003, "12 34"),
        (None, original),
        *[(5_004, " ".join(words[::2] * 200))] * 2,
    ]
    docs = with_clashing_columns(
        corpus.union(make_documents(spark, extra_rows)), "score", "copy", "n_lines"
    )
    lang_filtered, line_deduped, deduped, mixed, packed = stage_results(
        spark, docs, data_dir
    )
    id_counts = [
        Counter(row.doc_id for row in rows)
        for rows in (lang_filtered, line_deduped, deduped, mixed)
    ]

    assert len(lang_filtered) > 0.97 * corpus.count() and not {
        5_001,
        5_002,
        5_003,
    } & set(id_counts[0])
    assert set(id_counts[0]) > set(id_counts[1]) > set(id_counts[2]) > set(id_counts[3])
    texts = {row.doc_id: row.text for row in line_deduped if row.doc_id is not None}
    lines = [
        line for text in texts.values() for line in text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines)) and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert [id_counts[1][doc_id] for doc_id in (-2, 5_000, 5_004, None)] == [1, 1, 2, 1]
    assert [id_counts[2][doc_id] for doc_id in (-2, 5_000, 5_004, None)] == [1, 0, 1, 1]
    assert (
        set(mixed) <= set(deduped) <= set(line_deduped)
        and max(id_counts[3].values()) > 1
    )
    pieces = [piece for row in packed for piece in zip(row.doc_ids, row.token_starts)]
    assert Counter(doc_id for doc_id, start in pieces if start == 0) == id_counts[3]
    assert_passed_through(mixed)


@pytest.mark.parametrize("count", [0, 30])
def test_run_pipeline_reads_documents_table(spark, tmp_path, count):
    rows = [(n, random_text(n, 40), "en", "web") for n in range(count)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sequences = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    packed_ids = {doc_id for row in sequences for doc_id in row.doc_ids}
    assert packed_ids <= set(range(count)) and len(packed_ids) >= count / 3


def test_packing_stage_preserves_all_tokens(spark):
    rows = [
        (n, random_text(n, 40 + 300 * n), "en", f"source {n % 3}") for n in range(6)
    ]
    docs = make_documents(spark, [*rows, (None, None)])
    pieces, restored = [], {}
    for row in corpus_pipeline.pack(spark, docs, "").collect():
        assert len(row.token_ids) <= 2_048
        token_slices = [
            row.token_ids[start:end]
            for start, end in zip(row.offsets, [*row.offsets[1:], None])
        ]
        pieces += zip(row.token_starts, row.doc_ids, token_slices)
    for _, doc_id, token_slice in sorted(pieces, key=lambda piece: piece[0]):
        restored.setdefault(doc_id, []).extend(token_slice)
    assert restored == dict(
        docs.select("doc_id", Tokenizer(spark).ids("text")).collect()
    )
