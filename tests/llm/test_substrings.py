"""Tests substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from firstuse.llm import queries, queries_sql
from firstuse.llm.substrings import remove_repeated_passages
from firstuse.llm.suffix_automaton import MAX_BYTES_PER_WORD, Matcher, build_automaton
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    run_sql,
    with_clashing_columns,
)

LETTERS = st.text("abc", min_size=1, max_size=14)


def reference_substring_dedup(
    rows: list[tuple[int, str]], window_size: int
) -> dict[int, list[str]]:
    first_doc_ids, deduped = {}, {}
    for doc_id, text in sorted(rows):
        words, removed = text.split(), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window_size))
        deduped[doc_id] = [word for i, word in enumerate(words) if i not in removed]
    return deduped


@given(st.lists(LETTERS, min_size=1, max_size=5), LETTERS, st.integers(0, 5))
@settings(max_examples=400, deadline=None)
def test_matching_statistics_count_only_earlier_documents(references, probe, doc_id):
    arrays = build_automaton(enumerate(" ".join(text).encode() for text in references))
    earlier_text = "#".join(references[:doc_id])
    expected = [
        max(size for size in range(end + 1) if probe[end - size : end] in earlier_text)
        for end in range(1, len(probe) + 1)
    ]
    assert (
        list(Matcher(arrays).matching_statistics(" ".join(probe).encode(), doc_id))
        == expected
    )
    num_words = len("".join(references))
    assert sum(array.nbytes for array in arrays.values()) <= num_words * (
        MAX_BYTES_PER_WORD + 2
    )


def test_query_matches_reference_sql(spark, data_dir, corpus):
    result = queries.substring_dedup(spark, data_dir).collect()
    assert_same_rows(result, run_sql(queries_sql.SUBSTRING_DEDUP, corpus))
    assert any(0 < row.n_removed < row.n_words for row in result)
    assert any(row.kept_sha256 == hashlib.sha256(b"").hexdigest() for row in result)


def test_matches_reference_with_hot_anchors_and_colocated_shards(
    spark, without_broadcasts
):
    rng = random.Random(3)
    shared_text = random_text("common", 14)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 80)))) for n in range(150)]
    rows += [
        (n, f"{random_text(n, 6, 'xy')} {shared_text} {random_text(-n, 6, 'xy')}")
        for n in range(150, 350)
    ]
    rows += [(n, random_text("copied", 40)) for n in range(350, 450)]
    rows = list(
        zip(rng.sample(range(-200, 400), len(rows)), (text for _, text in rows))
    )
    result = remove_repeated_passages(
        make_documents(spark, rows), 9, shard_words=300, crowded=4
    )
    assert {
        row.doc_id: row.text.split() for row in result.collect()
    } == reference_substring_dedup(rows, 9)


def test_handles_edge_case_rows(spark):
    passage = random_text("passage", 50)
    long_text = random_text("long", 100_000)
    other_text = random_text("other", 60)
    cases = [
        (1, f"{passage} and {passage}", None),
        (
            2,
            "before\n" + passage.replace(" ", " \t") + "\n\nafter",
            "before\n\n\nafter",
        ),
        (3, passage.rpartition(" ")[0], None),
        (4, passage.upper(), None),
        (5, None, None),
        (6, "", None),
        (7, long_text, None),
        (8, f"head {long_text}", "head "),
        (9, passage, ""),
        (9, passage, ""),
        (9, other_text, None),
        (9, f"{other_text} again", None),
        (None, passage, None),
        (10, "ha " * 500, None),
        (11, "ha " * 50, " "),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [case[:2] for case in cases]), "n_removed"
    )
    result = remove_repeated_passages(docs).collect()
    expected = [
        (
            doc_id,
            text if deduped_text is None else deduped_text,
            len((text or "").split()),
        )
        for doc_id, text, deduped_text in cases
    ]
    assert_same_rows([(row.doc_id, row.text, row.n_words) for row in result], expected)
    assert all(
        row.n_removed == row.n_words - len((row.text or "").split()) for row in result
    )
    assert next(row.removed_spans for row in result if row.doc_id == 2) == [(1, 51)]
    assert_passed_through(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
