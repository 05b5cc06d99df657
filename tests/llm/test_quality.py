"""Tests for line-level quality filters, with statistics checked against a pure-Python reference."""

import re
from collections import Counter

from firstuse.llm import queries
from firstuse.llm.quality import clean_documents
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_query_matches_reference_statistics_and_quality_labels(
    spark, data_dir, corpus, tables
):
    result = {
        row.doc_id: row for row in queries.quality_rules(spark, data_dir).collect()
    }
    for doc in corpus.collect():
        assert tuple(result[doc.doc_id][name] for name in STATISTICS) == counted(
            doc.text
        )
    labels = tables.as_stored("labels").collect()
    bad, good = (
        [result[row.doc_id].kept for row in labels if row.quality == q] for q in (0, 1)
    )
    assert sum(good) / len(good) > 0.95 and sum(bad) / len(bad) < 0.3


def test_each_rule_removes_matching_lines(spark):
    body = f"{random_text('body', 80)}."
    policy_mention = (
        f"{random_text('mention', 40)} and so the privacy policy changed. It did"
    )
    noise_lines = [
        "Home | News | Shop",
        "Read more",
        "© 2020 Example.",
        "a heading",
        "BUY!! NOW!! $$$.",
    ]
    text = "\n".join(
        [*noise_lines[:2], body, "", *noise_lines[2:], policy_mention, '"Why?"']
    )
    row = clean_documents(make_documents(spark, [(1, text)])).first()
    assert row.text == f'{body}\n\n{policy_mention}\n"Why?"'
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert (
        abs(row.lost_share - len("".join(noise_lines)) / len(text.replace("\n", "")))
        < 1e-12
    )
    assert row.kept


def test_rejects_document_only_when_removed_fraction_exceeds_limit(spark):
    good = f"{random_text('good', 30)[:99]}."
    bad = random_text("bad", 30).replace(" ", "_")
    docs = make_documents(
        spark, [(1, f"{good}\n{bad[:100]}"), (2, f"{good}\n{bad[:101]}")]
    )
    result = clean_documents(docs).select("doc_id", "base_failed", "kept").collect()
    assert sorted(result) == [(1, False, True), (2, False, False)]
    custom_rules = {"marker": lambda line: line == "x"}
    assert all(row.kept for row in clean_documents(docs, custom_rules).collect())


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n\t\n \n",
        "a a a a a a",
        "😀é x\x0by\x1cz <b>\r\n<b>\r\n<b>",
        "x\nx\n\n",
    ]
    texts += [
        f"{random_text('long', 200_000)}.",
        "|" * 200_000,
        "\n".join(["One more line."] * 20_000),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result = clean_documents(
        with_clashing_columns(make_documents(spark, rows), "kept")
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert tuple(row[name] for name in STATISTICS) == counted(
            dict(rows)[row.doc_id]
        )
        assert row.kept == (row.doc_id == 6)
        assert (row.text is None) == (row.doc_id == 0)
    assert_passed_through(result)


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(make_documents(spark, [])).collect() == []
