"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from firstuse.llm import lines, long_lines, queries
from firstuse.llm.edit_distance import bounded_edit_distance, is_within_edit_distance
from firstuse.llm.lines import (
    MAX_EDITS,
    MIN_NEAR_DUPLICATE_LENGTH,
    remove_duplicate_lines,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)

ALPHABET = "abcde é😀"


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        inserted = rng.choice(["", rng.choice(ALPHABET)])
        text = text[:pos] + inserted + text[pos + rng.randint(0, 1) :]
    return text


def within(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``, using Ukkonen's diagonal method."""
    length_diff = len(right) - len(left)
    furthest = {0: -1}
    for num_edits in range(max_edits + 1):
        previous, furthest, remaining = furthest, {}, max_edits - num_edits
        for diagonal in range(
            max(-num_edits, length_diff - remaining),
            min(num_edits, length_diff + remaining) + 1,
        ):
            transitions = (diagonal, 1), (diagonal + 1, 1), (diagonal - 1, 0)
            end = min(len(left), len(right) - diagonal)
            pos = min(
                end,
                max(
                    previous[src] + step for src, step in transitions if src in previous
                ),
            )
            while pos < end and left[pos] == right[pos + diagonal]:
                pos += 1
            furthest[diagonal] = pos
        if furthest.get(length_diff) == len(left):
            return True
    return False


@cache
def fragments(line: str) -> set[str]:
    return {line[pos : pos + 5] for pos in range(len(line) - 4)}


def are_near_duplicates(left: str, right: str, max_edits: int) -> bool:
    limit = max(max_edits, max(len(left), len(right)) // 20)
    if (
        abs(len(left) - len(right)) > limit
        or len(fragments(left) - fragments(right)) > 5 * limit
    ):
        return False
    return within(left, right, limit)


def reference_line_dedup(
    rows: list[tuple[int, str]], max_edits: int, min_length: int
) -> dict[int, str]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            near_matches = (
                are_near_duplicates(line, other, max_edits)
                for other in seen
                if len(other) >= min_length
            )
            is_duplicate = line in seen or (
                len(line) >= min_length and any(near_matches)
            )
            if line.encode().strip():
                seen.add(line)
            if not is_duplicate or not line.encode().strip():
                retained_lines.append(line)
        result[doc_id] = "\n".join(retained_lines)
    return result


def test_edit_limit_scales_with_line_length(spark):
    rows, duplicate_ids = [], set()
    for length, limit in {40: 2, 59: 2, 60: 3, 200: 10, 500: 25, 4_000: 200}.items():
        for num_edits in (limit, limit + 1):
            line = random_text((length, num_edits), length)[:length]
            edit_positions = {length * i // num_edits for i in range(num_edits)}
            edited = "".join(
                "#" if pos in edit_positions else char for pos, char in enumerate(line)
            )
            rows += [(len(rows), line), (len(rows) + 1, edited)]
            duplicate_ids |= {len(rows) - 1} if num_edits == limit else set()
    result = remove_duplicate_lines(make_documents(spark, rows)).collect()
    assert {row.doc_id for row in result if row.n_removed_lines} == duplicate_ids


def test_long_lines_match_regardless_of_whitespace_density(spark, without_broadcasts):
    rng = random.Random(0)
    bases = [
        "".join(rng.choices("abcdé😀 ", [10] * 6 + [space_weight], k=length))
        for length in range(55, 400, 9)
        for space_weight in (0, 4, 9, 30)
    ]
    bases += ["=" * 300, "ab " * 100]
    texts = [
        apply_random_edits(base, rng.randint(0, len(base) // 12), rng)
        for base in bases
        for _ in range(4)
    ]
    texts += [text + "x" * (len(text) // 19) for text in texts[::5]]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result = remove_duplicate_lines(make_documents(spark, rows)).collect()
    expected = reference_line_dedup(rows, MAX_EDITS, MIN_NEAR_DUPLICATE_LENGTH)
    assert {row.doc_id: row.text for row in result} == expected
    assert sum(text == "" for text in expected.values()) > 200


def test_common_phrase_yields_candidates_only_at_nearby_positions_in_each_pass(
    spark, monkeypatch
):
    rng = random.Random(0)
    candidate_counts = []
    original_index_and_probes = long_lines._index_and_probes

    def spy_index_and_probes(*args):
        index_df, probes_df = original_index_and_probes(*args)
        candidates_df = index_df.selectExpr("bucket", "line_id AS rival_id")
        candidate_counts.append(
            probes_df.join(candidates_df, "bucket")
            .filter("line_id != rival_id")
            .count()
        )
        return index_df, probes_df

    def make_words(count: int) -> list[str]:
        return ["".join(rng.choices("abcdefghé😀", k=11)) for _ in range(count)]

    monkeypatch.setattr(long_lines, "_index_and_probes", spy_index_and_probes)
    monkeypatch.setattr(long_lines, "_MIN_TURN_CHARACTERS", 1)
    texts = [
        " ".join([*make_words(n % 19), "common-word", *make_words(18 - n % 19)])
        for n in range(380)
    ]
    # These lines are long enough to fall into the next length band, and so into a separate pass.
    texts += [text + "x" * (11 + n % 2) for n, text in enumerate(texts[:20])]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result = remove_duplicate_lines(make_documents(spark, rows)).collect()
    expected = reference_line_dedup(rows, MAX_EDITS, MIN_NEAR_DUPLICATE_LENGTH)
    assert {row.doc_id: row.text for row in result} == expected
    assert sum(text == "" for text in expected.values()) == 10
    assert len(candidate_counts) == 2 and 3 * sum(candidate_counts) < len(rows) ** 2


def test_repeated_phrase_yields_each_candidate_pair_once_per_bucket(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    original_index_and_probes = long_lines._index_and_probes

    def spy_index_and_probes(*args):
        index_df, probes_df = original_index_and_probes(*args)
        candidates_df = index_df.selectExpr("bucket", "line_id AS rival_id").distinct()
        candidate_counts.append(
            probes_df.join(candidates_df, "bucket")
            .filter("line_id != rival_id")
            .count()
        )
        return index_df, probes_df

    monkeypatch.setattr(long_lines, "_index_and_probes", spy_index_and_probes)
    # Synthetic spam, plus deliberately corrupted copies above and below the edit limit.
    texts = [random_text(n, 60)[:200] + " buy now" * 150 for n in range(6)]
    texts += [
        apply_random_edits(text, num_edits, rng)
        for text in texts
        for num_edits in (10, 60, 85, 110)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result = remove_duplicate_lines(make_documents(spark, rows)).collect()
    expected = reference_line_dedup(rows, MAX_EDITS, MIN_NEAR_DUPLICATE_LENGTH)
    assert {row.doc_id: row.text for row in result} == expected
    assert 6 < sum(text == "" for text in expected.values()) < 24
    assert 0 < sum(candidate_counts) < 20 * len(rows) ** 2


def test_chunked_comparison_matches_levenshtein(spark):
    rng = random.Random(0)
    lengths = [*range(1, 400, 5), *range(2_000, 2_400)]
    texts = [
        "".join(rng.choices(ALPHABET[: rng.choice([1, 2, 8])], k=n)) for n in lengths
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 40), rng) + "!")
        for text in texts
    ]
    left = F.col("a")
    right = F.col("b")
    distance = F.levenshtein("a", "b")
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        is_within_edit_distance(left, right, distance),
        is_within_edit_distance(left, right, distance - 1),
    )
    assert set(map(tuple, result_df.collect())) == {(True, False)}


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices(ALPHABET[: rng.choice([2, 8])], k=n % 90))
        for n in range(3_000)
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 2 * limit + 2), rng))
        for text in texts
    ]
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        bounded_edit_distance(F.col("a"), F.col("b"), limit),
        F.least(F.levenshtein("a", "b"), F.lit(limit + 1)),
    )
    assert set(map(tuple, result_df.collect())) == {(n, n) for n in range(limit + 2)}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_bucket_splitting_and_tiling_preserve_all_matches(
    spark, without_broadcasts, edits
):
    rng = random.Random(edits)
    bases = ["".join(rng.choices(ALPHABET, k=length)) for length in range(8, 210)]
    texts = [
        apply_random_edits(base, rng.randint(0, edits + 1), rng)
        for base in bases
        for _ in range(3)
    ]
    texts += [apply_random_edits(bases[40], rng.randint(2, 9), rng) for _ in range(150)]
    texts += [
        f"a long opening that many lines share {random_text(n, 9)[:20]}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    rows = [(n, "\n".join(texts[n::100])) for n in range(100)]
    result_df = remove_duplicate_lines(
        make_documents(spark, rows), edits, 12, crowded=2, tile_lines=8
    )
    assert {
        row.doc_id: row.text for row in result_df.collect()
    } == reference_line_dedup(rows, edits, 12)


def test_large_near_duplicate_cluster_is_resolved_before_tiling(spark, monkeypatch):
    rng = random.Random(0)
    base = random_text("base", 12)
    unresolved = []
    original_matched_in_tiles = lines._matched_in_tiles

    def spy_matched_in_tiles(members_df, *args):
        unresolved.extend(
            members_df.filter("is_open").select("line").distinct().collect()
        )
        return original_matched_in_tiles(members_df, *args)

    monkeypatch.setattr(lines, "_matched_in_tiles", spy_matched_in_tiles)
    rows = [
        (0, base),
        *((n, apply_random_edits(base, 2, rng)) for n in range(1, 10_000)),
    ]
    result = (
        remove_duplicate_lines(make_documents(spark, rows))
        .filter("text != ''")
        .collect()
    )
    assert [row.text for row in result] == [row.line for row in unresolved] == [base]


def comparisons(members_df) -> int:
    pairs_per_bucket = F.count_if("is_open") * F.count_if("is_segment")
    return (
        members_df.groupBy("bucket")
        .agg(pairs_per_bucket.alias("n"))
        .agg(F.sum("n"))
        .first()[0]
    )


def test_resegmenting_templates_reduces_comparisons_and_preserves_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    comparison_counts = []
    original_resegment = lines.resegment

    def spy_resegment(members_df, *args):
        resegmented_df = original_resegment(members_df, *args)
        comparison_counts.extend(map(comparisons, (members_df, resegmented_df)))
        return resegmented_df

    monkeypatch.setattr(lines, "resegment", spy_resegment)
    # Synthetic order and log lines: one fixed-width field and two variable-width fields.
    templates = (
        "Thank you for shopping with us, your order number is {2:012d}.",
        "The nightly export reports that job {0} has written {1} rows",
    )
    texts = [
        template.format(*(rng.randrange(10**digits) for digits in (6, 7, 12)))
        for template in templates
        for _ in range(400)
    ]
    texts += [apply_random_edits(text, rng.randint(1, 3), rng) for text in texts[::8]]
    texts += [
        text[:-25] + apply_random_edits(text[-25:], rng.randint(1, 3), rng)
        for text in texts[::3]
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result_df = remove_duplicate_lines(
        make_documents(spark, rows), crowded=len(rows), tile_lines=32
    )
    expected = reference_line_dedup(rows, MAX_EDITS, MIN_NEAR_DUPLICATE_LENGTH)
    assert {row.doc_id: row.text for row in result_df.collect()} == expected
    assert sum(text == "" for text in expected.values()) > 200
    before, after = comparison_counts
    assert 20 * after < before


def test_query_matches_brute_force(spark, tiny_dir):
    rows = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.line_dedup(spark, tiny_dir).collect()
    expected = reference_line_dedup(rows, MAX_EDITS, MIN_NEAR_DUPLICATE_LENGTH)
    assert {row.doc_id: row.text for row in result} == expected
    assert any(0 < row.n_removed_lines < row.n_lines for row in result)


def test_handles_edge_cases(spark):
    long_line = random_text("long", 30_000)
    many_lines = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        (1, "Yes.\n\nYes.\n \nNo.", "Yes.\n\n \nNo.", 5, [2]),
        (2, "\nYet.\nNo.\n", "\nYet.\n", 4, [2]),
        (3, None, None, 0, []),
        (4, "", "", 1, []),
        (5, long_line, long_line, 1, []),
        (6, f"é{long_line}!\nown", "own", 2, [0]),
        (7, "twice\nNo.", "twice", 2, [1]),
        (7, "twice\nNo.", "twice", 2, [1]),
        (7, "No.\nother text", "other text", 2, [0]),
        (None, "No.\nlater", "No.\nlater", 2, []),
        (8, f"later\n{many_lines}\nline 7", f"later\n{many_lines}", 30_002, [30_001]),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [case[:2] for case in cases]), "n_lines", "kept"
    )
    result = remove_duplicate_lines(docs).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.removed_lines) for row in result]
    assert_same_rows(actual, [(case[0], *case[2:]) for case in cases])
    assert_passed_through(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_documents(spark, [])).collect() == []
