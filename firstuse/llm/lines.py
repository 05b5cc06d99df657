"""Corpus-wide deduplication of exact and near-duplicate lines.

Exact duplicates are aggregated first, so a line found in every document takes only one row. The
distinct lines then go through a partition-based edit similarity join (Li et al., "Pass-Join",
2011): each line is split into ``max_edits + 1`` segments, so any ``max_edits`` edits leave at least
one segment unchanged and near its original position. Segments are indexed by length, each line
probes the indexes for the lengths it could match, and candidates are verified with banded
bit-parallel edit distance. The final semi join stops at a line's first match, so pairs are never
materialized.

Longer lines are allowed more edits. Those still unmatched go on to :mod:`firstuse.llm.long_lines`.

Only built-in Spark functions are used.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.llm.edit_distance import (
    bigram_parity,
    bounded_edit_distance,
    passes_parity_filter,
)
from firstuse.llm.frames import (
    TEXT_KEY,
    apply_annotations,
    explode_range,
    select_keyed_texts,
    let,
    materialize,
    stored_briefly,
)
from firstuse.llm.line_templates import resegment
from firstuse.llm.long_lines import MAX_EDIT_PERCENT, long_near_copies, with_membership
from firstuse.llm.skew import skew_join
from firstuse.llm.texts import WORD
from firstuse.operators.dedup import first_per_key

MAX_EDITS = 2
# Near-duplicate paragraphs differ by whole words, so the edit threshold scales with line length.
EDIT_PERCENT = 5
MIN_NEAR_DUPLICATE_LENGTH = 24
# Buckets with more segments than this are split before their lines are compared.
SKEWED_BUCKET_THRESHOLD = 32
# Buckets that remain large after splitting are compared in tiles of about this many lines per side.
TILE_LINES = 512

_GROUPS_PER_TILE = 16
# A bucket is resegmented first if its unmatched lines fill more tiles than this.
_MAX_OPEN_TILES = 4
# Segment lengths are truncated to this many leading bits so lines of similar length share an index.
_LENGTH_BITS = 4


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_DUPLICATE_LENGTH,
    crowded: int = SKEWED_BUCKET_THRESHOLD,
    tile_lines: int = TILE_LINES,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Remove lines that duplicate an earlier line, ordered by ``doc_id`` and then line number.

    Texts are split on ``\\n``. Two lines are duplicates if they are equal, or if both have at least
    ``min_near_length`` characters and their Levenshtein distance is within the threshold: the
    greater of ``max_edits`` and ``edit_percent`` of the longer line's length, rounded down. Lines
    are compared against the original input, including lines that are themselves removed.

    Rewrites ``text`` and adds ``n_lines`` (before removal), ``n_removed_lines`` and
    ``removed_lines`` (zero-based positions). ``crowded`` (the skewed bucket threshold) and
    ``tile_lines`` affect performance only.

    Lines without a word are always kept. A null text stays null and has no lines; an empty text has
    one. Rows with the same ID and text count as one document and get the same result; different
    texts with the same ID are ordered by hash. Rows with a null ``doc_id`` are left unchanged and
    never cause removals from other rows.
    """
    if not 0 <= max_edits < min_near_length:
        raise ValueError("max_edits must be at least 0 and less than min_near_length")
    if not 0 <= edit_percent <= MAX_EDIT_PERCENT:
        raise ValueError(f"edit_percent must lie between 0 and {MAX_EDIT_PERCENT}")
    with stored_briefly(_distinct_lines(docs), "distinct-lines") as lines:
        eligible_lines = lines.filter(F.col("length") >= min_near_length)
        candidates = _find_candidates(eligible_lines, max_edits)
        duplicates = _find_near_duplicates(
            _split_skewed_buckets(candidates, max_edits, crowded), max_edits, tile_lines
        )
        if edit_percent:
            matched = materialize(duplicates, "close-copies")
            duplicates = matched.union(
                long_near_copies(eligible_lines, matched, max_edits, edit_percent)
            )
        retained_positions = materialize(
            _get_retained_line_positions(lines, duplicates), "kept-lines"
        )
    return apply_annotations(
        docs,
        retained_positions,
        lambda annotation: let(
            F.split("text", "\n"),
            lambda doc_lines: _rebuild_text(doc_lines, annotation["kept"]),
        ),
        lambda result: {
            "text": result["text"],
            "n_lines": F.coalesce(result["n_lines"], F.lit(0)),
            "n_removed_lines": F.coalesce(F.array_size(result["removed"]), F.lit(0)),
            "removed_lines": F.coalesce(result["removed"], F.array()),
        },
    )


def _get_retained_line_positions(
    lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return the positions of first-occurrence lines in each text, excluding near duplicates."""
    positions = lines.selectExpr("place.*", "true AS is_first").union(
        near_duplicates.selectExpr("place.*", "false AS is_first")
    )
    first_positions, duplicate_positions = (
        F.collect_list(F.when(F.col("is_first") == flag, F.col("number")))
        for flag in (True, False)
    )
    return positions.groupBy(*TEXT_KEY).agg(
        F.array_except(first_positions, duplicate_positions).alias("kept")
    )


def _rebuild_text(lines: Column, kept: Column) -> Column:
    positions = F.sequence(F.lit(0), F.array_size(lines) - 1)
    removed = F.filter(
        F.array_except(positions, F.coalesce(kept, F.array())),
        lambda pos: F.col("doc_id").isNotNull() & lines[pos].rlike(WORD),
    )

    def drop_lines(removed_positions: Column) -> Column:
        retained = F.transform(
            F.array_except(positions, removed_positions), lambda pos: lines[pos]
        )
        return F.struct(
            F.array_join(retained, "\n").alias("text"),
            F.array_size(lines).alias("n_lines"),
            removed_positions.alias("removed"),
        )

    return let(removed, drop_lines)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` containing a word, with its first occurrence as ``place``."""
    exploded = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines = (
        select_keyed_texts(docs)
        .select(*TEXT_KEY, exploded)
        .filter(F.col("line").rlike(WORD))
    )
    # The aggregation sorts by this numeric key, which is faster to compare than text and
    # co-locates lines of similar length.
    sort_key = F.shiftleft(F.length("line").cast("long"), 32) + F.hash("line")
    first_occurrences = lines.groupBy(sort_key, "line").agg(
        F.min(F.struct(*TEXT_KEY, "number")).alias("place")
    )
    line_id = F.monotonically_increasing_id().alias("line_id")
    return first_occurrences.select(
        line_id, "place", F.length("line").alias("length"), "line"
    )


def _segment_length(line_length: Column, max_edits: int) -> Column:
    width = F.greatest(F.floor(line_length / (max_edits + 1)), F.lit(1))
    step = F.pow(
        2, F.greatest(F.floor(F.log2(width)) + 1 - _LENGTH_BITS, F.lit(0))
    ).cast("long")
    return (width - width % step).cast("int")


def _bucket_key(segment: int, shift: int, max_edits: int) -> Column:
    """Return the bucket key for the substring offset by ``shift`` from a segment's position.

    The first half of the segments is aligned to the start of the line, and the rest to its end.
    """
    width = F.col("segment_length")
    n_after = max_edits - segment
    start = (
        width * segment
        if segment <= n_after
        else F.col("length") - width * (n_after + 1)
    )
    return F.xxhash64(F.lit(segment), width, F.substr("line", start + shift + 1, width))


def _build_segment_index(lines: DataFrame, max_edits: int) -> DataFrame:
    buckets = [_bucket_key(segment, 0, max_edits) for segment in range(max_edits + 1)]
    with_lengths = lines.withColumn(
        "segment_length", _segment_length(F.col("length"), max_edits)
    )
    return with_lengths.select("line_id", F.explode(F.array(*buckets)).alias("bucket"))


def _generate_probes(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the buckets to probe for each line; ``is_segment`` flags the line's own segments.

    In any match, some unchanged segment has no more edits than segments before it, and likewise
    after it. This bounds its shift relative to the nearer end of the line.
    """
    base_width, min_width, max_width = (
        _segment_length(F.col("length") + delta, max_edits)
        for delta in (0, -max_edits, max_edits)
    )
    probe_widths = F.posexplode(
        F.array_distinct(F.array(base_width, min_width, max_width))
    )
    segment_shifts = [
        (segment, shift)
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs)
        for segment in range(abs(shift), max_edits + 1 - abs(shift))
    ]
    buckets = F.posexplode(
        F.array(*[_bucket_key(*pair, max_edits) for pair in segment_shifts])
    )
    return (
        lines.select("*", probe_widths.alias("index", "segment_length"))
        .select("line_id", "index", buckets.alias("move", "bucket"))
        .selectExpr(
            "line_id", "bucket", f"index = 0 AND move <= {max_edits} AS is_segment"
        )
    )


def _find_candidates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return lines that share an index bucket with another line, one row per line and bucket."""
    aggs = F.count("*").alias("size"), F.min("line_id").alias("member")
    index = materialize(
        _build_segment_index(lines, max_edits).groupBy("bucket").agg(*aggs),
        "segment-index",
    )
    hits = skew_join(_generate_probes(lines, max_edits), index, ["bucket"])
    # Lines in a shared bucket hit it with their own probes; a singleton's line is added explicitly.
    collisions = (
        hits.filter("size > 1 OR line_id != member")
        .selectExpr(
            "bucket",
            "size",
            """stack(2, line_id, is_segment, if(size = 1, member, NULL), true)
               AS (line_id, is_segment)""",
        )
        .dropna()
        .distinct()
    )
    collisions = materialize(collisions, "meetings")
    candidate_lines = with_membership(lines, collisions, "has_met").filter("has_met")
    return collisions.join(candidate_lines, "line_id").drop("line_id", "has_met")


def _split_skewed_buckets(
    suspects: DataFrame, max_edits: int, crowded: int
) -> DataFrame:
    """Split skewed buckets, such as those caused by a common prefix, without losing matches.

    Characters are partitioned into ``2 * max_edits + 1`` classes. An edit affects at most two, so
    matching lines are equal when projected onto at least one class, while unrelated lines rarely
    are. Lines in skewed buckets also get a ``parity`` sketch, which prunes most of the remaining
    pairs before verification.
    """
    n_classes = 2 * max_edits + 1
    printable = [f"\\x{code:02x}" for code in range(0x21, 0x7F)]
    char_classes = [
        "".join(printable[class_id::n_classes]) for class_id in range(1, n_classes)
    ]
    strip_patterns = [f"[^{chars}]" for chars in char_classes] + [
        f"[ {''.join(char_classes)}]"
    ]
    sub_buckets = [
        F.xxhash64(
            "bucket", F.lit(class_id), F.regexp_replace("line", f"{pattern}+", "")
        )
        for class_id, pattern in enumerate(strip_patterns)
    ]
    is_skewed = F.col("size") > crowded
    buckets = F.when(is_skewed, F.array(*sub_buckets)).otherwise(F.array("bucket"))
    parity = F.when(is_skewed, bigram_parity(F.col("line"))).otherwise(0)
    with_parity = suspects.withColumn("parity", parity)
    return materialize(
        with_parity.withColumn("bucket", F.explode(buckets)).drop("size"),
        "suspect-lines",
    )


def _find_near_duplicates(
    suspects: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier line in a shared bucket.

    Buckets larger than a tile are first salted into small groups, with the bucket's earliest line
    replicated to each group. This matches most of a large near-duplicate cluster in linear time.
    Only the unmatched lines are then compared with the whole bucket. If many remain, as with a
    template filled with random numbers, :func:`resegment` splits the bucket first.
    """
    bucket_sizes = suspects.groupBy("bucket").agg(F.count("*").alias("size"))
    large_buckets = materialize(
        bucket_sizes.filter(F.col("size") > tile_lines), "large-buckets"
    )
    if large_buckets.isEmpty():
        return _match_earlier_lines(suspects, suspects, ["bucket"], max_edits)

    with_sizes = materialize(
        skew_join(suspects, large_buckets, ["bucket"], "left"), "sized-suspects"
    )
    large_bucket_lines = with_sizes.filter("size IS NOT NULL")
    n_groups = F.coalesce(
        F.ceil(F.col("size") * _GROUPS_PER_TILE / tile_lines), F.lit(1)
    )
    earliest = first_per_key(
        large_bucket_lines.filter("is_segment"), ["bucket"], ["place"]
    )
    salted = with_sizes.withColumn("group", _bucket_salt(n_groups))
    reference_lines = salted.union(
        earliest.withColumn("group", explode_range(0, n_groups - 1))
    )
    matched = materialize(
        _match_earlier_lines(salted, reference_lines, ["bucket", "group"], max_edits),
        "near-copies",
    )

    flagged = large_bucket_lines.join(
        matched.withColumn("is_open", F.lit(False)), "place", "left"
    )
    remaining = materialize(
        flagged.drop("size").fillna({"is_open": True}), "open-suspects"
    )
    resegmented = resegment(remaining, max_edits, _MAX_OPEN_TILES * tile_lines)
    return matched.union(_matched_in_tiles(resegmented, max_edits, tile_lines))


def _matched_in_tiles(
    candidates: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Compare each bucket's unmatched lines with all its lines, in tiles that fit in one task."""
    tile_grids = candidates.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.ceil(F.count_if("is_open") / tile_lines).alias("tile_rows"),
        F.ceil(F.count("*") / tile_lines).alias("tile_columns"),
    )
    with_grid = skew_join(
        candidates,
        materialize(tile_grids.filter("tile_rows > 0"), "tilings"),
        ["bucket"],
    )
    n_rows = F.col("tile_rows")
    n_cols = F.col("tile_columns")
    later = with_grid.withColumns(
        {"row": _bucket_salt(n_rows), "column": explode_range(0, n_cols - 1)}
    )
    earlier = with_grid.withColumns(
        {"row": explode_range(0, n_rows - 1), "column": _bucket_salt(n_cols)}
    )
    return _match_earlier_lines(
        later.filter("is_open"), earlier, ["bucket", "row", "column"], max_edits
    )


def _bucket_salt(n_salts: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "place"), n_salts)


def _match_earlier_lines(
    later: DataFrame, earlier: DataFrame, on: list[str], max_edits: int
) -> DataFrame:
    """Return the ``place`` of each later line matching an earlier line with the same join keys."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"later.{name}"), F.col(f"earlier.{name}")

    conditions = [
        *[operator.eq(*column_pair(name)) for name in on],
        operator.gt(*column_pair("place")),
        F.abs(operator.sub(*column_pair("length"))) <= max_edits,
        passes_parity_filter(*column_pair("parity"), max_edits),
        bounded_edit_distance(*column_pair("line"), max_edits) <= max_edits,
    ]
    indexed = earlier.filter("is_segment").alias("earlier")
    return (
        later.alias("later")
        .join(indexed, conditions, "left_semi")
        .select("place")
        .distinct()
    )
