"""Exact edit similarity join for lines of any length, with a threshold relative to the longer line.

An edit changes at most one of a line's disjoint segments, so a match within ``max_edits`` contains
all but that many of them, unchanged and near their original positions. Segments start at a space,
so a line probes once per word rather than once per character. A line with too few spaces is split
evenly and probes at every character. It is also indexed at each space so other lines can find it.

Index buckets are keyed by segment, length band and offset bin, so common phrases cause few
collisions. The index holds only numeric values. Texts are fetched only for pairs that share enough
segments and pass the character count filter.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.llm.edit_distance import (
    MAX_COUNTED_CHARACTERS,
    packed_character_counts,
    characters_at,
    encode_fixed_width,
    is_within_edit_distance,
    character_count_distance,
)
from firstuse.llm.frames import materialize, stored_briefly
from firstuse.llm.skew import skew_join
from firstuse.operators.joins import join_lookup

# Above this, segments would be too short to distinguish lines.
MAX_EDIT_PERCENT = 25

_AFFIX_LENGTH = 24
# Length bands run in batches, so only about this fraction of the probes is on disk at a time.
_BATCH_FRACTION = 1 / 6
# Inputs of up to this many characters run in a single batch.
_MIN_TURN_CHARACTERS = 8_000_000
# Width of an offset bin (``stretch``), as a multiple of a segment's maximum shift either way.
_MOVES_PER_STRETCH = 8
# Longer lines are allowed so many edits that the character count filter prunes few pairs.
_MAX_COUNT_FILTER_LENGTH = 400
_SAMPLED_LINES = 1_000
# In shorter lines, a window cannot repeat often enough within an offset bin to be worth merging.
_MAX_UNMERGED_LENGTH = 1_000


def long_near_copies(
    lines: DataFrame, matched: DataFrame, checked_edits: int, percent: int
) -> DataFrame:
    """Return the ``place`` of each line within the ``percent`` edit threshold of an earlier line.

    ``lines`` is materialized and has ``line_id``, ``place``, ``length`` and ``line``. ``matched``
    holds the ``place`` of lines within ``checked_edits`` of an earlier line, which need no further
    match.
    """
    long_lines = lines.filter(_max_edits_for_line(percent) > checked_edits)
    matched_ids = materialize(
        long_lines.join(matched, "place", "left_semi").select("line_id"), "close-ids"
    )
    unmatched = with_membership(long_lines, matched_ids, "is_settled").filter(
        "NOT is_settled"
    )
    affix_matches = _verify_candidate_pairs(
        _pair_by_shared_affix(unmatched), long_lines, percent
    )

    # Reserve a third of the characters per edit for the gap to the next space.
    chars_per_edit = (100 - percent) // percent
    width = chars_per_edit * 2 // 3 if checked_edits else chars_per_edit // 2
    flagged = with_membership(
        long_lines, matched_ids.union(affix_matches.select("line_id")), "is_settled"
    )
    segmented = _with_segment_layout(
        flagged, width, percent, _most_frequent_characters(long_lines)
    )
    pair_batches = [
        materialize(
            _find_candidate_pairs(segmented, width, percent, bands), "line-pairs"
        )
        for bands in _plan_band_batches(long_lines, percent)
    ]
    if not pair_batches:
        return affix_matches.select("place")
    return affix_matches.union(
        _verify_candidate_pairs(
            reduce(DataFrame.union, pair_batches), long_lines, percent
        )
    ).select("place")


def with_membership(lines: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``line_id`` appears in ``members``.

    IDs come in consecutive runs, so each lookup row stores a bitmap of 64 lines. This keeps the
    lookup small enough to broadcast; texts are shuffled only if even the bitmaps are too large.
    """
    block = F.expr("shiftright(line_id, 6) AS block")
    bit = F.expr("shiftleft(1L, int(line_id & 63))")
    lookup = materialize(
        members.groupBy(block).agg(F.bit_or(bit).alias("bits")), "line-set"
    )
    joined = join_lookup(lines.select("*", block), lookup, ["block"])
    is_member = F.coalesce("bits", F.lit(0)).bitwiseAND(bit) != 0
    return joined.select(*lines.columns, is_member.alias(name))


def _max_edits_for_line(percent: int) -> Column:
    """Return a line's maximum edit threshold, reached with its longest possible match."""
    return F.expr(f"length * {percent}L div {100 - percent}")


def _max_edits_for_pair(percent: int) -> Column:
    return F.expr(f"int(greatest(length, rival_length) * {percent}L div 100)")


def _band_ratio(percent: int) -> float:
    return 1 + 4 * percent / 100


def _length_band(length: Column, percent: int) -> Column:
    return F.floor(F.log(_band_ratio(percent), length))


def _plan_band_batches(lines: DataFrame, percent: int) -> list[tuple[int, int]]:
    """Return the first and last length band of each batch."""
    band_sizes = sorted(
        lines.groupBy(_length_band(F.col("length"), percent)).sum("length").collect()
    )
    max_chars = max(
        _MIN_TURN_CHARACTERS, _BATCH_FRACTION * sum(chars for _, chars in band_sizes)
    )
    batches, batch_chars = [], 0
    for band, chars in band_sizes:
        if batches and batch_chars + chars <= max_chars:
            batches[-1], batch_chars = (batches[-1][0], band), batch_chars + chars
        else:
            batches.append((band, band))
            batch_chars = chars
    return batches


def _most_frequent_characters(lines: DataFrame) -> list[str]:
    """Return the most frequent characters in a sample of lines. Affects performance only."""
    prefixes = lines.select(
        F.left("line", F.lit(_MAX_COUNT_FILTER_LENGTH)).alias("line")
    )
    character = F.explode(F.split(F.make_valid_utf8("line"), "")).alias("character")
    char_counts = (
        prefixes.limit(_SAMPLED_LINES).select(character).groupBy("character").count()
    )
    most_frequent = char_counts.orderBy(F.desc("count"), "character").take(
        MAX_COUNTED_CHARACTERS
    )
    return [row.character for row in most_frequent]


def _pair_by_shared_affix(lines: DataFrame) -> DataFrame:
    """Pair each line with the earliest line sharing its prefix and the earliest sharing its suffix.

    This matches most of a large near-duplicate cluster in linear time, before probing the index.
    """
    affix_hashes = [
        F.xxhash64(affix("line", F.lit(_AFFIX_LENGTH))) for affix in (F.left, F.right)
    ]
    affixes = lines.select(
        "line_id", "place", F.explode(F.array(*affix_hashes)).alias("end")
    )
    aggs = F.count("*").alias("size"), F.min_by("line_id", "place").alias("rival_id")
    with stored_briefly(affixes, "ends") as keyed:
        earliest = materialize(
            keyed.groupBy("end").agg(*aggs).filter("size > 1"), "common-ends"
        )
        pairs = skew_join(keyed, earliest, ["end"]).filter("line_id != rival_id")
        return materialize(pairs.select("line_id", "rival_id").distinct(), "line-pairs")


def _segment_pattern(width: int) -> str:
    return f"(?s) .{{{width - 1}}}"


def _with_segment_layout(
    lines: DataFrame, width: int, percent: int, common: list[str]
) -> DataFrame:
    """Prepend a space to each line and add its segmentation columns.

    These are ``tally`` (packed character counts), ``segments`` (segment count) and ``is_even``
    (whether the line is split evenly rather than at spaces).
    """
    sanitized = lines.withColumn("line", F.make_valid_utf8("line"))
    line = F.col("line")
    char_counts = F.when(
        F.col("length") <= _MAX_COUNT_FILTER_LENGTH,
        packed_character_counts(line, common),
    )
    padded = sanitized.withColumns(
        {"line": F.concat(F.lit(" "), line), "tally": char_counts}
    )
    with_counts = padded.withColumn(
        "segments", F.regexp_count("line", F.lit(_segment_pattern(width)))
    )
    n_segments = F.expr(f"if(is_even, int((length + 1) div {width}), segments)")
    is_evenly_split = F.col("segments") <= _max_edits_for_line(percent)
    return with_counts.withColumn("is_even", is_evenly_split).withColumn(
        "segments", n_segments
    )


def _hash_windows(
    lines: DataFrame, width: int, marks: Column, stride: int
) -> DataFrame:
    """Hash a ``window`` at each space in ``marks``, and at each ``stride`` in evenly split lines.

    ``offset`` is the number of characters before the window minus the number from its start onward.
    An edit outside the window changes it by at most one.
    """
    position = F.col("position")
    encoded = lines.withColumns(
        {"line": encode_fixed_width(F.col("line")), "marks": encode_fixed_width(marks)}
    )
    positions = F.explode(F.sequence(F.lit(0), F.col("length") + 1 - width))
    is_marked = characters_at(F.col("marks"), position, 1) == encode_fixed_width(
        F.lit(" ")
    )
    window_hash = F.xxhash64(characters_at(F.col("line"), position, width))
    return (
        encoded.withColumn("position", positions)
        .filter(is_marked | (F.col("is_even") & (position % stride == 0)))
        .withColumns({"window": window_hash, "offset": 2 * position - F.col("length")})
    )


def _index_and_probes(
    lines: DataFrame, width: int, percent: int, bands: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Build the segment index and the probes for a range of length bands.

    Each segment is indexed in every ``bucket`` it could shift to. Each window of an unmatched line
    probes only its own bucket.
    """
    (first, last), ratio = bands, _band_ratio(percent)
    length = F.col("length")
    offset = F.col("offset")
    max_edits = _max_edits_for_line(percent)
    # A simple range predicate on length lets the scan skip texts from other batches.
    min_fraction = 1 - percent / 100
    min_length = int(ratio**first * min_fraction)
    max_length = int(ratio ** (last + 1) / min_fraction)
    lines = lines.filter(length.between(min_length - 1, max_length + 1))
    max_shifts = [
        int(ratio**band * percent / 100) + 1 for band in range(first, last + 1)
    ]
    bin_width = (
        F.get(F.lit(max_shifts), (F.col("band") - first).cast("int"))
        * _MOVES_PER_STRETCH
    )

    def offset_bin(window_offset: Column) -> Column:
        return F.floor(window_offset / bin_width)

    def to_bucket_entries(windows: DataFrame) -> DataFrame:
        bucket = F.xxhash64("band", "stretch", "window").alias("bucket")
        return windows.select(
            bucket, "line_id", "place.doc_id", "length", "segments", "tally", "offset"
        )

    min_band = F.greatest(_length_band(length - max_edits, percent), F.lit(first))
    max_band = F.least(_length_band(length + max_edits, percent), F.lit(last))
    index_lines = lines.filter(min_band <= max_band).withColumn(
        "bands", F.sequence(min_band, max_band)
    )
    segment_starts = F.regexp_replace(
        "line", _segment_pattern(width), " ".ljust(width, "-")
    )
    marks = F.when(F.col("is_even"), F.col("line")).otherwise(segment_starts)
    offset_bins = F.sequence(
        offset_bin(offset - max_edits), offset_bin(offset + max_edits)
    )
    index = (
        _hash_windows(index_lines, width, marks, width)
        .withColumn("band", F.explode("bands"))
        .withColumn("stretch", F.explode(offset_bins))
    )
    banded = lines.withColumn("band", _length_band(length, percent))
    probe_lines = banded.filter(f"NOT is_settled AND band BETWEEN {first} AND {last}")

    def build_probes(df: DataFrame) -> DataFrame:
        windows = _hash_windows(df, width, F.col("line"), 1)
        entries = to_bucket_entries(windows.withColumn("stretch", offset_bin(offset)))
        return entries.withColumn("repeats", F.lit(1))

    if max_length < _MAX_UNMERGED_LENGTH:
        return to_bucket_entries(index), build_probes(probe_lines)
    merged = _merge_probes(build_probes(probe_lines.filter(_is_repetitive())))
    return to_bucket_entries(index), build_probes(
        probe_lines.filter(~_is_repetitive())
    ).unionByName(merged)


def _is_repetitive() -> Column:
    """Check whether a line is repetitive enough to merge its probes. Affects performance only."""
    words = F.split("line", " ")
    has_many_repeats = 2 * F.array_size(F.array_distinct(words)) < F.array_size(words)
    return (F.col("length") > _MAX_UNMERGED_LENGTH) & has_many_repeats


def _merge_probes(probes: DataFrame) -> DataFrame:
    """Merge probes per line and bucket, counting ``repeats``; repeats get a null ``offset``."""
    return probes.groupBy(*probes.drop("offset", "repeats").columns).agg(
        F.expr("if(count(*) = 1, min(offset), NULL) AS offset"),
        F.expr("int(count(*)) AS repeats"),
    )


def _find_candidate_pairs(
    lines: DataFrame, width: int, percent: int, bands: tuple[int, int]
) -> DataFrame:
    """Pair unmatched lines in ``bands`` with candidates from the same or an earlier document."""
    segments, probes = _index_and_probes(lines, width, percent, bands)
    renames = {
        name: f"rival_{name}" for name in ("doc_id", "length", "segments", "tally")
    }
    # Aggregate a line's repeated segments into one entry to avoid quadratic join output.
    offset_bounds = F.min("offset").alias("low"), F.max("offset").alias("high")
    index = (
        segments.withColumnsRenamed({"line_id": "rival_id", **renames})
        .repartition("bucket")
        .groupBy("bucket", "rival_id", *renames.values())
        .agg(*offset_bounds, F.count("*").alias("n"))
    )

    max_edits = _max_edits_for_pair(percent)
    length_diff = F.abs(F.col("length") - F.col("rival_length"))
    count_diff = F.coalesce(
        character_count_distance(F.col("tally"), F.col("rival_tally")), F.lit(0)
    )
    offset_in_range = F.col("offset").between(
        F.col("low") - max_edits, F.col("high") + max_edits
    )
    hits = probes.join(index.hint("merge"), "bucket").filter(
        F.expr("doc_id >= rival_doc_id AND line_id != rival_id")
        & (length_diff <= max_edits)
        & (F.col("offset").isNull() | offset_in_range)
        & (count_diff + length_diff <= 2 * max_edits)
    )
    min_overlap = (F.least("segments", "rival_segments") - max_edits).alias("needed")
    # Each unchanged segment needs its own occurrence in both lines, so use the smaller count.
    overlap = F.sum(F.least("n", "repeats")).alias("shared")
    pair_overlaps = hits.groupBy("line_id", "rival_id", min_overlap).agg(overlap)
    return pair_overlaps.filter("shared >= needed").select("line_id", "rival_id")


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, percent: int
) -> DataFrame:
    """Return ``line_id`` and ``place`` of lines within the threshold of an earlier candidate."""
    paired_ids = pairs.select(
        F.explode(F.array("line_id", "rival_id")).alias("line_id")
    )
    fetched = (
        with_membership(lines, paired_ids, "is_paired")
        .filter("is_paired")
        .drop("is_paired")
    )
    pair_counts = pairs.groupBy("rival_id").agg(F.count("*").alias("size"))
    candidate_columns = [
        f"{name} AS rival_{name}" for name in ("place", "length", "line")
    ]
    conditions = [
        F.col("own.line_id") == F.col("offered.line_id"),
        F.col("place") > F.col("rival_place"),
        is_within_edit_distance(
            F.col("line"), F.col("rival_line"), _max_edits_for_pair(percent)
        ),
    ]
    with stored_briefly(fetched, "paired-lines") as paired_lines:
        candidates = paired_lines.selectExpr(
            "line_id AS rival_id", *candidate_columns
        ).join(pair_counts, "rival_id")
        pairs_with_text = skew_join(
            pairs, materialize(candidates, "rival-lines"), ["rival_id"]
        )
        # Verification is CPU-heavy even on small inputs, so partition count must not depend on size.
        n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        probe_lines = paired_lines.repartition(n_partitions, "line_id").alias("own")
        matched = probe_lines.join(
            pairs_with_text.alias("offered"), conditions, "left_semi"
        )
        return materialize(matched.select("line_id", "place"), "long-near-copies")
