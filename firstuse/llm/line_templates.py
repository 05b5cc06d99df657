"""Template-aware segmentation for oversized buckets that equal-length segments cannot split.

Lines such as "Your order 483920175534 is on its way" share the segments of their fixed text, but
differ too much to be resolved as near-duplicates. The edit distance join is correct for any
``max_edits + 1`` segments, regardless of their lengths, so these buckets are reindexed with
segments that divide the variable content evenly. The split points affect only the number of
candidate pairs, never which lines match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstuse.llm.edit_distance import bigram_parity, differing_positions
from firstuse.llm.frames import materialize
from firstuse.llm.skew import skew_join

# Approximate number of lines sampled per bucket to find the positions that vary.
_SAMPLE_LINES_PER_BUCKET = 64


def resegment(members_df: DataFrame, max_edits: int, max_unresolved: int) -> DataFrame:
    """Split buckets with more than ``max_unresolved`` unresolved lines into smaller buckets.

    ``members_df`` is a materialized DataFrame with ``bucket``, ``place``, ``length``, ``line``,
    ``parity``, ``is_segment`` and ``is_open``. An unresolved (``is_open``) line still shares a
    bucket with every line within ``max_edits`` that it shared one with before.
    """
    count_exprs = F.count("*").alias("size"), F.count_if("is_open").alias("n_open")
    bucket_sizes_df = members_df.groupBy("bucket").agg(*count_exprs)
    oversized_df = materialize(
        bucket_sizes_df.filter(F.col("n_open") > max_unresolved), "template-buckets"
    )
    if oversized_df.isEmpty():
        return members_df
    unresolved_df = skew_join(members_df.filter("is_open"), oversized_df, ["bucket"])
    split_points_df = materialize(
        _compute_split_points(unresolved_df, max_edits), "template-cuts"
    )

    # A template spans several buckets; those with identical split points are indexed together.
    to_split_df = skew_join(members_df, split_points_df, ["bucket"])
    distinct_df = to_split_df.select(
        "cuts", "place", "length", "line", "is_open"
    ).distinct()
    derived_columns = {
        "parity": bigram_parity(F.col("line")),
        "line_id": F.monotonically_increasing_id(),
    }
    lines_df = materialize(distinct_df.withColumns(derived_columns), "template-lines")
    resegmented_df = (
        _assign_candidate_buckets(lines_df, max_edits)
        .join(lines_df, "line_id")
        .select(*members_df.columns)
    )
    unchanged_df = skew_join(members_df, split_points_df, ["bucket"], "left_anti")
    return unchanged_df.unionByName(materialize(resegmented_df, "template-members"))


def _compute_split_points(unresolved_df: DataFrame, max_edits: int) -> DataFrame:
    """Compute each bucket's ``cuts`` as evenly spaced quantiles of its lines' differing positions.

    Each sampled line is compared with the previous one in hash order to limit outlier influence.
    """
    stride = F.ceil(F.col("n_open") / _SAMPLE_LINES_PER_BUCKET)
    template = F.lag("line").over(
        Window.partitionBy("bucket").orderBy(F.xxhash64("place"))
    )
    quantiles = [(index + 1) / (max_edits + 1) for index in range(max_edits + 1)]
    return (
        unresolved_df.filter(F.pmod(F.xxhash64("place"), stride) == 0)
        .withColumn("template", template)
        .withColumn(
            "position", F.explode(differing_positions(F.col("line"), F.col("template")))
        )
        .groupBy("bucket", "size")
        .agg(
            F.slice(F.percentile_approx("position", quantiles), 1, max_edits).alias(
                "cuts"
            )
        )
    )


def _assign_candidate_buckets(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Assign lines to new buckets that contain an unresolved line and another line's segment."""
    offsets = range(-max_edits, max_edits + 1)
    probe_exprs = [
        _probe_bucket(segment_index, shift, length_delta, max_edits)
        for segment_index in range(max_edits + 1)
        for shift in offsets
        for length_delta in offsets
        if abs(shift) <= segment_index
        and abs(length_delta - shift) <= max_edits - segment_index
    ]
    exploded_df = lines_df.select("line_id", "is_open", F.inline(F.array(*probe_exprs)))
    probes_df = materialize(
        exploded_df.filter("is_open OR is_segment"), "template-probes"
    )
    flag_exprs = [F.max(name).alias(name) for name in ("is_open", "is_segment")]
    buckets_df = probes_df.groupBy("bucket").agg(
        F.count("*").alias("size"), *flag_exprs
    )
    candidate_buckets_df = materialize(
        buckets_df.filter("size > 1 AND is_open AND is_segment"), "template-index"
    )
    return skew_join(
        probes_df.drop("is_open"), candidate_buckets_df, ["bucket"], "left_semi"
    )


def _probe_bucket(
    segment_index: int, shift: int, length_delta: int, max_edits: int
) -> Column:
    """Compute the bucket for a line ``length_delta`` shorter whose segment moved by ``shift``."""
    length = F.col("length") - length_delta
    split_points = [F.least(F.col("cuts")[index], length) for index in range(max_edits)]
    start, end = [F.lit(0), *split_points, length][segment_index : segment_index + 2]
    segment_text = F.substr("line", start + shift + 1, end - start)
    bucket = F.xxhash64("cuts", F.lit(segment_index), length, segment_text)
    return F.struct(
        bucket.alias("bucket"), F.lit(shift == length_delta == 0).alias("is_segment")
    )
