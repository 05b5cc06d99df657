"""Sampling of labelled documents for classifier training."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.llm.frames import materialize, uniform
from firstuse.operators.joins import join_lookup


class SampleLimits(NamedTuple):
    """Maximum document count and total text size in bytes for a training sample."""

    rows: int
    text_bytes: int


class LabelledSample(NamedTuple):
    """Untruncated texts, their labels, and the population row count of each sampled label."""

    texts: list[bytes]
    labels: list
    population: dict


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 25% evaluation holdout set; false for a null id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return (F.crc32(doc_id.cast("string").cast("binary")) % 4).eqNullSafe(2)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> LabelledSample:
    """Deterministically sample documents in ``labels`` (``doc_id``, ``label``) within ``limits``.

    The sample is roughly balanced across labels, as far as their row counts allow. Rows are ordered
    by a hash of their id; any that exceed the remaining byte budget are skipped, never truncated.
    Duplicate texts count once. Rows with a null id, label or text are excluded.
    """
    labelled = labels.select("doc_id", "label").dropna().distinct()
    labelled = materialize(
        labelled.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled-ids"
    )
    label_counts = labelled.groupBy("label").agg(F.count("*").alias("size"))
    # About t rows per label have `turn` < t, so the filter leaves few rows to sort.
    sampled_ids = (
        join_lookup(labelled, label_counts, ["label"])
        .withColumn("turn", uniform("doc_id") * F.col("size"))
        .filter(F.col("turn") < 2 * limits.rows + 100)
        .orderBy("turn", "doc_id", "label")
        .limit(limits.rows)
    )
    texts = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sampled_ids), "doc_id")
    )
    deduped = texts.groupBy("text", "label", "size").agg(F.min("turn").alias("turn"))
    candidates = materialize(
        deduped.withColumn("key", F.xxhash64("text", "label")), "sampled-texts"
    )

    text_sizes = candidates.select("turn", "key", F.octet_length("text").alias("bytes"))
    ranks, remaining_bytes = {}, limits.text_bytes
    for row in text_sizes.orderBy("turn", "key").limit(limits.rows).collect():
        if row.bytes <= remaining_bytes:
            ranks[row.key], remaining_bytes = len(ranks), remaining_bytes - row.bytes
    is_selected = F.expr(f"key IN ({', '.join(f'{key}L' for key in ranks) or 'NULL'})")
    selected = candidates.filter(is_selected).withColumn(
        "text", F.col("text").cast("binary")
    )
    rows = sorted(selected.collect(), key=lambda row: ranks[row.key])
    return LabelledSample(
        [bytes(row.text) for row in rows],
        [row.label for row in rows],
        {row.label: row.size for row in rows},
    )
