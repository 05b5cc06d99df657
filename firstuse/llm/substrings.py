"""Substring deduplication with suffix automata: remove long passages seen in earlier documents.

Streaming every document through the automaton of every reference shard would be quadratic, so
passages are bucketed first. A window's *anchor* is its minimizer, the smallest hash of its n-grams;
equal windows have equal anchors. Spans whose anchor occurs in several documents are routed to one
shard, where the earlier ones form the automaton and the later ones are streamed through it to
compute matching statistics. Anchors are used only for routing; the automaton compares actual words.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.llm.frames import (
    TEXT_KEY,
    apply_annotations,
    select_keyed_texts,
    materialize,
)
from firstuse.llm.shard_search import Index, search_shards
from firstuse.llm.skew import skew_join
from firstuse.llm.suffix_automaton import MAX_BYTES_PER_WORD, Matcher, build_automaton
from firstuse.llm.texts import WORD, apply_text_udf, mix_hash64
from firstuse.operators.joins import join_lookup

MIN_WORDS = 50
SHARD_WORDS = 65_536
# An anchor with more occurrences than this is hot. Its spans are bucketed per window instead, so
# that boilerplate shared by much of the corpus does not skew a single shard.
HOT_ANCHOR_THRESHOLD = 32

_BUCKET_WORDS = 4_096
_SHARDS_PER_BLOCK = 4
_PASSAGE_KEY = [*TEXT_KEY, "offset"]
_MATCH_SCHEMA = "doc_id long, version int, start long, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are compared exactly, against the original input rather than the deduplicated text.
    Matched words and the whitespace between them are removed from ``text``. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed_spans`` (zero-based word offsets, end exclusive).
    ``shard_words`` and ``crowded`` (the hot anchor threshold) affect performance only.

    Null text stays null and has no words. Repeats within a document or between rows with the same
    id are kept. Rows with a null ``doc_id`` are neither deduplicated nor used as references.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_keyed_texts(docs).withColumn("offset", F.lit(0).cast("long"))
    coarse = _bucket_passages(texts, min_words, crowded)
    fine = _bucket_passages(
        coarse.filter("home IS NULL").select(*texts.columns), min_words, crowded=None
    )
    matches = _find_repeated_spans(
        coarse.filter("home IS NOT NULL").union(fine), min_words, shard_words
    )
    spans = matches.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )

    return_type = f"text binary, n_words long, n_removed long, spans {_SPANS_TYPE}"
    return apply_annotations(
        docs,
        materialize(spans, "repeated-spans"),
        lambda annotation: apply_text_udf(
            "cut_spans", _remove_spans, return_type, "text", annotation["spans"]
        ),
        lambda result: {
            "text": F.coalesce(result["text"].cast("string"), "text"),
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
            "removed_spans": result["spans"],
        },
    )


def _bucket_passages(
    texts: DataFrame, min_words: int, crowded: int | None
) -> DataFrame:
    """Extract candidate duplicate passages from ``texts`` and assign each a bucket (``home``).

    Passages with a hot anchor get a null bucket. With ``crowded=None`` every window is its own
    anchor; all occurrences are then identical, and only the first is needed as a reference.
    """
    find_spans = partial(
        _find_anchor_spans, min_words=min_words, single_windows=crowded is None
    )
    return_type = "array<struct<anchor: long, window: long, start: long, end: long>>"
    span_columns = F.inline(
        apply_text_udf("anchor_stretches", find_spans, return_type, "text", "offset")
    )
    spans = materialize(texts.select(*_PASSAGE_KEY, span_columns), "stretches")
    anchors = spans.groupBy("anchor", "window").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("size"),
        F.xxhash64(F.min("doc_id"), F.floor(F.min("start") / _BUCKET_WORDS)).alias(
            "home"
        ),
    )
    shared_anchors = materialize(anchors.filter("first_id < last_id"), "shared-anchors")

    if crowded is None:
        bucket = F.col("home")
        is_reference = F.expr("doc_id = first_id")
    else:
        bucket = F.when(F.col("size") <= crowded, F.col("home"))
        is_reference = F.expr("doc_id < last_id")
    span = F.struct(
        bucket.alias("home"),
        "start",
        "end",
        is_reference.alias("is_reference"),
        F.expr("doc_id > first_id").alias("is_probe"),
    )
    candidates = skew_join(spans, shared_anchors, ["anchor", "window"])
    spans_by_text = candidates.groupBy(*_PASSAGE_KEY).agg(
        F.collect_list(span).alias("stretches")
    )
    return_type = """array<struct<home: long, offset: long, n_words: long, text: binary,
                              is_reference: boolean, is_probe: boolean>>"""
    passage_columns = F.inline(
        apply_text_udf(
            "copy_passages",
            _extract_passages,
            return_type,
            "text",
            "offset",
            "stretches",
        )
    )
    passages = texts.join(materialize(spans_by_text, "routes"), _PASSAGE_KEY).select(
        *TEXT_KEY, passage_columns
    )
    return materialize(
        passages.withColumn("text", F.col("text").cast("string")), "passages"
    )


def _find_repeated_spans(
    passages: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Find maximal repeated spans by streaming each passage through its shard's automaton.

    A hot bucket, whose text recurs in much of the corpus, has its probes split into several blocks.
    Hot buckets are rare and get dedicated shards, so their automata can still be broadcast when
    those of the whole corpus exceed the broadcast threshold.
    """
    num_blocks = F.ceil(F.sum("n_words") / (_SHARDS_PER_BLOCK * shard_words)).alias(
        "blocks"
    )
    hot_buckets = (
        passages.filter("is_probe").groupBy("home").agg(num_blocks).filter("blocks > 1")
    )
    with_blocks = join_lookup(
        passages, materialize(hot_buckets, "busy-homes"), ["home"]
    ).fillna({"blocks": 1})
    is_hot = F.col("blocks") > 1
    block = F.pmod(F.xxhash64(*_PASSAGE_KEY), F.col("blocks"))
    size_aggs = F.sum("n_words"), F.sum(F.octet_length("text") + 1)

    spans = passages.selectExpr(*TEXT_KEY, "0L AS start", "0L AS end").limit(0)
    for hot_flag, num_words, num_bytes in (
        with_blocks.filter("is_reference").groupBy(is_hot).agg(*size_aggs).collect()
    ):
        shard = F.pmod("home", F.lit(math.ceil(num_words / shard_words)))
        sharded = with_blocks.filter(is_hot == hot_flag).withColumns(
            {"shard": shard, "block": block}
        )
        matches = search_shards(
            sharded.filter("is_reference").select("shard", "blocks", "doc_id", "text"),
            sharded.filter("is_probe").select("shard", "block", *_PASSAGE_KEY, "text"),
            _build_index,
            partial(_search_index, min_words=min_words),
            _MATCH_SCHEMA,
            num_words * MAX_BYTES_PER_WORD + num_bytes,
        )
        spans = spans.union(matches)
    return spans


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return _rolling_reduce(
        word_hashes, width, lambda left, right: mix_hash64(left) + right
    ).view(np.int64)


def _find_anchor_spans(
    text: bytes, offset: int, min_words: int, single_windows: bool
) -> list[tuple]:
    """Return (anchor, window hash or 0, start, end) per run of windows sharing a routing key."""
    words = text.split()
    if len(words) < min_words:
        return []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_size = max(1, min_words // 3)
    anchors = _rolling_reduce(
        _ngram_hashes(hashes, ngram_size), min_words - ngram_size + 1, np.minimum
    )
    windows = (
        _ngram_hashes(hashes, min_words) if single_windows else np.zeros_like(anchors)
    )
    boundaries = (
        np.flatnonzero((anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1]))
        + 1
    )
    starts = np.append(0, boundaries)
    ends = np.append(boundaries, len(anchors)) + min_words - 1
    columns = anchors[starts], windows[starts], starts + offset, ends + offset
    return list(zip(*(column.tolist() for column in columns)))


def _merge_spans(spans: Iterable[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint ranges."""
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _extract_passages(text: bytes, offset: int, stretches: list[dict]) -> list[tuple]:
    """Extract the text of each span, merging overlapping spans within the same bucket."""
    words = text.split()
    spans_by_bucket = defaultdict(list)
    passages = []
    for span in stretches:
        spans_by_bucket[span["home"]].append(span)
    for bucket, bucket_spans in spans_by_bucket.items():
        role_flags = [
            max(s[name] for s in bucket_spans) for name in ("is_reference", "is_probe")
        ]
        for start, end in _merge_spans(bucket_spans):
            passage_text = b" ".join(words[start - offset : end - offset])
            passages.append((bucket, start, end - start, passage_text, *role_flags))
    return passages


def _texts_as_bytes(table: pa.Table) -> list[bytes]:
    return table["text"].cast(pa.large_binary()).to_pylist()


def _build_index(references: pa.Table) -> Index:
    first_ids = {}
    for doc_id, text in sorted(
        zip(references["doc_id"].to_pylist(), _texts_as_bytes(references))
    ):
        first_ids.setdefault(text, doc_id)
    return build_automaton((doc_id, text) for text, doc_id in first_ids.items())


def _search_index(
    index: Index, probes: pa.Table, min_words: int
) -> dict[str, list[int]]:
    matcher = Matcher(index)
    keys = [probes[name].to_pylist() for name in _PASSAGE_KEY]
    matches = [
        (doc_id, version, offset + start, offset + end)
        for doc_id, version, offset, text in zip(*keys, _texts_as_bytes(probes))
        for start, end in matcher.maximal_spans(text, doc_id, min_words)
    ]
    column_names = *TEXT_KEY, "start", "end"
    return {name: [row[i] for row in matches] for i, name in enumerate(column_names)}


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple:
    """Return (remaining text, original word count, removed word count, removed ranges).

    The remaining text is ``None`` if nothing was removed, to avoid sending it back to the JVM.
    """
    if not spans:
        return None, len(text.split()), 0, []
    merged = _merge_spans(spans)
    # Whitespace and words alternate, so word i is at index 2i + 1.
    parts = re.split(f"({WORD})".encode(), text)
    bounds = [
        0,
        *(i for start, end in merged for i in (2 * start + 1, 2 * end)),
        len(parts),
    ]
    remaining = b"".join(
        b"".join(parts[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining, len(parts) // 2, sum(end - start for start, end in merged), merged
