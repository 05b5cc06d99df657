"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so a group of duplicates needs one entry regardless of size.
They are then bucketed by bit blocks, such that any two within the Hamming radius share a bucket.
Each bucket becomes a BK-tree, trees are packed into shards of bounded size, and a fingerprint
probes only the trees of its own buckets. No edge is missed, and edges are reduced to a spanning
forest inside the task that finds them.
"""

import math
from collections.abc import Iterable
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstuse.llm.bk_tree import BKForest, build_forest, search_forest
from firstuse.llm.components import connected_components
from firstuse.llm.frames import TEXT_KEY, materialize
from firstuse.llm.shard_search import Index, search_shards
from firstuse.llm.skew import skew_join
from firstuse.llm.texts import apply_text_udf

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 8_192
HASH_SEED = 42

_BLOCKS_PER_BUCKET = 2
# A node stores its fingerprint, its id and the edge or tree number that leads to it.
_BYTES_PER_NODE = 24


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash as a signed long.

    ASCII letters are lowercased, and each word shingle, including repeats, is joined with spaces
    and hashed with XXH64. A bit is 1 if it is set in more than half of the hashes. Text with fewer
    than ``shingle_words`` words forms a single shingle; null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        "simhash", partial(_fingerprint, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Blank texts are matched
    like any others. Duplicate rows are preserved, and texts that share an id share a component. A
    row with a null ``doc_id`` gets a fingerprint but has no edges and a null component.
    """
    return _fingerprint_and_group(docs, shingle_words, max_distance).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`near_duplicate_groups`.

    If several rows have that id, one is kept, using the text hash as a tiebreaker. All rows with a
    null ``doc_id`` are kept.
    """
    canonical = _fingerprint_and_group(docs, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    canonical_keys = canonical.groupBy("doc_id").agg(F.min("version").alias("version"))
    keyed = docs.select(
        "doc_id", F.hash("text").alias("version"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy(*TEXT_KEY).orderBy("version"))
    deduped = keyed.withColumn("copy", row_number).filter("copy = 1")
    retained = deduped.join(canonical_keys, list(TEXT_KEY), "left_semi")
    return retained.select("row.*").union(docs.filter("doc_id IS NULL"))


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprinted = docs.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(materialize(fingerprinted, "fingerprints"), max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance <= 64 - _BLOCKS_PER_BUCKET:
        raise ValueError(
            f"max_distance must lie between 0 and {64 - _BLOCKS_PER_BUCKET}"
        )
    non_null = df.select("doc_id", "fingerprint").dropna()
    aggs = F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    deduped = materialize(
        non_null.groupBy("fingerprint").agg(*aggs), "distinct-fingerprints"
    )
    duplicates = skew_join(non_null, deduped.filter("size > 1"), ["fingerprint"])
    edges = duplicates.selectExpr("doc_id AS a", "first_id AS b").union(
        _find_near_duplicate_edges(deduped.drop("size"), max_distance, shard_size)
    )
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    component = F.coalesce("root", "doc_id").alias("component_id")
    return df.join(roots, "doc_id", "left").select(*df.columns, component)


def _bucket_masks(max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` agree under at least one."""
    num_blocks = max_distance + _BLOCKS_PER_BUCKET
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, _BLOCKS_PER_BUCKET)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_near_duplicate_edges(
    deduped: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``first_id`` edges (``a``, ``b``) connecting fingerprints within ``max_distance``."""
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _bucket_masks(max_distance)
    ]
    bucketed = deduped.withColumn("bucket", F.explode(F.array(*bucket_keys)))
    bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    shared_buckets = materialize(bucket_sizes.filter("size > 1"), "shared-buckets")
    members = materialize(
        skew_join(bucketed, shared_buckets, ["bucket"]), "bucket-members"
    )
    num_nodes = members.count()

    def assign_tree(df: DataFrame, split: Column) -> DataFrame:
        tree = F.xxhash64("bucket", split)
        shard = F.pmod(tree, F.lit(max(1, math.ceil(num_nodes / shard_size))))
        return df.withColumns({"tree": tree, "shard": shard}).drop("bucket", "size")

    # Split buckets too large for one tree. Each member probes its own split and all earlier ones.
    num_splits = F.ceil(F.col("size") / shard_size)
    split_id = F.pmod(F.xxhash64("fingerprint"), num_splits)
    entries = assign_tree(members.withColumn("blocks", num_splits), split_id)
    exploded = members.withColumn("block", F.explode(F.sequence(F.lit(0), split_id)))
    probes = assign_tree(exploded, split_id - F.col("block"))
    search = partial(_search_index, max_distance)
    return search_shards(
        entries,
        probes,
        _build_index,
        search,
        "a long, b long",
        num_nodes * _BYTES_PER_NODE,
    )


def _to_numpy_arrays(table: pa.Table) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in ("tree", "fingerprint", "first_id")]


def _build_index(entries: pa.Table) -> Index:
    return build_forest(*_to_numpy_arrays(entries))._asdict()


def _search_index(radius: int, index: Index, probes: pa.Table) -> dict[str, np.ndarray]:
    forest = BKForest(**index)
    trees, fingerprints, probe_ids = _to_numpy_arrays(probes)
    ids, inverse = np.unique(
        np.concatenate([probe_ids, forest.ids]), return_inverse=True
    )
    hits = search_forest(forest, trees, fingerprints, radius)
    edge_batches = (
        (inverse[probe], inverse[len(probe_ids) + node]) for probe, node in hits
    )
    roots = ids[_connected_components(len(ids), edge_batches)]
    return {"a": ids[ids != roots], "b": roots[ids != roots]}


def _connected_components(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using union-find."""
    root = np.arange(num_nodes)
    for left, right in edge_batches:
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root
