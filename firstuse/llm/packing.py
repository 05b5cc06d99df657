"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into pools
of bounded size, which evenly distributes a dominant source or a large duplicate cluster. Each pool
is packed independently, starting with the pieces that are hardest to place.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.llm.frames import repeat_rows, materialize
from firstuse.llm.tokens import Tokenizer

POOL_PIECES = 4_096

# Each text is tokenized once per batch of this many copies, which bounds the row size.
_COPIES_PER_ROW = 8
_PIECE_KEY = ["doc_id", "version", "source", "cluster", "copy", "token_start"]


@dataclass(frozen=True)
class PackingConstraints:
    """Constraints on which pieces can share a sequence of ``capacity`` tokens.

    Pieces from the same duplicate cluster never share a sequence. With ``distinct_sources``,
    neither do pieces from the same source. ``max_sources`` limits the number of sources per
    sequence; 1 gives single-source sequences.
    """

    capacity: int = 2_048
    distinct_sources: bool = True
    max_sources: int | None = None

    def __post_init__(self) -> None:
        if self.capacity < 1 or (self.max_sources is not None and self.max_sources < 1):
            raise ValueError("capacity and max_sources must be at least 1")


def pack_best_fit(
    pieces: Iterable[tuple], constraints: PackingConstraints
) -> Iterator[tuple[int, int]]:
    """Yield a (bin, offset) for each (tokens, source, cluster), in input order.

    Open bins are sorted by remaining capacity, and each tracks its sources and clusters in bitmaps.
    The search starts at the fullest bin that fits the piece and continues until it finds one that
    satisfies the constraints.
    """
    open_bins = []
    source_bits = {}
    cluster_bits = {None: 0}
    n_bins = 0
    for n_tokens, source, cluster in pieces:
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        conflicting_sources = source_bit if constraints.distinct_sources else 0
        for i in range(bisect_left(open_bins, (n_tokens,)), len(open_bins)):
            remaining, bin_id, sources, clusters = open_bins[i]
            if sources & conflicting_sources or clusters & cluster_bit:
                continue
            if (
                not constraints.max_sources
                or (sources | source_bit).bit_count() <= constraints.max_sources
            ):
                del open_bins[i]
                break
        else:
            remaining = constraints.capacity
            bin_id = n_bins
            sources = 0
            clusters = 0
            n_bins += 1
        yield bin_id, constraints.capacity - remaining
        if remaining > n_tokens:
            insort(
                open_bins,
                (
                    remaining - n_tokens,
                    bin_id,
                    sources | source_bit,
                    clusters | cluster_bit,
                ),
            )


def _sort_by_packing_priority(
    pool: pa.Table, constraints: PackingConstraints
) -> pa.Table:
    """Sort pieces with dominant sources first, then by descending length.

    A source is dominant if it needs at least a quarter of the bins. If packed last, its short
    pieces would find every bin full or conflicting.
    """
    sources = pool["source"].to_pylist()
    total_tokens = sum(pool["n_tokens"].to_pylist())
    source_counts = Counter(sources)
    min_bins = total_tokens / constraints.capacity
    dominant = [
        constraints.distinct_sources and 4 * source_counts[source] >= min_bins
        for source in sources
    ]
    sort_keys = [(name, "descending") for name in ("dominant", "n_tokens")]
    sort_keys += [(name, "ascending") for name in _PIECE_KEY]
    return (
        pool.append_column("dominant", [dominant])
        .sort_by(sort_keys)
        .drop_columns("dominant")
    )


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: Column | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign every token of every row to a sequence, returning one row per piece.

    ``n_tokens`` is a row's token count, as from :meth:`Tokenizer.count`. ``cluster`` identifies its
    duplicate cluster, such as a near-duplicate component; by default, identical texts form a
    cluster. Each piece covers ``n_tokens`` tokens from ``token_start`` in its document and is
    placed at ``offset`` in sequence ``bin_id``. Bin IDs are unique but not consecutive. ``doc_id``,
    ``version`` (a hash of the text), ``source`` and ``cluster`` identify the piece's document;
    other input columns are dropped.

    Duplicate rows are all packed, numbered by ``copy``. Ties in length are broken by ID, so the
    result does not depend on partitioning. Null is a separate source, a null cluster conflicts with
    nothing, and a null ID is packed like any other. Rows with a null or non-positive length produce
    no pieces. Empty input gives an empty result.
    """
    doc_lengths = docs.select(
        "doc_id",
        F.hash("text").alias("version"),
        "source",
        (F.xxhash64("text") if cluster is None else cluster).alias("cluster"),
        n_tokens.cast("long").alias("length"),
    )
    copy_counts = doc_lengths.groupBy(*doc_lengths.columns).agg(
        F.count("*").alias("copies")
    )
    n_parts = F.greatest(F.ceil(F.col("length") / constraints.capacity), F.lit(0))
    documents = materialize(
        copy_counts.withColumn("parts", n_parts), "document-lengths"
    )
    total_pieces = (
        documents.agg(F.sum(F.col("copies") * F.col("parts"))).first()[0] or 0
    )
    n_pools = max(1, math.ceil(total_pieces / pool_pieces))

    token_start = F.col("part") * constraints.capacity
    piece_length = F.least(
        F.col("length") - token_start, F.lit(constraints.capacity)
    ).cast("int")
    pieces = (
        repeat_rows(repeat_rows(documents, "copies", "copy"), "parts", "part")
        .withColumns({"token_start": token_start, "n_tokens": piece_length})
        .select(*_PIECE_KEY, "n_tokens")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool, pool_id = (
            _sort_by_packing_priority(pool, constraints),
            pool["pool"][0].as_py(),
        )
        items = zip(
            *(pool[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
        )
        local_bin_ids, offsets = zip(*pack_best_fit(items, constraints))
        bin_ids = pa.array(
            [pool_id + local_id * n_pools for local_id in local_bin_ids], pa.int64()
        )
        placements = pool.drop_columns("pool").append_column("bin_id", bin_ids)
        return placements.append_column("offset", pa.array(offsets, pa.int32()))

    pooled = pieces.withColumn("pool", F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(n_pools)))
    piece_schema = ", ".join(f"{name} {data_type}" for name, data_type in pieces.dtypes)
    return pooled.groupBy("pool").applyInArrow(
        pack_pool, f"{piece_schema}, bin_id long, offset int"
    )


def build_packed_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the ``token_ids`` sequence for each ``bin_id``.

    Each row also lists the ``doc_ids``, ``offsets`` and ``token_starts`` of its pieces.
    ``placements`` must come from :func:`pack_documents` with the same documents and tokenizer.
    """
    join_key = F.concat_ws("/", "doc_id", "version").alias("key")
    versioned = docs.select("doc_id", F.hash("text").alias("version"), "text")
    texts = (
        versioned.select(join_key, "text")
        .groupBy("key")
        .agg(F.min("text").alias("text"))
    )
    span_struct = F.struct("bin_id", "offset", "doc_id", "token_start", "n_tokens")
    # Texts are already partitioned by the join key, so only spans and sliced pieces are shuffled.
    batch = F.floor(F.col("copy") / _COPIES_PER_ROW)
    spans = placements.groupBy(join_key, batch).agg(
        F.collect_list(span_struct).alias("cuts")
    )
    tokenized = texts.join(spans, "key").select(
        "cuts", tokenizer.ids("text").alias("ids")
    )

    def slice_piece(span: Column) -> Column:
        token_ids = F.slice(
            "ids", (span["token_start"] + 1).cast("int"), span["n_tokens"]
        )
        fields = [
            span[name].alias(name)
            for name in ("bin_id", "offset", "doc_id", "token_start")
        ]
        return F.struct(*fields, token_ids.alias("ids"))

    tokenized_pieces = tokenized.select(F.inline(F.transform("cuts", slice_piece)))
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_start", "ids"))
    )
    bins = tokenized_pieces.repartition("bin_id").groupBy("bin_id")
    return bins.agg(pieces.alias("pieces")).selectExpr(
        "bin_id",
        "flatten(pieces.ids) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "pieces.token_start AS token_starts",
    )
