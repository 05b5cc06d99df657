"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring, and a key maps to the next node clockwise.
If that node's shard is full, the key continues clockwise to a shard with spare capacity.

Keys between the same two nodes share a probe sequence. Overflow is therefore resolved from one
count per node, regardless of the number of rows, and each row's shard and slot are then derived
from its rank on the ring. Row-level processing uses only built-in Spark functions.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.functions.literals import typed_literal
from firstuse.llm.frames import (
    alias_passthrough_columns,
    evaluate_once,
    restore_passthrough_columns,
    materialize,
    stored_briefly,
)
from firstuse.operators.ordering import count_below, rank_rows

VIRTUAL_NODES = 256


class ShardAllocation(NamedTuple):
    """Ranks in ``(start, end]``, assigned from ``slot`` onwards to a shard ``hops`` nodes away."""

    start: int
    end: int
    shard: int
    slot: int
    hops: int


def build_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return sorted (position, shard) virtual nodes. Adding shards never moves existing nodes."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, capacities sum to exactly ``num_rows``."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def allocate_key_ranges(
    arc_counts: Sequence[int], owners: Sequence[int], capacities: Sequence[int]
) -> list[ShardAllocation]:
    """Allocate each ring arc's keys, given as counts, to the shards owning the following nodes.

    All keys try their primary node before any try a later one, so overflow never displaces a key.
    """
    ends = list(accumulate(arc_counts))
    pending = {
        arc: end - count
        for arc, (count, end) in enumerate(zip(arc_counts, ends))
        if count
    }
    loads = [0] * len(capacities)
    allocations = []
    hops = 0
    while pending:
        for arc, start in pending.items():
            shard = owners[(arc + hops) % len(owners)]
            if size := min(ends[arc] - start, capacities[shard] - loads[shard]):
                allocations.append(
                    ShardAllocation(start, start + size, shard, loads[shard], hops)
                )
                loads[shard] += size
                pending[arc] += size
        pending = {arc: start for arc, start in pending.items() if start < ends[arc]}
        hops += 1
    return sorted(allocations)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 in each shard) and ``hops`` (full nodes skipped).

    Without ``slack``, shard row counts differ by at most one. With it, no shard exceeds
    ``1 + slack`` times the mean, rounded up, and fewer rows move when rows or shards are added.

    Null keys are hashed like any other value. Rows with the same key start at the same node, get
    distinct slots and overflow normally, in input order. Empty input returns an empty result.
    All columns are shuffled once, so pass only those needed in the output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be at least 1, and slack not negative"
        )
    hashed = df.select(
        F.xxhash64(key).alias("position"),
        F.monotonically_increasing_id().alias("serial"),
        *alias_passthrough_columns(df),
    )
    with stored_briefly(hashed, "ring-positions") as materialized:
        placed = _with_shard_placement(materialized, num_shards, slack, virtual_nodes)
        shard_columns = {name: F.col(name) for name in ("shard", "slot", "hops")}
        projected = placed.select(*hashed.columns, *shard_columns).drop(
            "position", "serial"
        )
        assigned = materialize(projected, "assigned-rows")
    return restore_passthrough_columns(assigned, df, **shard_columns)


def _with_shard_placement(
    hashed: DataFrame, num_shards: int, slack: float, virtual_nodes: int
) -> DataFrame:
    """Add shard, slot and hops to materialized rows with a ring ``position`` and a ``serial``."""
    positions, owners = zip(*build_ring(num_shards, virtual_nodes))
    counts = dict(
        _search_sorted(hashed, "position", positions, "arc")
        .groupBy("arc")
        .count()
        .collect()
    )
    # The arc after the last node wraps around to the first.
    arc_counts = [counts.get(arc, 0) for arc in range(len(positions) + 1)]
    allocations = allocate_key_ranges(
        arc_counts, owners, compute_shard_capacities(sum(arc_counts), num_shards, slack)
    )

    ranked = rank_rows(hashed, ["position", "serial"])
    indexed = _search_sorted(
        ranked, "row_pos", [allocation.end for allocation in allocations], "number"
    )
    lookup = typed_literal(
        [allocation._asdict() for allocation in allocations],
        "array<struct<start: long, shard: int, slot: long, hops: int>>",
    )
    alloc_col = F.col("allotment")
    slot = alloc_col["slot"] + F.col("row_pos") - alloc_col["start"] - 1
    allocated = indexed.withColumn("allotment", evaluate_once(F.get(lookup, "number")))
    return allocated.withColumns(
        {"shard": alloc_col["shard"], "slot": slot, "hops": alloc_col["hops"]}
    )


def _search_sorted(
    df: DataFrame, key: str, sorted_bounds: Sequence[int], output_col: str
) -> DataFrame:
    with_bounds = df.withColumn("bounds", typed_literal(sorted_bounds, "array<long>"))
    return count_below(with_bounds, key, "bounds", len(sorted_bounds), output_col).drop(
        "bounds"
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write assigned rows as Parquet partitioned by shard, with files and rows in slot order."""
    writer = assigned.orderBy("shard", "slot").write.partitionBy("shard")
    writer.parquet(output_dir, compression="zstd")
