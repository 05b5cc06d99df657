"""Build and probe one in-memory index per shard on the executors."""

import io
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstuse.llm.frames import repeat_rows
from firstuse.operators.joins import BROADCAST_BYTES, BROADCAST_BYTES_SETTING

Index = Mapping[str, np.ndarray]
BuildIndexFn = Callable[[pa.Table], Index]
SearchIndexFn = Callable[[Index, pa.Table], dict[str, Sequence]]

_BLOCK_KEY = ("shard", "block")


def search_shards(
    entries: DataFrame,
    probes: DataFrame,
    build: BuildIndexFn,
    search: SearchIndexFn,
    schema: str,
    index_bytes: int,
) -> DataFrame:
    """Build an index for each ``shard`` of ``entries`` and search it with that shard's probes.

    Each shard's probes are grouped by ``block`` number, and an entry must be available to the first
    ``blocks`` blocks. The caller is responsible for bounding shard and block sizes.

    ``index_bytes`` is an upper bound on the total index size. If it is within the session's
    broadcast threshold, each index is built once and broadcast. Otherwise, entries are cogrouped
    with their probes, avoiding a single-node bottleneck. Both strategies return the same result.
    """
    threshold = int(
        probes.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    strategy = _broadcast_search if index_bytes <= threshold else _colocated_search
    return strategy(entries, probes, build, search, StructType.fromDDL(schema))


def _broadcast_search(
    entries: DataFrame,
    probes: DataFrame,
    build: BuildIndexFn,
    search: SearchIndexFn,
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(buffer, **build(shard))
        return pa.table({"shard": shard["shard"][:1], "index": [buffer.getvalue()]})

    def search_blocks(batches):
        for batch in batches:
            for serialized_index, block in zip(batch["index"], batch["probes"]):
                index = dict(np.load(io.BytesIO(serialized_index.as_py())))
                matches = search(index, pa.Table.from_struct_array(block.values))
                yield pa.record_batch(matches, schema=arrow_schema)

    indexes = entries.groupBy("shard").applyInArrow(
        build_shard_index, "shard long, index binary"
    )
    payload = F.collect_list(F.struct(*probes.drop(*_BLOCK_KEY).columns)).alias(
        "probes"
    )
    joined = (
        probes.groupBy(*_BLOCK_KEY).agg(payload).join(F.broadcast(indexes), "shard")
    )
    return joined.select("index", "probes").mapInArrow(search_blocks, schema)


def _colocated_search(
    entries: DataFrame,
    probes: DataFrame,
    build: BuildIndexFn,
    search: SearchIndexFn,
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return arrow_schema.empty_table()
        return pa.table(search(build(shard), block), schema=arrow_schema)

    # Both sides may share lineage, so re-alias the probe columns to avoid ambiguous references.
    blocks = probes.toDF(*probes.columns).groupBy(*_BLOCK_KEY)
    shards = repeat_rows(entries, "blocks", "block").groupBy(*_BLOCK_KEY)
    return shards.cogroup(blocks).applyInArrow(search_block, schema)
