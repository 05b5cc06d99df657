"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

# Session config key and default for the maximum size of a broadcast lookup table.
BROADCAST_BYTES_SETTING = "spark.firstuse.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEYS = 128
HOT_KEY_SAMPLE_SHARE = 0.001
# Salts are hash-partitioned, so using several per partition evens out collisions.
SALTS_PER_PARTITION = 8
MAX_SALTS = 8_192


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique join keys; ``how`` is left, inner or left_semi.

    The lookup is scanned first to estimate its size, so it should be cheap to read twice. It is
    broadcast if it is small enough; otherwise this falls back to :func:`salted_join`.
    """
    broadcast_threshold = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    if _size_in_bytes(lookup_df) <= broadcast_threshold:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how, is_hot_key)


def _size_in_bytes(rows: DataFrame) -> int:
    """Estimate the size of a DataFrame in bytes.

    Counts 8 bytes per row and per value, plus the length of string, binary and JSON-encoded
    nested values.
    """
    size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return rows.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def _hot_key_condition(rows: DataFrame, on: Sequence[str]) -> Column:
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in on]
    )
    sample_df = rows.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE_SHARE, seed=0)
    hot_keys = (
        sample_df.groupBy("key").count().orderBy(F.desc("count"), "key").take(HOT_KEYS)
    )
    return key_hash.isin([row.key for row in hot_keys])


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to spread them across partitions.

    Hot keys are detected by sampling; passing ``is_hot_key`` skips that scan. Their rows are salted
    by source partition ID, which also spreads exact duplicates, and their lookup rows are
    replicated once per salt. The choice of hot keys affects only partitioning, never the result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(SALTS_PER_PARTITION * num_partitions, MAX_SALTS)
    if is_hot_key is None:
        is_hot_key = _hot_key_condition(rows, on)
    row_salt = F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    salted_df = rows.withColumn("_salt", row_salt)
    replicated_df = lookup_df.withColumn("_salt", lookup_salts)
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
