"""A salted shuffle join for heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.llm.frames import explode_range

# A key is hot above a quarter of an average partition's rows, which caps the number of hot keys.
HOT_KEYS_PER_PARTITION = 4


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup with one row per key and its row count in ``size``.

    Rows with hot keys are salted across all partitions, and their lookup rows are replicated once
    per salt. Only the list of hot keys is broadcast, at most a few per partition. The counts affect
    partitioning only, never which rows are returned.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows, max_key_rows = (
        size or 0 for size in lookup.agg(F.sum("size"), F.max("size")).first()
    )
    threshold = max(
        num_partitions, total_rows // (HOT_KEYS_PER_PARTITION * num_partitions)
    )
    if max_key_rows <= threshold:
        return df.join(lookup, list(on), how)
    hot_keys = lookup.filter(F.col("size") > threshold).select(
        *on, F.lit(num_partitions).alias("_salts")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(F.broadcast(hot_keys), list(on), "left")
        return joined.withColumn("_salt", salt).drop("_salts")

    salted = add_salt(df, F.pmod(F.xxhash64(*df.columns), num_salts).cast("int"))
    replicated_lookup = add_salt(lookup, explode_range(0, num_salts - 1))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
