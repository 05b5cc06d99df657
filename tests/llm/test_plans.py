"""Tests for the skew handling and query plans that the corpus operators rely on at scale."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firstuse.llm import queries
from firstuse.llm.frames import materialize
from firstuse.llm.skew import skew_join

NATIVE_QUERIES = [
    queries.source_mixing,
    queries.ring_sharding,
    queries.exact_dedup,
    queries.line_dedup,
]


def test_skew_join_spreads_hot_key_across_partitions(
    spark, without_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id div 7) AS key")
    lookup = materialize(df.groupBy("key").agg(F.count("*").alias("size")), "sizes")
    joined = skew_join(df, lookup, ["key"])
    assert sorted(joined.collect()) == sorted(df.join(lookup, "key").collect())
    partition_sizes = (
        joined.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in partition_sizes) < 30_000 / 4


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_plans_avoid_python_udfs_and_nested_loop_joins(
    spark, tiny_dir, query, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, tiny_dir).explain()
    plans = capsys.readouterr().out
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if keyword in plans
    ]
