"""Distributed connected components over an edge list, without collecting the graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.llm.frames import materialize
from firstuse.llm.skew import skew_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its component's ``root``.

    The root is the component's smallest node. Each iteration links every node to its minimum
    neighbour's minimum neighbour and also moves its other edges to smaller nodes, so the iteration
    count is logarithmic in the component diameter. Converges when every component is a star.
    """
    edges = _canonical_edges(input_edges, F.col("a"), F.col("b"))
    while not (unconverged := _find_unconverged_nodes(edges)).isEmpty():
        for endpoint in ("node", "root"):
            lookup = unconverged.toDF(endpoint, f"below_{endpoint}", "size")
            edges = skew_join(edges, lookup, [endpoint], "left").drop("size")
        has_smaller_neighbour = F.col("below_node") < F.col("root")
        src = F.when(has_smaller_neighbour, F.col("below_node")).otherwise(
            F.col("node")
        )
        edges = _canonical_edges(edges, src, F.coalesce("below_root", "root"))
    return edges


def _canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return materialize(edges.filter("node != root").distinct(), "edges")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of nodes that are neither star centres nor leaves."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, lower)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("lowest"), F.count("*").alias("size")
    )
    return materialize(nodes.filter("lowest IS NOT NULL AND size > 1"), "unsettled")
