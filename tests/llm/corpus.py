"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    *(
        "row",
        "size",
        "version",
        "offset",
        "line",
        "place",
        "bucket",
        "rate",
        "position",
        "n",
    ),
    *(
        "label",
        "length",
        "spans",
        "pool",
        "_salt",
        "_metadata",
        "with space",
        "with.dot",
    ),
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return spark.createDataFrame(rows_with_length, SCHEMA).coalesce(3)


def with_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that test for name collisions, each holding its own name as a literal."""
    return docs.select(
        "*", *[F.lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_columns)]
    )


def assert_passed_through(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate reproducible random words; different seeds give different text."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def run_sql(query: str, docs: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(query).fetchall()


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
