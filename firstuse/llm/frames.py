"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.sources.scratch import scratch_folder, temporary_folder

# Composite key for a text: the document id, plus a hash to distinguish texts that share an id.
TEXT_KEY = ("doc_id", "version")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_EXPLODE_CHUNK_SIZE = 65_536

Derivation = Callable[[Column], Mapping[str, Column]]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, releasing its shuffle files."""
    return _materialize_to(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize for the duration of a block; :func:`materialize` any result needed afterwards."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _materialize_to(rows, folder)


def _materialize_to(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that downstream filters do not re-evaluate it."""
    return F.explode(F.array(expr))


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    rows: DataFrame, expr: Column, derive_columns: Derivation
) -> DataFrame:
    """Add or replace columns derived from a single evaluation of an expensive expression."""
    temp_name = _temp_column_name()
    return (
        rows.withColumn(temp_name, evaluate_once(expr))
        .withColumns(dict(derive_columns(F.col(temp_name))))
        .drop(temp_name)
    )


def alias_passthrough_columns(docs: DataFrame) -> list[Column]:
    """Alias input columns to avoid name collisions; see :func:`restore_passthrough_columns`."""
    quoted_columns = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    return [
        column.alias(f"_carried_{index}") for index, column in enumerate(quoted_columns)
    ]


def restore_passthrough_columns(
    rows: DataFrame, docs: DataFrame, **result_columns: Column
) -> DataFrame:
    """Restore the aliased ``docs`` columns in ``rows``, adding or replacing ``result_columns``."""
    pending, columns = dict(result_columns), []
    for index, name in enumerate(docs.columns):
        if name.lower() in pending:
            columns.append(pending.pop(name.lower()).alias(name.lower()))
        else:
            columns.append(F.col(f"_carried_{index}").alias(name))
    return rows.select(
        *columns, *[value.alias(name) for name, value in pending.items()]
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``TEXT_KEY`` and ``text``, dropping documents with a null id or text."""
    non_null_df = docs.select("doc_id", "text").dropna()
    return non_null_df.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )


def apply_annotations(
    docs: DataFrame,
    annotations_df: DataFrame,
    transform: Callable[[Column], Column],
    derive_columns: Derivation,
) -> DataFrame:
    """Left-join annotations to documents and derive columns from ``transform(annotation)``.

    ``annotations_df`` must have one row per ``TEXT_KEY``. ``transform`` receives that row as a
    struct, or null for a document with no annotation.
    """
    temp_name = _temp_column_name()
    annotation = F.col(temp_name)
    join_condition = (F.col("doc_id") == annotation["doc_id"]) & (
        F.hash("text") == annotation["version"]
    )
    annotated_df = docs.join(
        annotations_df.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return with_derived_columns(
        annotated_df, transform(annotation), derive_columns
    ).drop(temp_name)


def explode_range(start: Column | int, end: Column, step: int = 1) -> Column:
    """Lazily generate one row per number from ``start`` to ``end``, inclusive.

    Whole-stage codegen would buffer all copies of a row at once. The higher-order function
    excludes this generator from codegen, which matters when rows contain text.
    """
    numbers = F.sequence(F.lit(start), end, F.lit(step))
    return F.explode(F.transform(numbers, lambda x: x))


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times in bounded memory, adding a zero-based ``index_col``."""
    chunk_start = F.col(index_col)
    last_index = F.col(count_col).cast("long") - 1
    chunks_df = rows.filter(last_index >= 0).withColumn(
        index_col, explode_range(0, last_index, _EXPLODE_CHUNK_SIZE)
    )
    chunk_end = F.least(chunk_start + _EXPLODE_CHUNK_SIZE - 1, last_index)
    return chunks_df.withColumn(index_col, explode_range(chunk_start, chunk_end))


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as a single expression that evaluates ``value`` only once."""
    return F.transform(F.array(value), lambda x: body(x))[0]
