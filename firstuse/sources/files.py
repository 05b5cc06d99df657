"""Helpers for small JSON files and ``_SUCCESS`` markers on any Hadoop-compatible file system."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/_SUCCESS")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create a ``_SUCCESS`` marker to indicate that the directory is fully written."""
    file_system, hadoop_path = _locate(spark, f"{directory}/_SUCCESS")
    file_system.create(hadoop_path, True).close()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def write_document(spark: SparkSession, path: str, document: object) -> None:
    """Write settings or fitted state to a single JSON file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON file, such as one written by :func:`write_document`."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def record_or_validate_settings(
    spark: SparkSession, directory: str, settings: dict
) -> None:
    """Save a resumable job's settings on the first run, and raise if they differ on resume."""
    path = f"{directory}/settings.json"
    expected = json.loads(json.dumps(settings, default=str))
    if not exists(spark, path):
        write_document(spark, path, expected)
    elif read_document(spark, path) != expected:
        raise ValueError(f"{directory} holds work that was started with other settings")


def resumable_table(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path``, building it first unless a previous write completed."""
    if not is_complete(spark, path):
        build_df().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
