"""File-based Structured Streaming sources and query startup."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firstuse.sources.scratch import scratch_folder
from firstuse.sources.sinks import materialize_parquet
from firstuse.sources.tables import SCHEMAS, Tables


def read_source_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def replay_table_as_stream(
    tables: Tables, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a series of micro-batches to backfill a streaming job."""
    df = tables[table_name]
    staging_dir = scratch_folder(tables.spark, "inbox")
    rows_per_file = math.ceil(df.count() / num_batches)
    files = materialize_parquet(
        df, staging_dir, maxRecordsPerFile=rows_per_file
    ).inputFiles()
    return read_source_stream(
        tables.spark, staging_dir, table_name, math.ceil(len(files) / num_batches)
    )


def start(
    writer: DataStreamWriter, base_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under ``base_dir``.

    The query polls for new files every ``trigger_interval``, such as ``"5 minutes"``. If no
    interval is given, it processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{base_dir}/progress")
        .trigger(**trigger)
        .start()
    )
