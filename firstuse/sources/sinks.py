"""Output sinks: run directories, history tables and report files."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstuse.session import in_parallel
from firstuse.sources.csv_files import csv_reader, csv_writer

WRITE_MODES = ("append", "replace", "fail_if_not_empty")


def materialize_parquet(
    rows: DataFrame, output_dir: str, **options: object
) -> DataFrame:
    """Overwrite the Parquet table in ``output_dir`` and read it back."""
    rows.write.mode("overwrite").options(**options).parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def write_json(rows: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with one JSON record per row, including null fields."""
    rows.write.mode("overwrite").options(ignoreNullFields=False, timeZone="UTC").json(
        output_dir
    )


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> None:
    """Compute the reports concurrently and write each as CSV to ``<output_dir>/<name>``."""

    def write_report(name: str) -> None:
        csv_writer(reports[name]()).save(f"{output_dir}/{name}")

    in_parallel(spark, [partial(write_report, name) for name in reports])


def publish_runs(predictions: DataFrame, output_dir: str) -> None:
    """Write CSV partitioned by ``run_id``, overwriting only the partitions in ``predictions``."""
    writer = csv_writer(predictions).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_id").save(output_dir)


def read_runs(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read all runs written to ``path`` by :func:`publish_runs`.

    Partition paths do not distinguish empty strings from null; every run has an id, so null is read
    as empty. Disable ``multiline`` if no value contains line breaks, so files can be split across tasks.
    """
    runs_df = csv_reader(spark, multiline).schema(schema).load(path)
    return runs_df.select(*schema.names).fillna({"run_id": ""})


def write_table(
    rows: DataFrame,
    table: str,
    mode: str = "append",
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write rows to a catalog table, creating it at ``location`` if it does not exist.

    Unless the table is replaced, the column names and types must match its schema exactly.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unsupported mode {mode!r}; use one of {WRITE_MODES}")
    spark = rows.sparkSession
    if mode == "replace" or not spark.catalog.tableExists(table):
        writer = rows.write.option("path", location) if location else rows.write
        writer = writer.partitionBy(*partition_by) if partition_by else writer
        writer.mode("overwrite" if mode == "replace" else "error").saveAsTable(table)
        return
    aligned_df = _align_to_table_schema(rows, table)
    if mode == "fail_if_not_empty" and not spark.table(table).isEmpty():
        raise ValueError(f"table {table} is not empty")
    aligned_df.write.insertInto(table)


def write_run(
    predictions: DataFrame, table: str, run_id: str, mode: str = "append"
) -> None:
    """Write one run to a history table; appending an existing run overwrites only its partition.

    New tables are partitioned by ``run_id``. Re-appending a run raises if the table is not.
    """
    spark = predictions.sparkSession
    is_append = mode == "append" and spark.catalog.tableExists(table)
    if not is_append or spark.table(table).filter(F.col("run_id") == run_id).isEmpty():
        write_table(predictions, table, mode, partition_by=["run_id"])
        return
    if [col.name for col in spark.catalog.listColumns(table) if col.isPartition] != [
        "run_id"
    ]:
        raise ValueError(
            f"table {table} holds run {run_id} and is not partitioned by run_id"
        )
    spark.sql(
        "INSERT OVERWRITE IDENTIFIER(:history) PARTITION (run_id = :run) SELECT * FROM {rows}",
        args={"history": table, "run": run_id},
        rows=_align_to_table_schema(predictions, table).drop("run_id"),
    )


def _align_to_table_schema(rows: DataFrame, table: str) -> DataFrame:
    target_df = rows.sparkSession.table(table)
    mismatched_cols = sorted(
        {name for name, _ in set(target_df.dtypes) ^ set(rows.dtypes)}
    )
    if mismatched_cols:
        raise ValueError(
            f"columns do not match table {table}: {', '.join(mismatched_cols)}"
        )
    return rows.select(*target_df.columns)
