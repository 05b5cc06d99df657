"""Ingestion of signup batches for scoring: sources, schema validation and type parsing."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from firstuse.functions.numbers import flag
from firstuse.functions.parsing import parse_date, parse_flag, parse_instant
from firstuse.operators.grouping import to_long_format
from firstuse.sources.csv_files import csv_reader

SOURCE_FORMATS = ("table", "csv", "parquet")

REQUIRED_COLUMNS = (
    "signup_ts",
    "signup_date",
    "gender",
    "user_type",
    "channel_detail",
    "birth_state",
    "birth_date",
    "state_name",
)

_PARSERS = {
    "signup_ts": parse_instant,
    "signup_date": parse_date,
    "birth_date": parse_date,
    "card_linked_date": parse_date,
    "phone_conf_ts": parse_instant,
    "email_conf_ts": parse_instant,
    "has_loyalty": parse_flag,
}


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or raise before any job runs, listing all missing columns."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"missing required columns: {', '.join(missing_cols)}"
        )
    return df


@dataclass(frozen=True)
class BatchSource:
    """A table name or path, with an optional SQL filter and row limit.

    A multiline CSV file is not splittable and is read by a single task. Supply a large batch as
    multiple files, or disable ``line_breaks`` so that Spark can split them.
    """

    location: str
    format: str = "parquet"
    condition: str | None = None
    limit: int | None = None
    line_breaks: bool = True

    def __post_init__(self) -> None:
        if self.format not in SOURCE_FORMATS:
            raise ValueError(
                f"unsupported format {self.format!r}; use one of {SOURCE_FORMATS}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw rows and apply the filter and limit."""
        return self._choose(self._open(spark))

    def ingest(self, spark: SparkSession) -> DataFrame:
        """Parse rows with :func:`typed_batch`, then apply the filter and limit to the result."""
        return self._choose(typed_batch(self._open(spark)))

    def _open(self, spark: SparkSession) -> DataFrame:
        if self.format == "table":
            return require_columns(spark.table(self.location))
        if self.format == "parquet":
            return require_columns(spark.read.parquet(self.location))
        reader = csv_reader(spark, self.line_breaks)
        schema = StructType()
        for name in require_columns(reader.load(self.location)).columns:
            schema.add(name, LongType() if name == "line_id" else StringType())
        return reader.schema(schema).load(self.location)

    def _choose(self, df: DataFrame) -> DataFrame:
        if self.condition:
            df = df.filter(self.condition)
        return df if self.limit is None else df.limit(self.limit)


def column_quality(
    raw_df: DataFrame, known_values: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Count values that are missing, invalid or not in ``known_values`` for each string column.

    The model treats all three as missing features, so upstream changes are only visible here.
    """
    issue_exprs = {}
    for name, col in _text_columns(raw_df).items():
        issue = F.when(col.isNull() | (col == ""), "missing")
        if name in _PARSERS:
            issue = issue.when(_PARSERS[name](col).isNull(), "invalid")
        if name in known_values:
            issue = issue.when(~col.isin(*known_values[name]), "unknown")
        issue_exprs[name] = issue
    return (
        to_long_format(raw_df, issue_exprs, "column_name", "problem")
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(problem = 'missing') AS n_missing"),
            F.expr("count_if(problem = 'invalid') AS n_invalid"),
            F.expr("count_if(problem = 'unknown') AS n_unknown"),
            F.expr("count_if(problem IS NULL) / count(*) AS usable_share"),
        )
    )


def _text_columns(df: DataFrame) -> dict[str, Column]:
    return {
        name: F.col(f"`{name}`")
        for name, data_type in df.dtypes
        if data_type == "string"
    }


def typed_batch(raw_df: DataFrame) -> DataFrame:
    """Parse the string columns of a batch or stream without dropping any rows.

    Empty strings and invalid values become null, and ``bad_values`` counts parse failures per row.
    Non-string columns are unchanged.
    """
    string_cols = _text_columns(raw_df)
    parsed_cols = {
        name: _PARSERS[name](col)
        for name, col in string_cols.items()
        if name in _PARSERS
    }
    empty_to_null_cols = {
        name: F.when(col != "", col) for name, col in string_cols.items()
    }
    non_empty_count = sum(
        (flag(string_cols[name] != "") for name in parsed_cols), F.lit(0)
    )
    valid_count = sum((flag(F.col(name).isNotNull()) for name in parsed_cols), F.lit(0))
    typed_df = raw_df.withColumns(
        {**empty_to_null_cols, **parsed_cols, "bad_values": non_empty_count}
    )
    return typed_df.withColumn("bad_values", F.col("bad_values") - valid_count)
