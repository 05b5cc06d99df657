"""Shared CSV dialect for all reads and writes, configured for lossless round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_DIALECT = {
    "header": True,
    "escape": '"',
    # The default value of this option drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# By default Spark reads both unquoted and quoted empty fields as null. Setting nullValue to two
# Unicode noncharacters keeps unquoted ones null and preserves quoted ones as empty strings.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that includes a header and overwrites the target."""
    return df.write.format("csv").options(**_DIALECT).mode("overwrite")


def csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    """Return a CSV reader that validates each file's header and allows multiline values by default."""
    reader = spark.read.format("csv").options(**_DIALECT)
    return reader.options(
        multiLine=multiline, enforceSchema=False, nullValue=_NULL_SENTINEL
    )
