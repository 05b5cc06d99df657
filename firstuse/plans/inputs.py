"""Reference dates and input tables shared by the built-in queries."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from firstuse.config import LABEL, CohortConfig
from firstuse.functions.scores import is_binary
from firstuse.sources.tables import Tables

COHORT = CohortConfig(today=date(2025, 11, 21))
END_OF_TODAY = datetime.combine(COHORT.tomorrow, time(), ZoneInfo(COHORT.zone))
# Snapshot date of the archived training extract.
EXTRACT_DATE = date(2025, 1, 31)


def signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full training extract."""
    return Tables(spark, data_dir)["labelled_signups"]


def signups_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training extract, filtered to users with a valid binary label."""
    return signups(spark, data_dir).filter(is_binary(LABEL))


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of all published predictions."""
    return Tables(spark, data_dir)["score_log"]
