"""Each user's latest valid score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.functions.scores import is_probability
from firstuse.operators.dedup import first_per_key
from firstuse.sources.incremental import NO_LOAD, IncrementalTable

_SCHEMA = """
    user_id string, score_id bigint, run_id string, artifact_version string,
    scored_at_utc timestamp_ltz, score_w30 double"""


def latest_per_user(predictions: DataFrame) -> DataFrame:
    """Return the latest valid prediction per user, breaking ties by the highest ``score_id``."""
    valid_df = predictions.filter(is_probability("score_w30"))
    return first_per_key(
        valid_df, ["user_id"], [F.desc("scored_at_utc"), F.desc("score_id")]
    )


class CurrentScores:
    """A persisted table of latest scores that tolerates late, out-of-order and duplicate loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = IncrementalTable(spark, path, _SCHEMA, ("user_id",))

    def merge(self, predictions: DataFrame) -> None:
        """Upsert scores by user, replacing a stored score only if the incoming one is newer."""
        updates = latest_per_user(predictions)
        last_load = self._table.last_load()
        if last_load != NO_LOAD:
            is_up_to_date = F.expr("""
                stored.user_id = arrived.user_id
                AND struct(stored.scored_at_utc, stored.score_id)
                    >= struct(arrived.scored_at_utc, arrived.score_id)""")
            stored_df = self._table.versions_near(predictions).alias("stored")
            updates = updates.alias("arrived").join(
                stored_df, is_up_to_date, "left_anti"
            )
        self._table.write(last_load + 1, updates)

    def read(self) -> DataFrame:
        """Return one row per user who has ever had a valid score."""
        return self._table.read()
