"""Streaming signup scoring and prediction monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firstuse.models.bundle import ModelBundle
from firstuse.predictions.monitoring import weekly_health
from firstuse.sources.batches import typed_batch
from firstuse.sources.incremental import IncrementalTable
from firstuse.streaming.deliveries import start

_HEALTH_SCHEMA = """
    artifact_version string, signup_week date, n_rows bigint, n_scored bigint, mean_score double,
    n_labelled bigint, positive_rate double, brier double"""


def start_scoring_stream(
    signups_df: DataFrame,
    bundle_dir: str,
    output_dir: str,
    passthrough_columns: Sequence[str] = ("line_id", "user_id", "signup_date"),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each row's scores to the Parquet table ``<output_dir>/predictions``, exactly once.

    The model bundle is loaded and validated before the stream starts.
    """
    bundle = ModelBundle.load(signups_df.sparkSession, bundle_dir)
    predictions_df = bundle.score(typed_batch(signups_df), passthrough_columns)
    writer = predictions_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/predictions"
    )
    return start(writer, output_dir, trigger_interval)


def health_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the metrics table that :func:`monitor_scores` writes under ``output_dir``."""
    keys = ("artifact_version", "signup_week")
    return IncrementalTable(spark, f"{output_dir}/figures", _HEALTH_SCHEMA, keys)


def monitor_scores(
    predictions_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the weekly health metrics changed by each micro-batch."""
    metrics_table = health_table(predictions_df.sparkSession, output_dir)

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if metrics_table.is_pending(batch_id):
            metrics_table.write(batch_id, batch_df)
        else:
            # Spark commits the aggregation state only if a replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        weekly_health(predictions_df)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_metrics)
    )
    return start(writer, output_dir, trigger_interval)
