"""Scoring an input batch with a saved model bundle, and publishing the results."""

import logging
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse import __version__
from firstuse.features.matrix import get_missing_feature_defaults
from firstuse.functions.scores import class_columns
from firstuse.models.bundle import ModelBundle
from firstuse.predictions.monitoring import run_summaries
from firstuse.session import in_parallel
from firstuse.sources.batches import BatchSource
from firstuse.sources.csv_files import csv_writer
from firstuse.sources.files import write_document
from firstuse.sources.scratch import materialise
from firstuse.sources.sinks import publish_runs, write_run

log = logging.getLogger(__name__)

ID_COLUMNS = ("line_id", "user_id")


@dataclass(frozen=True)
class Run:
    """Run metadata attached to every prediction."""

    run_id: str
    artifact_version: str
    scored_at: datetime

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w[\w.-]*", self.run_id, re.ASCII):
            raise ValueError(f"run id {self.run_id!r} cannot name a file")
        if self.scored_at.tzinfo is None:
            raise ValueError("scored_at needs a time zone")

    @classmethod
    def at(
        cls, scored_at: datetime, artifact_version: str, run_id: str | None = None
    ) -> "Run":
        """Create a run whose id defaults to its UTC timestamp."""
        default_id = f"{scored_at.astimezone(UTC):%Y%m%dT%H%M%SZ}"
        return cls(run_id or default_id, artifact_version, scored_at)


def score_batch(
    spark: SparkSession,
    bundle_dir: str,
    source: BatchSource | DataFrame,
    run: Run,
    output_dir: str,
    *,
    strict: bool = True,
    history_table: str | None = None,
    table_mode: str = "append",
    id_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Score every row of a batch source or typed signups DataFrame, and return the predictions.

    Writes CSV to ``runs/run_id=<id>`` and ``latest``, and then ``metadata/<id>.json``. A rerun
    overwrites these and its rows in ``history_table``. An empty batch writes nothing. If ``strict``
    is false, unavailable features are treated as missing values. Absent confirmation columns
    always default to unconfirmed. The metadata lists both under ``assumed_features``.
    """
    started_at = datetime.now(UTC)
    bundle = ModelBundle.load(spark, bundle_dir)
    is_batch_source = isinstance(source, BatchSource)
    batch = (
        source.ingest(spark)
        if is_batch_source
        else source.withColumn("bad_values", F.lit(0))
    )
    passthrough_cols = [
        name
        for name in dict.fromkeys([*id_columns, "signup_date"])
        if name in batch.columns
    ]
    scored = materialise(bundle.score(batch, [*passthrough_cols, "bad_values"], strict))
    predictions = _format_predictions(scored, passthrough_cols, bundle, run)
    n_rows, n_bad_values = scored.agg(F.count("*"), F.sum("bad_values")).first()
    if n_rows == 0:
        log.warning("run %s has no lines to score", run.run_id)
        return predictions

    if history_table:
        write_run(predictions, history_table, run.run_id, table_mode)
    tasks = [
        lambda: run_summaries(predictions, bundle.first_tx.class_names).first(),
        partial(publish_runs, predictions, f"{output_dir}/runs"),
        partial(csv_writer(predictions).save, f"{output_dir}/latest"),
    ]
    summary, *_ = in_parallel(spark, tasks)
    finished_at = datetime.now(UTC)
    metadata = {
        **asdict(run),
        "started_at": started_at,
        "finished_at": finished_at,
        "duration_seconds": (finished_at - started_at).total_seconds(),
        "bundle": bundle_dir,
        "source": asdict(source) if is_batch_source else {"format": "dataframe"},
        "versions": {"firstuse": __version__, "spark": spark.version},
        "n_features": len(bundle.matrix.feature_names),
        "assumed_features": get_missing_feature_defaults(batch),
        "n_lines": n_rows,
        "n_bad_values": n_bad_values,
        **summary.asDict(),
    }
    write_document(spark, f"{output_dir}/metadata/{run.run_id}.json", metadata)
    return predictions


def _format_predictions(
    scored: DataFrame, passthrough_cols: Sequence[str], bundle: ModelBundle, run: Run
) -> DataFrame:
    """Select the output columns. Consumers expect each probability as both ``p_...`` and ``score_...``."""
    class_names = bundle.first_tx.class_names
    aliases = zip(
        class_columns("score", class_names), class_columns("p_tx", class_names)
    )
    return scored.select(
        *passthrough_cols,
        F.col("score_w30").alias("p_activation_30d"),
        *[F.col(score_col).alias(alias) for score_col, alias in aliases],
        *bundle.prediction_columns,
        F.lit(run.run_id).alias("run_id"),
        F.lit(run.artifact_version).alias("artifact_version"),
        F.lit(run.scored_at).alias("scored_at_utc"),
    )
