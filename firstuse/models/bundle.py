"""The artifacts needed for scoring, saved as one bundle and validated on load."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from firstuse.config import TrainingConfig
from firstuse.features.matrix import FeatureMatrix
from firstuse.functions.scores import class_columns, recommendation_columns
from firstuse.models.boosting import CalibratedBooster, FoldEnsemble
from firstuse.models.classes import ClassModel
from firstuse.models.examples import with_features
from firstuse.session import in_parallel
from firstuse.sources.files import (
    is_complete,
    mark_complete,
    read_document,
    write_document,
)


class BundleError(RuntimeError):
    """Raised when a saved bundle is incomplete and would produce incorrect scores."""


@dataclass(frozen=True)
class ModelBundle:
    """The fitted feature matrix, the activation model and the first-transaction model."""

    config: TrainingConfig
    matrix: FeatureMatrix
    activation: FoldEnsemble
    first_tx: ClassModel

    @property
    def prediction_columns(self) -> list[str]:
        """Names of the prediction columns, in output schema order."""
        class_score_cols = class_columns("score", self.first_tx.class_names)
        return ["score_w30", "tx_type_reco", "tx_type_reco_name", *class_score_cols]

    def with_predictions(self, examples: DataFrame) -> DataFrame:
        """Add the prediction columns to a DataFrame that already has ``features``."""
        scored_df = self.first_tx.with_probabilities(
            self.activation.with_scores(examples)
        )
        recommendation_cols = recommendation_columns(self.first_tx.class_names)
        return scored_df.withColumns(
            {"score_w30": scored_df["score"], **recommendation_cols}
        )

    def score(
        self, signups: DataFrame, keep_cols: Sequence[str], strict: bool = True
    ) -> DataFrame:
        """Score a batch or stream of typed signups, returning ``keep_cols`` and the predictions.

        Scoring involves no fitting or shuffling, so each row is scored independently.
        """
        examples = with_features(signups, self.matrix, keep_cols, strict)
        return self.with_predictions(examples).select(
            *keep_cols, *self.prediction_columns
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bundle. A complete bundle is never overwritten, as a job may be reading it."""
        if is_complete(spark, path):
            raise FileExistsError(f"{path} already holds a bundle")
        save_tasks = [
            partial(member.save, spark, _fold_folder(path, fold_number))
            for fold_number, member in enumerate(self.activation.members, start=1)
        ]
        in_parallel(
            spark, [*save_tasks, partial(self.first_tx.save, spark, f"{path}/first_tx")]
        )
        write_document(spark, f"{path}/features.json", asdict(self.matrix))
        write_document(spark, f"{path}/config.json", asdict(self.config))
        mark_complete(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        """Load a bundle, raising :class:`BundleError` if any fitted artifact is missing."""
        if not is_complete(spark, path):
            raise BundleError(f"{path} holds no finished bundle")
        try:
            config = TrainingConfig.from_dict(
                read_document(spark, f"{path}/config.json")
            )
            matrix = _load_feature_matrix(read_document(spark, f"{path}/features.json"))
            load_tasks = [
                partial(CalibratedBooster.load, spark, _fold_folder(path, fold_number))
                for fold_number in range(1, config.folds + 1)
            ]
            first_tx, *members = in_parallel(
                spark,
                [partial(ClassModel.load, spark, f"{path}/first_tx"), *load_tasks],
            )
        except (FileNotFoundError, AnalysisException) as error:
            raise BundleError(f"a part of the bundle is missing: {error}") from error
        return cls(config, matrix, FoldEnsemble(members), first_tx)


def _fold_folder(path: str, fold_number: int) -> str:
    return f"{path}/activation/fold-{fold_number}"


def _load_feature_matrix(metadata: dict) -> FeatureMatrix:
    missing = [
        key
        for key in ("feature_names", "vocabulary", "states")
        if not metadata.get(key)
    ]
    if not (metadata.get("scaler") or {}).get("medians"):
        missing.append("scaler")
    if missing:
        raise BundleError(f"the bundle's features have no {', '.join(missing)}")
    return FeatureMatrix.from_dict(metadata)
