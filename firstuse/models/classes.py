"""Multiclass model that predicts the type of a user's first transaction."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.config import BoostingConfig
from firstuse.functions.scores import class_columns
from firstuse.models.boosting import Booster
from firstuse.operators.splits import TooFewRowsError
from firstuse.operators.weights import ClassSizes
from firstuse.session import in_parallel
from firstuse.sources.files import read_document, write_document


@dataclass(frozen=True)
class ClassModel:
    """A multiclass gradient-boosted tree classifier with balanced class weights.

    Spark's GBT is binary only, so classes are fitted one-vs-rest and the probabilities are
    normalised to sum to 1. Two classes need only one model, and a single class needs none.
    """

    class_names: list[str]
    present: list[int]
    boosters: dict[int, Booster]

    @classmethod
    def fit(
        cls, examples: DataFrame, class_names: Sequence[str], config: BoostingConfig
    ) -> "ClassModel":
        """Fit a model to predict ``true_class``, ignoring examples where it is null."""
        labelled_df = examples.filter("true_class IS NOT NULL")
        observed_classes = list(ClassSizes.of(labelled_df, "true_class").rows)
        if not observed_classes:
            raise TooFewRowsError(
                "no training user has a first transaction of a known class"
            )
        class_ids = _fitted_classes(observed_classes)
        binary_dfs = [
            labelled_df.withColumn("label", F.expr(f"int(true_class = {n})"))
            for n in class_ids
        ]
        boosters = Booster.fit_each(
            binary_dfs, config, ClassSizes.balanced_weight, "true_class"
        )
        return cls(list(class_names), observed_classes, dict(zip(class_ids, boosters)))

    def with_probabilities(self, df: DataFrame, prefix: str = "score") -> DataFrame:
        """Add a ``<prefix>_<class>`` probability per class. Classes unseen in training get 0."""
        temp_cols = {class_id: f"_class_{class_id}" for class_id in self.boosters}
        for class_id, booster in self.boosters.items():
            df = booster.with_probability(df, temp_cols[class_id])
        complement = f"({' - '.join(['1D', *temp_cols.values()])})"
        raw_scores = {
            class_id: temp_cols.get(class_id, complement) for class_id in self.present
        }
        total = " + ".join(raw_scores.values())
        probabilities = {
            column: F.expr(f"{raw_scores.get(class_id, '0D')} / ({total})")
            for class_id, column in enumerate(class_columns(prefix, self.class_names))
        }
        return df.withColumns(probabilities).drop(*temp_cols.values())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the boosters and class metadata."""
        save_tasks = [
            partial(booster.save, spark, f"{path}/class-{class_id}")
            for class_id, booster in self.boosters.items()
        ]
        in_parallel(spark, save_tasks)
        metadata = {"class_names": self.class_names, "present": self.present}
        write_document(spark, f"{path}/classes.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassModel":
        """Load a model written by :meth:`save`."""
        metadata = read_document(spark, f"{path}/classes.json")
        class_ids = _fitted_classes(metadata["present"])
        load_tasks = [
            partial(Booster.load, spark, f"{path}/class-{class_id}")
            for class_id in class_ids
        ]
        return cls(
            **metadata, boosters=dict(zip(class_ids, in_parallel(spark, load_tasks)))
        )


def _fitted_classes(observed_classes: list[int]) -> list[int]:
    return observed_classes if len(observed_classes) > 2 else observed_classes[1:]
