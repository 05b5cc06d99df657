"""Training the activation and first-transaction models, and saving them as a bundle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.cohort.rules import with_true_class
from firstuse.config import TrainingConfig
from firstuse.evaluation.comparison import compute_fold_metrics
from firstuse.evaluation.decisions import confusion_matrix
from firstuse.evaluation.ranking import compute_metric_suite
from firstuse.functions.scores import class_columns, argmax_class
from firstuse.models.boosting import FoldEnsemble
from firstuse.models.bundle import ModelBundle
from firstuse.models.classes import ClassModel
from firstuse.models.examples import Examples, labelled_users
from firstuse.models.vectors import PACKED
from firstuse.operators.splits import TimeSplit
from firstuse.operators.weights import ClassSizes
from firstuse.session import in_parallel
from firstuse.sources.batches import require_columns
from firstuse.sources.csv_files import csv_writer
from firstuse.sources.files import is_complete, write_document
from firstuse.sources.scratch import materialise
from firstuse.sources.sinks import materialize_parquet, write_json

_FOLD_REPORT_SCHEMA = """
    fold int, n_train bigint, n_val bigint, positives bigint, n_embargoed bigint, ap double,
    auc double, brier double, ap_mean double, ap_std double, auc_mean double, auc_std double,
    brier_mean double, brier_std double"""


def _label_and_split_users(
    signups: DataFrame, rules: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, TimeSplit]:
    users = require_columns(labelled_users(signups, config.label), ["first_tx_type"])
    n_classes = len(config.class_names)
    split = TimeSplit.of(users, config.holdout_days)
    return (
        with_true_class(users, rules, config.class_rule_set, n_classes, "label"),
        split,
    )


def train_models(
    signups: DataFrame,
    state_spellings: DataFrame,
    rules: DataFrame,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit both models on pre-holdout users, and return scores for all labelled users.

    Writes ``predictions``, the ``oof`` scores, and the ``splits``, ``metrics``, ``folds`` and
    ``first_tx_confusion`` reports, then saves the ``bundle`` last. Raises ``FileExistsError`` if
    ``output_dir`` already contains a complete bundle.
    """
    spark = signups.sparkSession
    if is_complete(spark, f"{output_dir}/bundle"):
        raise FileExistsError(f"{output_dir} already holds a bundle")
    users, split = _label_and_split_users(signups, rules, config)
    examples = Examples.prepare(
        users, ~split.is_holdout, state_spellings, config, ["true_class"]
    )
    fit_tasks = [
        partial(FoldEnsemble.fit, examples.folds, config.boosting),
        partial(ClassModel.fit, examples.training, config.class_names, config.boosting),
    ]
    bundle = ModelBundle(config, examples.matrix, *in_parallel(spark, fit_tasks))
    scored = materialise(
        bundle.with_predictions(examples.rows).drop("features", PACKED)
    )
    scored = scored.withColumn("is_holdout", split.is_holdout)
    predictions = scored.selectExpr(
        "id AS user_id", "signup_date", *bundle.prediction_columns, "is_holdout"
    )

    oof = bundle.activation.out_of_fold(examples.folds).select(
        "id", "fold", "label", "score"
    )
    oof = materialize_parquet(oof, f"{output_dir}/oof")
    eval_scores = oof.union(
        scored.filter("is_holdout").select(*oof.columns)
    ).withColumn("split_name", F.expr("if(fold IS NULL, 'holdout', 'oof')"))
    holdout_predictions = scored.filter("is_holdout").withColumnRenamed(
        "tx_type_reco", "predicted_class"
    )
    reports = {
        "splits": lambda: split.summary(scored, "label"),
        "metrics": lambda: compute_metric_suite(
            eval_scores, ["split_name"], config.lift_pcts
        ),
        "folds": lambda: compute_fold_metrics(oof, scored),
        "first_tx_confusion": lambda: confusion_matrix(
            holdout_predictions, len(config.class_names)
        ),
    }
    write_tasks = [
        lambda name=name: write_json(reports[name](), f"{output_dir}/{name}")
        for name in reports
    ]
    in_parallel(
        spark,
        [
            *write_tasks,
            partial(csv_writer(predictions).save, f"{output_dir}/predictions"),
        ],
    )
    bundle.save(spark, f"{output_dir}/bundle")
    return predictions


def load_fold_metrics(spark: SparkSession, training_dir: str) -> DataFrame:
    """Read the ``folds`` report written by :func:`train_models`."""
    return spark.read.schema(_FOLD_REPORT_SCHEMA).json(f"{training_dir}/folds")


def train_first_tx_model(
    signups: DataFrame,
    state_spellings: DataFrame,
    rules: DataFrame,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
    prefix: str = "score",
) -> DataFrame:
    """Fit only the first-transaction model, and return every labelled user's class probabilities.

    Writes the ``model``, the training ``class_shares`` and the holdout ``confusion`` matrix.
    The result is evaluated lazily, so a caller that filters it only scores the matching rows.
    """
    spark = signups.sparkSession
    users, split = _label_and_split_users(signups, rules, config)
    examples = Examples.prepare(
        users,
        ~split.is_holdout,
        state_spellings,
        config,
        ["true_class"],
        with_folds=False,
    )
    model = ClassModel.fit(examples.training, config.class_names, config.boosting)
    probability_cols = class_columns(prefix, config.class_names)
    predictions = model.with_probabilities(examples.rows, prefix).select(
        F.col("id").alias("user_id"),
        split.is_holdout.alias("is_holdout"),
        "true_class",
        argmax_class(probability_cols).alias("predicted_class"),
        *probability_cols,
    )
    labelled = predictions.filter("true_class IS NOT NULL")
    sizes = ClassSizes.of(labelled.filter("NOT is_holdout"), "true_class")
    shares = {
        config.class_names[index]: count / sizes.total
        for index, count in sizes.rows.items()
    }
    write_document(spark, f"{output_dir}/class_shares.json", shares)
    confusion = confusion_matrix(
        materialise(labelled.filter("is_holdout")), len(config.class_names)
    )
    write_tasks = [
        partial(write_json, confusion, f"{output_dir}/confusion"),
        partial(model.save, spark, f"{output_dir}/model"),
    ]
    in_parallel(spark, write_tasks)
    return predictions
