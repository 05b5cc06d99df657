"""Jobs that train the activation model for evaluation."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstuse.config import CampaignConfig, TrainingConfig
from firstuse.evaluation.calibration import (
    compute_histograms,
    quantile_calibration_curve,
    uniform_calibration_curve,
)
from firstuse.evaluation.comparison import drop_pct
from firstuse.evaluation.decisions import classification_report, confusion_matrix
from firstuse.evaluation.drift import drift_between_halves
from firstuse.evaluation.fairness import (
    compute_group_rates,
    protected_attributes,
    with_parity_gaps,
)
from firstuse.evaluation.profit import (
    get_best_threshold_pct,
    is_contacted,
    sweep_profit_thresholds,
    compute_profit_by_split,
)
from firstuse.evaluation.ranking import RANKING_ORDER, compute_metric_suite
from firstuse.features.leakage import (
    check_features,
    screen_label_correlations,
    post_outcome_features,
)
from firstuse.models.boosting import CalibratedBooster, FoldEnsemble
from firstuse.models.examples import Examples, feature_array, labelled_users
from firstuse.models.importance import permutation_importances
from firstuse.models.vectors import (
    PACKED,
    packed_flags,
    with_one_hot_metadata,
    with_unpacked_features,
)
from firstuse.operators.grouping import with_overall
from firstuse.operators.ordering import find_head
from firstuse.operators.splits import TimeSplit
from firstuse.operators.weights import ClassSizes
from firstuse.session import in_parallel
from firstuse.sources.scratch import materialise
from firstuse.sources.sinks import materialize_parquet, write_reports

OUTCOME_NAMES = ("not_activated", "activated")
AUDIT_BUDGET_PCT = 10


def run_final_evaluation(
    signups: DataFrame,
    state_spellings: DataFrame,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
    campaign: CampaignConfig = CampaignConfig(),
) -> DataFrame:
    """Fit on the training period, tune the threshold on validation, and evaluate on held-out test.

    Returns the ``comparison`` of the three splits. Also writes the per-user ``scores``, the
    ``profit_sweep``, and the test split's calibration, confusion matrix and classification report.
    """
    users = labelled_users(signups, config.label)
    period = TimeSplit.of(users, config.holdout_days).period
    examples = Examples.prepare(users, period == "train", state_spellings, config)
    split_name = F.when(period == "train", "train_oof").otherwise(period)
    scores = materialize_parquet(
        _unseen_scores(examples, config, split_name), f"{output_dir}/scores"
    )

    sweep = materialise(
        sweep_profit_thresholds(scores.filter("split_name = 'validation'"), campaign)
    )
    threshold_pct = get_best_threshold_pct(sweep)
    metrics = compute_metric_suite(scores, ["split_name"], [10]).drop("recall_10")
    profits = compute_profit_by_split(
        scores, ("train_oof", "validation", "test"), threshold_pct, campaign
    )
    training_ap = F.expr("max(if(split_name = 'train_oof', ap, NULL))").over(
        Window.partitionBy()
    )
    comparison = materialise(
        metrics.join(profits, "split_name")
        .select(*metrics.columns, "threshold_pct", "contacted", "tp", "profit")
        .withColumn("ap_drop_pct", drop_pct(training_ap, F.col("ap")))
    )
    test_scores = scores.filter("split_name = 'test'").withColumns(
        {
            "true_class": F.col("label"),
            "predicted_class": is_contacted(threshold_pct).cast("int"),
        }
    )
    reports = {
        "comparison": lambda: comparison,
        "profit_sweep": lambda: sweep,
        "test_calibration": lambda: uniform_calibration_curve(test_scores),
        "test_confusion": lambda: confusion_matrix(test_scores, len(OUTCOME_NAMES)),
        "test_class_report": lambda: classification_report(test_scores, OUTCOME_NAMES),
    }
    write_reports(signups.sparkSession, reports, output_dir)
    return comparison


def _unseen_scores(
    examples: Examples, config: TrainingConfig, split_name: Column
) -> DataFrame:
    """Fit the ensemble and return out-of-fold scores, plus ensemble scores for rows in no fold."""
    model = FoldEnsemble.fit(examples.folds, config.boosting)
    held_out_scores = model.with_scores(examples.rows.filter("fold IS NULL"))
    scored = model.out_of_fold(examples.folds).union(held_out_scores)
    return scored.select("id", split_name.alias("split_name"), "label", "score")


def run_out_of_fold_audit(
    signups: DataFrame,
    state_spellings: DataFrame,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Compute and audit out-of-fold scores for the full history.

    Returns each user's ``fold``, ``score`` (null in fold 0) and a ``selected`` flag for a campaign
    targeting the top decile. Writes ``metrics``, ``reliability``, ``fairness`` and ``drift``.
    """
    users = labelled_users(signups, config.label)
    group_cols = ["gender", "channel_detail", "state_abbr"]
    audit_config = replace(config, embargo_days=0, sample_pct=100)
    examples = Examples.prepare(
        users, F.lit(True), state_spellings, audit_config, group_cols, scale=False
    )
    model = FoldEnsemble.fit(examples.folds, config.boosting, ClassSizes.ratio_weight)
    history = materialise(
        model.out_of_fold(examples.folds)
        .unionByName(examples.rows.filter("fold = 0"), allowMissingColumns=True)
        .select("id", "signup_date", "fold", "label", *group_cols, "score")
    )
    scored = history.filter("fold > 0")
    budget_cutoff = find_head(scored, RANKING_ORDER, f"n * {AUDIT_BUDGET_PCT} div 100")
    by_fold = with_overall(
        scored.withColumn("fold", F.col("fold").cast("string")), "fold"
    )
    reports = {
        "metrics": lambda: compute_metric_suite(by_fold, ["fold"], config.lift_pcts),
        "reliability": lambda: quantile_calibration_curve(scored, 20),
        "fairness": lambda: with_parity_gaps(
            compute_group_rates(
                scored, budget_cutoff.includes, protected_attributes(scored)
            )
        ),
        "drift": lambda: drift_between_halves(scored),
    }
    write_reports(signups.sparkSession, reports, output_dir)
    return history.withColumn("selected", (F.col("fold") > 0) & budget_cutoff.includes)


def run_leakage_comparison(
    signups: DataFrame,
    state_spellings: DataFrame,
    extract_date: date,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return model metrics without (``clean``) and with (``leaky``) post-outcome features.

    Writes both variants' ``scores``, their ``holdout_histograms``, and the ``suspects``: features
    whose correlation with the label suggests target leakage.
    """
    spark = signups.sparkSession
    leaky_features = post_outcome_features(F.lit(extract_date))
    users = labelled_users(signups, config.label).withColumns(leaky_features)
    is_holdout = TimeSplit.of(users, config.holdout_days).is_holdout
    clean = Examples.prepare(
        users, ~is_holdout, state_spellings, config, list(leaky_features)
    )
    check_features(clean.matrix.feature_names)
    leaky_rows = clean.rows.withColumn(
        PACKED, F.concat(PACKED, feature_array(list(leaky_features)))
    )
    flags = packed_flags(clean.rows) + [0] * len(leaky_features)
    leaky = replace(clean, rows=with_unpacked_features(leaky_rows, flags))

    def score_variant(variant: str, examples: Examples) -> DataFrame:
        variant_scores = _unseen_scores(
            examples, config, F.when(is_holdout, "holdout").otherwise("oof")
        )
        return variant_scores.withColumn("variant", F.lit(variant))

    tasks = [
        partial(score_variant, "clean", clean),
        partial(score_variant, "leaky", leaky),
    ]
    scores = materialize_parquet(
        DataFrame.union(*in_parallel(spark, tasks)), f"{output_dir}/scores"
    )
    candidates = clean.matrix.transform(users, ["label", *leaky_features])
    feature_names = [*clean.matrix.feature_names, *leaky_features]
    reports = {
        "suspects": lambda: screen_label_correlations(
            candidates, feature_names, "label", len(feature_names)
        ).filter("is_suspect"),
        "holdout_histograms": lambda: compute_histograms(
            scores.filter("split_name = 'holdout'"), {"variant": (F.col("variant"), 50)}
        ),
    }
    write_reports(spark, reports, output_dir)
    return compute_metric_suite(scores, ["variant", "split_name"], [10]).drop(
        "recall_10"
    )


def compute_feature_importance(
    signups: DataFrame,
    state_spellings: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Compute permutation importances for the last fold's model on all rows in that fold."""
    users = labelled_users(signups, config.label)
    is_holdout = TimeSplit.of(users, config.holdout_days).is_holdout
    examples = Examples.prepare(users, ~is_holdout, state_spellings, config)
    # Permuting one state flag can give a row two states, so the flags cannot be treated as one-hot.
    examples = replace(examples, rows=with_one_hot_metadata(examples.rows, []))
    last_fold = examples.folds[-1]
    model = CalibratedBooster.fit(
        last_fold, config.boosting, ClassSizes.balanced_weight
    )
    fold_rows = examples.rows.filter(F.col("fold") == last_fold.number)
    feature_names = examples.matrix.feature_names
    return permutation_importances(
        model, fold_rows, feature_names, seed=config.boosting.seed
    )
