"""Queries that derive, fit and audit features of the training extract."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.cohort.labels import labels_by_days
from firstuse.config import LABEL
from firstuse.evaluation.drift import compute_feature_drift
from firstuse.features.categories import CategoryEncoder
from firstuse.features.leakage import (
    audit_columns,
    screen_label_correlations,
    post_outcome_features,
)
from firstuse.features.matrix import NUMERIC_FEATURES, FeatureMatrix, with_raw_features
from firstuse.features.onboarding import context_features, progress_history
from firstuse.features.scaling import Standardiser, profile_features_approx
from firstuse.features.signup import (
    DAYS_PER_YEAR,
    calendar_features,
    gender_bin,
    profile_features,
)
from firstuse.features.state_rates import (
    local_signup_month,
    with_lagged_rate,
    with_matured_rate,
)
from firstuse.features.states import StateSpellings
from firstuse.functions.horizons import days_to_first
from firstuse.functions.text import plain_letters
from firstuse.operators.splits import TimeSplit
from firstuse.plans.inputs import EXTRACT_DATE, signups, signups_with_outcome
from firstuse.sources.batches import typed_batch
from firstuse.sources.files import write_document
from firstuse.sources.scratch import scratch_folder
from firstuse.sources.tables import Tables

MEASURED_FEATURES = ("age_years", "card_linked_lag_days")
CATEGORY_COLUMNS = (
    "gender",
    "user_type",
    "channel_detail",
    "state_name",
    "birth_state",
)


def _select_user_features(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Column]
) -> DataFrame:
    return (
        signups(spark, data_dir).withColumns(dict(columns)).select("user_id", *columns)
    )


def _states(spark: SparkSession, data_dir: str) -> StateSpellings:
    return StateSpellings.from_table(Tables(spark, data_dir)["state_spellings"])


def _age_days() -> Column:
    return F.datediff("signup_date", "birth_date")


def _card_linked_days_before_signup() -> Column:
    days = F.datediff("signup_date", "card_linked_date")
    return F.when(days >= 0, days)


def state_code_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each user's free-text state name and map it to a two-letter code."""
    state_name = F.col("state_name")
    state_code = _states(spark, data_dir).code(state_name, F.col("state_clean"))
    cleaned_df = signups(spark, data_dir).withColumn(
        "state_clean", plain_letters(state_name)
    )
    return cleaned_df.select("user_id", "state_clean", state_code.alias("state_abbr"))


def signup_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's category codes, birth region, age and steps completed before signup."""
    return _select_user_features(
        spark, data_dir, profile_features(_states(spark, data_dir))
    )


def signup_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signup's local date parts, daypart, and holiday and payday flags."""
    return _select_user_features(spark, data_dir, calendar_features())


def horizon_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signup's daypart, payday and promotion flags, age bucket and feature crosses."""
    return _select_user_features(spark, data_dir, context_features())


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's days to first transaction and a binary label per horizon."""
    return _select_user_features(
        spark, data_dir, {"days_to_first": days_to_first(), **labels_by_days()}
    )


def as_of_onboarding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's onboarding features as of 0, 1 and 7 days after signup."""
    return progress_history(signups(spark, data_dir))


def state_lagged_activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activation rate of the previous month's signups in each user's state."""
    month = local_signup_month().alias("signup_month")
    return with_lagged_rate(signups(spark, data_dir)).select(
        "user_id", month, "baseline", "basis"
    )


def state_matured_activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous month's state activation rate, using only labels final by signup date."""
    rates_df = with_matured_rate(signups(spark, data_dir))
    return rates_df.select("user_id", "baseline", "basis", "n_peers")


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activation feature matrix for all labelled users, fitting on pre-holdout rows."""
    users_df = signups_with_outcome(spark, data_dir)
    users_df = users_df.withColumn("is_holdout", TimeSplit.of(users_df).is_holdout)
    spellings_df = Tables(spark, data_dir)["state_spellings"]
    matrix = FeatureMatrix.fit(users_df.filter("NOT is_holdout"), spellings_df)
    write_document(
        spark, f"{scratch_folder(spark, 'features')}/features.json", asdict(matrix)
    )
    passthrough_cols = ["user_id", LABEL, "is_holdout"]
    flags = F.array(*matrix.state_flags).cast("array<int>").alias("state_flags")
    return matrix.transform(users_df, passthrough_cols).select(
        *passthrough_cols, *NUMERIC_FEATURES, flags
    )


def batch_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each profile feature between the training set and the scoring batch."""
    tables = Tables(spark, data_dir)
    users_df = signups_with_outcome(spark, data_dir)
    states = StateSpellings.from_table(tables["state_spellings"])
    train_df = with_raw_features(
        users_df.filter(~TimeSplit.of(users_df).is_holdout), states
    )
    batch_df = with_raw_features(typed_batch(tables["scoring_batch"]), states)
    categorical_cols = [
        name for name in profile_features(states) if name not in MEASURED_FEATURES
    ]
    return compute_feature_drift(
        train_df,
        batch_df,
        [*categorical_cols, "has_loyalty", "state_abbr"],
        MEASURED_FEATURES,
    )


def feature_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract column's non-null and distinct counts, and whether a model may use it."""
    return audit_columns(Tables(spark, data_dir).as_stored("labelled_signups"))


def label_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features by correlation with the label and flag likely target leakage."""
    zero_fill_features = {
        **post_outcome_features(F.lit(EXTRACT_DATE)),
        "has_loyalty": F.col("has_loyalty"),
    }
    del zero_fill_features["user_type_identifier"]
    nullable_features = {
        "gender_bin": gender_bin(),
        "age_years": _age_days() / DAYS_PER_YEAR,
        "card_lag_days": _card_linked_days_before_signup(),
    }
    users_df = signups_with_outcome(spark, data_dir).withColumns(
        {**zero_fill_features, **nullable_features}
    )
    return screen_label_correlations(
        users_df.fillna(0, list(zero_fill_features)),
        [*zero_fill_features, *nullable_features],
        LABEL,
    )


def numeric_impute_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardise three numeric features for each user."""
    features = {
        "account_level": F.col("account_level"),
        "age_days": _age_days(),
        "card_lag_days": F.datediff("card_linked_date", "signup_date"),
    }
    users_df = _select_user_features(spark, data_dir, features)
    standardiser = Standardiser.fit(users_df, list(features))
    write_document(
        spark, f"{scratch_folder(spark, 'numeric')}/fit.json", asdict(standardiser)
    )
    return standardiser.transform(users_df, "user_id")


def rare_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode five categorical columns as one-hot indices, pooling values under 1% frequency."""
    encoder = CategoryEncoder.fit(signups(spark, data_dir), CATEGORY_COLUMNS)
    encoder.save(scratch_folder(spark, "categories"))
    index_cols = {f"{column}_slot": encoder.slot(column) for column in CATEGORY_COLUMNS}
    return _select_user_features(spark, data_dir, index_cols)


def approx_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature scaling statistics in a single scan of the extract."""
    features = {
        "account_level": F.col("account_level"),
        "age_days": _age_days(),
        "signup_week": F.weekofyear("signup_date"),
        "card_lag_days": _card_linked_days_before_signup(),
    }
    return profile_features_approx(
        _select_user_features(spark, data_dir, features), list(features)
    )
