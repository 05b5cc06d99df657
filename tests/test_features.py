"""Test fitted features against pandas, plus leakage checks and feature alignment."""

import json
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from firstuse.features.alignment import align_features
from firstuse.features.leakage import (
    LeakageError,
    check_features,
    screen_label_correlations,
    get_usable_features,
)
from firstuse.features.matrix import NUMERIC_FEATURES, FeatureMatrix
from firstuse.features.scaling import (
    RobustScaler,
    Standardiser,
    profile_features_approx,
)
from firstuse.plans import features, features_sql
from firstuse.sources.batches import MissingColumnsError
from tests.brute_force import (
    clean_state,
    is_near_quantile,
    state_codes,
    load_labelled_users,
)
from tests.builders import make_dataframe, local, read_source_table
from tests.compare import assert_same_rows, run_sql


def test_state_codes(spark, awkward_dir):
    users = read_source_table(awkward_dir, "labelled_signups")
    names = users.state_name
    expected = zip(
        users.user_id, map(clean_state, names), state_codes(names, awkward_dir)
    )
    assert_same_rows(
        features.state_code_normalisation(spark, awkward_dir).collect(), expected
    )


def test_feature_matrix_is_fitted_on_training_rows_only(spark, awkward_dir):
    users = load_labelled_users(awkward_dir).fillna({"has_loyalty": 0})
    for statement in (
        features_sql.SIGNUP_PROFILE_FEATURES,
        features_sql.SIGNUP_CALENDAR_FEATURES,
    ):
        users = users.merge(run_sql(statement, awkward_dir).to_pandas(), on="user_id")
    users = users.assign(state=state_codes(users.state_name, awkward_dir)).set_index(
        "user_id"
    )
    training = users[~users.held_out]
    matrix = local(features.model_feature_matrix(spark, awkward_dir)).set_index(
        "user_id"
    )
    assert sorted(matrix.index) == sorted(users.index)
    matrix = matrix.loc[users.index]

    assert (matrix.is_holdout == users.held_out).all()
    for name in NUMERIC_FEATURES:
        expected = users[name].astype(float)
        if training[name].nunique() > 10:
            q1, median, q3 = training[name].quantile([0.25, 0.5, 0.75])
            expected = (expected - median) / (q3 - q1 or 1)
        np.testing.assert_allclose(matrix[name], expected, atol=1e-12, err_msg=name)
    one_hot = pd.get_dummies(users.state)[sorted(set(training.state))]
    assert (np.stack(matrix.state_flags) == one_hot.to_numpy()).all()


def test_feature_matrix_round_trips_json_and_encodes_unseen_states_as_zeros(tables):
    signups = tables["labelled_signups"]
    fitted = FeatureMatrix.fit(
        signups.where("state_name = 'Puebla'"), tables["state_spellings"]
    )
    assert fitted.vocabulary == ["PU", "OT"]
    reloaded = FeatureMatrix.from_dict(json.loads(json.dumps(asdict(fitted))))
    assert reloaded == fitted
    unseen_df = reloaded.transform(signups.where("state_name = 'Jalisco'"), [])
    assert set(unseen_df.select(*fitted.state_flags).collect()) == {(0.0, 0.0)}


@pytest.mark.parametrize(
    "name", ["user_id", "is_active", "y_w7", "Days_To_First", "a_tx_30d_sum"]
)
def test_check_features_rejects_outcomes_and_ids(name):
    with pytest.raises(LeakageError, match=name):
        check_features(["age_years", name])


def test_check_features_allows_similar_names_and_rejects_duplicates():
    check_features(["reactivation", "first_txt"])
    with pytest.raises(ValueError, match="more than once: age"):
        check_features(["age", "age"])


def test_usable_features_exclude_ids_outcomes_dates_and_all_null_columns(spark):
    schema = "user_id string, y_w0 int, age int, ok boolean, city string, day date, blank double"
    df = make_dataframe(
        spark, [("u", 1, 30, True, "x", pd.Timestamp(0).date(), None)], schema
    )
    assert get_usable_features(df) == (["age", "ok"], ["city"])


def test_constant_feature_has_null_correlation(spark):
    df = make_dataframe(
        spark, [(0.1, n % 2, n % 2) for n in range(9)], "flat double, twin int, y int"
    )
    correlations = screen_label_correlations(df, ["flat", "twin"], "y")
    assert_same_rows(
        correlations.collect(), [("twin", 1.0, True, 1), ("flat", None, False, 2)]
    )


def test_only_features_with_over_ten_distinct_values_are_scaled(spark):
    rows = [(n % 10, n if n <= 10 else 0, None) for n in range(100)]
    df = make_dataframe(spark, rows, "ten int, eleven int, blank int")
    assert RobustScaler.fit(df, df.columns).ranges == {"eleven": 1.0}
    profile_df = profile_features_approx(df, df.columns).select(
        "feature", "needs_scaling", "p50"
    )
    expected = [("ten", False, 4.0), ("eleven", True, 0.0), ("blank", False, None)]
    assert_same_rows(profile_df.collect(), expected)


def test_approx_scaler_statistics_are_within_tolerance(spark, awkward_dir):
    users = read_source_table(awkward_dir, "labelled_signups").dropna(
        subset="birth_date"
    )
    ages = np.array(
        [(row.signup_date - row.birth_date).days for row in users.itertuples()]
    )
    stats = (
        features.approx_scaler_fit(spark, awkward_dir)
        .where("feature = 'age_days'")
        .first()
    )
    assert (stats.n, stats.n_distinct) == (len(ages), len(set(ages)))
    for probability, value in ((0.25, stats.p25), (0.5, stats.p50), (0.75, stats.p75)):
        assert is_near_quantile(ages, value, probability)


def test_standardiser_applies_fitted_statistics_to_new_rows(spark):
    schema = "id int, flat int, blank int"
    fitted = Standardiser.fit(
        make_dataframe(spark, [(1, 5, None), (2, None, None)], schema),
        ["flat", "blank"],
    )
    result = fitted.transform(
        make_dataframe(spark, [(3, 7, 1), (4, None, 1)], schema), "id"
    )
    assert_same_rows(
        result.collect(), [(3, "flat", False, 7.0, 2.0), (4, "flat", True, 5.0, 0.0)]
    )


def test_alignment_raises_when_strict_and_otherwise_reports_mismatches(spark):
    df = make_dataframe(spark, [(1, True, "x")], "id int, b boolean, extra string")
    with pytest.raises(MissingColumnsError, match="a, c"):
        align_features(df, ["a", "b", "c"])
    aligned = align_features(df, ["a", "b"], ["id"], strict=False)
    assert (aligned.dropped, aligned.missing) == (["extra"], ["a"])
    assert aligned.rows.collect() == [(1, None, 1.0)]
