"""The activation model's feature matrix, built the same way for training and for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.config import LOCAL_ZONE
from firstuse.features.alignment import align_features
from firstuse.features.leakage import check_features
from firstuse.features.scaling import RobustScaler
from firstuse.features.signup import calendar_features, profile_features
from firstuse.features.states import OTHER_STATE, StateSpellings
from firstuse.sources.batches import require_columns

NUMERIC_FEATURES = (
    "phn_confir",
    "email_confir",
    "has_loyalty",
    "gender_bin",
    "user_type_tri",
    "channel_detail_code",
    "birth_bucket",
    "age_years",
    "signup_dow",
    "signup_week",
    "signup_month",
    "signup_daypart",
    "is_holiday_mx",
    "near_payday_any",
    "near_payday_1st",
    "near_payday_15",
    "near_payday_eom",
    "card_linked_before_signup",
    "card_linked_lag_days",
)

# Maps features to the optional source columns they are derived from.
_OPTIONAL_SOURCES = {
    "phn_confir": "phone_conf_ts",
    "email_confir": "email_conf_ts",
    "has_loyalty": "has_loyalty",
    "card_linked_before_signup": "card_linked_date",
    "card_linked_lag_days": "card_linked_date",
}
# If a source does not record confirmations, treat its users as unconfirmed at signup.
_ZERO_DEFAULT_FEATURES = ("phn_confir", "email_confir")


def get_missing_feature_defaults(signups: DataFrame) -> dict[str, int | None]:
    """Return the default value of each feature whose source column is missing from ``signups``."""
    return {
        name: 0 if name in _ZERO_DEFAULT_FEATURES else None
        for name, source in _OPTIONAL_SOURCES.items()
        if source not in signups.columns
    }


def with_raw_features(
    signups: DataFrame, states: StateSpellings, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add ``state_abbr`` and the unscaled numeric features that can be derived from ``signups``."""
    features = {
        **profile_features(states),
        **calendar_features(zone),
        "has_loyalty": F.coalesce("has_loyalty", F.lit(0)),
        "state_abbr": states.code(F.col("state_name")),
    }
    for name, default in get_missing_feature_defaults(signups).items():
        if default is None:
            del features[name]
        else:
            features[name] = F.lit(default)
    return require_columns(signups).withColumns(features)


@dataclass(frozen=True)
class FeatureMatrix:
    """Preprocessing state fitted on training data and used to transform signups into features."""

    feature_names: list[str]
    vocabulary: list[str]
    scaler: RobustScaler
    states: StateSpellings
    zone: str = LOCAL_ZONE

    def __post_init__(self) -> None:
        check_features(self.feature_names)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spellings_df: DataFrame,
        zone: str = LOCAL_ZONE,
        scale: bool = True,
    ) -> "FeatureMatrix":
        """Fit the state vocabulary and, if ``scale`` is true, the scaler."""
        states = StateSpellings.from_table(spellings_df)
        raw_df = with_raw_features(train_df, states, zone)
        scaler = (
            RobustScaler.fit(raw_df, NUMERIC_FEATURES)
            if scale
            else RobustScaler({}, {})
        )
        codes = (
            train_df.select("state_name")
            .distinct()
            .select(states.code(F.col("state_name")))
        )
        vocabulary = sorted(code for (code,) in codes.distinct().collect())
        vocabulary += [OTHER_STATE] * (OTHER_STATE not in vocabulary)
        feature_names = [*NUMERIC_FEATURES, *(f"state_{code}" for code in vocabulary)]
        return cls(feature_names, vocabulary, scaler, states, zone)

    @classmethod
    def from_dict(cls, values: dict) -> "FeatureMatrix":
        """Rebuild the fitted state from parsed JSON."""
        scaler = RobustScaler(**values["scaler"])
        states = StateSpellings(**values["states"])
        return cls(**{**values, "scaler": scaler, "states": states})

    @property
    def state_flags(self) -> list[str]:
        """Names of the one-hot state features, in vocabulary order."""
        return [f"state_{code}" for code in self.vocabulary]

    @property
    def state_places(self) -> range:
        """Indices of the one-hot state features, which come last."""
        return range(
            len(self.feature_names) - len(self.vocabulary), len(self.feature_names)
        )

    def transform(
        self, signups: DataFrame, keep: Sequence[str], strict: bool = True
    ) -> DataFrame:
        """Return the ``keep`` columns, which may include ``state_abbr``, followed by the features.

        This is a stateless projection, so it also works on streaming DataFrames.
        """
        state = F.col("state_abbr")
        one_hot_cols = {
            name: state == code for name, code in zip(self.state_flags, self.vocabulary)
        }
        raw_df = with_raw_features(signups, self.states, self.zone).withColumns(
            one_hot_cols
        )
        return align_features(
            self.scaler.transform(raw_df), self.feature_names, keep, strict
        ).rows
