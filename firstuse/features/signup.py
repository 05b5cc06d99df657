"""User profile and calendar features as of signup time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstuse.config import LOCAL_ZONE
from firstuse.features.states import StateSpellings
from firstuse.functions.calendar import is_holiday, payday_proximity_flags
from firstuse.functions.literals import map_lookup
from firstuse.functions.localtime import (
    local_date,
    local_hour,
    utc_midnight,
    whole_days_since,
)
from firstuse.functions.numbers import flag

# Numeric encodings of the catalogue values supported by the models.
GENDER_CODES = {"male": 0, "female": 1}
USER_TYPE_CODES = {"HYBRID": 0, "DIGITAL": 1, "ANALOG": 2}
CHANNEL_CODES = {
    "ORGANIC": 0,
    "COLLABORATOR": 1,
    "POS": 2,
    "LOYALTY": 3,
    "DIGITAL_ORGANIC": 4,
    "DIGITAL": 5,
}

DAYS_PER_YEAR = 365.25


def gender_bin() -> Column:
    """Encode gender as 1 for female, 0 for male and null otherwise."""
    return map_lookup("gender", GENDER_CODES)


def age_years() -> Column:
    """Return age at signup. Negative and implausible ages are kept, as they can be informative."""
    return whole_days_since("birth_date", "signup_ts") / DAYS_PER_YEAR


def profile_features(states: StateSpellings) -> dict[str, Column]:
    """Build category codes, birth region, age, and features of events strictly before signup."""
    signup_ts = F.col("signup_ts")
    linked_before_signup = utc_midnight("card_linked_date") < signup_ts
    return {
        "gender_bin": gender_bin(),
        "user_type_tri": map_lookup("user_type", USER_TYPE_CODES),
        "channel_detail_code": map_lookup("channel_detail", CHANNEL_CODES),
        "birth_bucket": states.region(F.col("birth_state")),
        "age_years": age_years(),
        "phn_confir": flag(F.col("phone_conf_ts") < signup_ts),
        "email_confir": flag(F.col("email_conf_ts") < signup_ts),
        "card_linked_before_signup": flag(linked_before_signup),
        "card_linked_lag_days": F.when(
            linked_before_signup, whole_days_since("card_linked_date", signup_ts)
        ),
    }


def day_features(day: Column) -> dict[str, Column]:
    """Build day of week (Monday = 0), ISO week and month features."""
    return {
        "signup_dow": F.weekday(day),
        "signup_week": F.weekofyear(day),
        "signup_month": F.month(day),
    }


def calendar_features(zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """Build local weekday, week, month and daypart features, plus holiday and payday flags.

    A feature is null when its source timestamp or date is null.
    """
    day = local_date("signup_ts", zone)
    hour = local_hour("signup_ts", zone)
    near_payday = payday_proximity_flags(day)
    signup_date = F.col("signup_date")
    daypart = (
        F.when(hour.between(5, 11), 0)
        .when(hour.between(12, 17), 1)
        .when(hour.isNotNull(), 2)
    )
    return {
        **day_features(day),
        "signup_daypart": daypart,
        "is_holiday_mx": F.when(signup_date.isNotNull(), flag(is_holiday(signup_date))),
        "near_payday_any": (
            near_payday["1st"] | near_payday["15"] | near_payday["eom"]
        ).cast("int"),
        **{
            f"near_payday_{payday}": is_near.cast("int")
            for payday, is_near in near_payday.items()
        },
    }
