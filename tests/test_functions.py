"""Test column expressions on edge cases. The malformed text inputs are synthetic."""

import sys
import unicodedata
from datetime import date, datetime

from pyspark.sql import functions as F

from firstuse.cohort.rules import activation_channel
from firstuse.config import LOCAL_ZONE
from firstuse.functions.calendar import is_holiday, payday_proximity_flags
from firstuse.functions.horizons import DISJOINT_HORIZONS
from firstuse.functions.localtime import local_date, add_days, local_time_to_instant
from firstuse.functions.parsing import parse_date, parse_instant
from firstuse.functions.scores import class_columns, argmax_class
from firstuse.functions.text import plain_letters
from tests.brute_force import clean_state
from tests.builders import make_dataframe, collect_records, utc


def assert_maps(spark, expression, data_type: str, cases: dict) -> None:
    df = make_dataframe(spark, [(value,) for value in cases], f"x {data_type}")
    results = collect_records(df.withColumn("y", expression(F.col("x"))))
    assert {row["x"]: row["y"] for row in results} == cases


def days_where(spark, condition, start_date: str, end_date: str) -> list[str]:
    days = spark.sql(
        f"SELECT explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS day"
    )
    return sorted(
        f"{day:%m-%d}" for (day,) in days.filter(condition(F.col("day"))).collect()
    )


def test_plain_letters_matches_reference_for_all_decomposable_characters(spark):
    characters = "".join(
        filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1)))
    )
    texts = [characters[start : start + 7] for start in range(0, len(characters), 7)]
    texts += [
        None,
        "",
        "  san\u00a0 luis-potosí\t",
        "Me\u0301xico",
        "ﬁ\n😀ß",
        "é " * 5_000 + "z",
    ]
    assert_maps(
        spark, plain_letters, "string", {text: clean_state(text) for text in texts}
    )


def test_holiday_rules_apply_across_years(spark):
    assert days_where(spark, is_holiday, "2030-01-01", "2030-12-31") == [
        *("01-01", "02-04", "03-18", "05-01", "09-16", "10-01", "11-18", "12-25")
    ]
    assert "10-01" not in days_where(spark, is_holiday, "2018-01-01", "2023-12-31")


def test_payday_flags_do_not_cross_month_boundaries(spark):
    def get_days_near(payday):
        return days_where(
            spark,
            lambda day: payday_proximity_flags(day)[payday],
            "2024-01-31",
            "2024-02-29",
        )

    assert get_days_near("1st") == ["02-01", "02-02", "02-03", "02-04"]
    assert get_days_near("eom") == ["01-31", "02-26", "02-27", "02-28", "02-29"]


def test_local_days_start_at_local_midnight(spark):
    cases = {
        utc("2025-03-01 05:59:59.999999"): date(2025, 2, 28),
        utc("2025-03-01 06:00:00"): date(2025, 3, 1),
        utc("1969-12-31 05:59:59.5"): date(1969, 12, 30),
        None: None,
    }
    assert_maps(
        spark, lambda instant: local_date(instant, LOCAL_ZONE), "timestamp", cases
    )


def test_dst_transitions_use_the_earlier_offset(spark):
    cases = {
        datetime(2022, 4, 3, 2, 30): utc("2022-04-03 08:30"),
        datetime(2022, 10, 30, 1, 30, 0, 7): utc("2022-10-30 06:30:00.000007"),
    }
    assert_maps(
        spark,
        lambda local_ts: local_time_to_instant(local_ts, LOCAL_ZONE),
        "timestamp_ntz",
        cases,
    )


def test_add_days_uses_24_hour_days_across_session_dst_transition(spark):
    cases = {utc("2024-04-05 00:00"): utc("2024-04-12 00:00")}
    assert_maps(spark, lambda instant: add_days(instant, F.lit(7)), "timestamp", cases)


def test_parse_date_is_strict(spark):
    invalid = [
        "2025-02-29",
        "2025-1-01",
        "2025-01-01 ",
        "2025-01-01\n",
        "0000-01-01",
        "２０２５-01-01",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert_maps(spark, parse_date, "string", cases)


def test_parse_instant_is_strict(spark):
    invalid = [
        "10:00",
        "24:00:00",
        "10:00:60",
        "10:00:00Z",
        "10:00:00.5",
        "10:00:00+05:60",
    ]
    cases = {
        "2025-01-01 10:00:00": utc("2025-01-01 10:00"),
        "2025-01-01 22:00:00-06:00": utc("2025-01-02 04:00"),
        "2025-01-01 00:10:00+00:30": utc("2024-12-31 23:40"),
        "2025-02-30 10:00:00": None,
        **{f"2025-01-01 {time}": None for time in invalid},
    }
    assert_maps(spark, parse_instant, "string", cases)


def test_horizon_upper_bounds_are_inclusive(spark):
    def get_horizon_position(hours):
        labels = [horizon.label_by_hours(hours) for horizon in DISJOINT_HORIZONS]
        return F.array_position(F.array(*labels), 1)

    cases = {
        None: 0,
        -0.1: 0,
        0.0: 1,
        1.0: 1,
        1.001: 2,
        24.0: 2,
        168.0: 3,
        720.0: 4,
        720.1: 0,
    }
    assert_maps(spark, get_horizon_position, "double", cases)


def test_activation_channel_uses_first_matching_rule(spark):
    cases = {
        "CASH_IN_AT_STORE_QR": "QR",
        "P2P_TRANSFER_TARGET_CARD": "P2P",
        "TRANSFER_TO_CARD": "SPEI/Transfer",
        "card_purchase": "Other",
        None: "Other",
    }
    assert_maps(spark, activation_channel, "string", cases)


def test_argmax_breaks_ties_by_lowest_class_and_is_null_for_invalid_scores(spark):
    scores = [
        (0.2, 0.4, 0.4),
        (0.9, None, 0.1),
        (0.9, float("nan"), 0.1),
        (1.1, 0.0, 0.0),
    ]
    df = make_dataframe(spark, scores, "a double, b double, c double")
    assert [row[0] for row in df.select(argmax_class("abc")).collect()] == [
        1,
        None,
        None,
        None,
    ]


def test_class_columns_sanitises_class_names():
    assert class_columns("p", ["Cash_In", "SPEI / Bank!"]) == [
        "p_cash_in",
        "p_spei_bank",
    ]
