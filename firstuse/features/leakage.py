"""Checks for target leakage in feature columns."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, TimestampType

from firstuse.functions.horizons import HORIZONS
from firstuse.operators.grouping import to_long_format

ID_COLUMNS = frozenset(
    {"user_id", "loyalty_account_id", "account_id", "line_id", "score_id", "id"}
)

# Labels, and account state recorded after the outcome rather than at signup.
OUTCOME_COLUMNS = frozenset(
    {
        "label_activated_30d",
        "label_5tx_30d",
        *(horizon.label for horizon in HORIZONS),
        "is_active",
        "account_level",
        "user_type_identifier",
        "lifespan_days",
        "days_since_last",
        "phn_confir_d7",
        "email_confir_d7",
        "both_confir_d7",
    }
)
# A column is also an outcome if its name contains one of these as an underscore-delimited token.
OUTCOME_KEYWORDS = ("activation", "first_tx", "latest_tx", "tx_30d", "days_to_first")
_OUTCOME_NAME_PATTERN = re.compile(
    f"(?<![^_])({'|'.join(OUTCOME_KEYWORDS)})(?![^_])", re.IGNORECASE
)

LEAKAGE_CORRELATION_THRESHOLD = 0.5
# Sentinel for nulls, so the correlation screen also detects leakage through missingness.
SCREEN_FILL_VALUE = -999


class LeakageError(ValueError):
    """Raised when an outcome or id column is used as a feature."""


def get_exclusion_reason(name: str) -> str | None:
    """Return why a column is excluded as a feature (``id`` or ``leak``), or None if allowed."""
    if name in ID_COLUMNS:
        return "id"
    return (
        "leak"
        if name in OUTCOME_COLUMNS or _OUTCOME_NAME_PATTERN.search(name)
        else None
    )


def check_features(names: Sequence[str]) -> None:
    """Raise an error listing any features that are ids, outcomes or duplicates."""
    excluded = [name for name in names if get_exclusion_reason(name)]
    if excluded:
        raise LeakageError(
            f"outcome or id columns among the features: {', '.join(excluded)}"
        )
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"features listed more than once: {', '.join(duplicates)}")


def get_usable_features(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and string column names, excluding ids, outcomes and all-null columns."""
    allowed = [field for field in df.schema if not get_exclusion_reason(field.name)]
    counts = df.selectExpr(*[f"count(`{field.name}`)" for field in allowed]).first()
    populated = [field for field, count in zip(allowed, counts) if count]
    return (
        [
            field.name
            for field in populated
            if isinstance(field.dataType, NumericType | BooleanType)
        ],
        [field.name for field in populated if isinstance(field.dataType, StringType)],
    )


def audit_columns(df: DataFrame) -> DataFrame:
    """Report each column's non-null count, exact distinct count and eligibility as a feature.

    Values are cast to strings so that all columns share one narrow shuffle. Timestamps use epoch
    microseconds, because local time strings are ambiguous when daylight saving time ends.
    """
    string_exprs = {}
    for field in df.schema:
        value = df[f"`{field.name}`"]
        is_timestamp = isinstance(field.dataType, TimestampType)
        string_exprs[field.name] = (
            F.unix_micros(value) if is_timestamp else value
        ).cast("string")
    counts = (
        to_long_format(df, string_exprs, "column_name")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(F.sum("count").alias("n_filled"), F.count("*").alias("n_distinct"))
    )
    exclusion_reasons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(get_exclusion_reason(name)).cast("string").alias("objection"),
        )
        for name in df.columns
    ]
    return (
        df.sparkSession.tvf.inline(F.array(*exclusion_reasons))
        .join(counts, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "n_filled",
            "n_distinct",
            "coalesce(objection, if(n_filled = 0, 'empty', 'usable')) AS verdict",
        )
    )


def screen_label_correlations(
    df: DataFrame, features: Sequence[str], label_col: str, top_n: int = 15
) -> DataFrame:
    """Find the ``top_n`` features by absolute correlation with the label, in one pass.

    Constant features have a null correlation. Absolute values above 0.5 are flagged as likely leaks.
    """
    values = {
        name: F.expr(f"coalesce(double(`{name}`), {SCREEN_FILL_VALUE})")
        for name in features
    }
    stddev_product = F.sqrt(F.var_pop("value") * F.var_pop(label_col))
    abs_corr = F.abs("correlation")
    rank_window = Window.orderBy(abs_corr.desc_nulls_last(), "feature")
    return (
        to_long_format(df, values, "feature", keep=[label_col])
        .groupBy("feature")
        .agg(
            F.try_divide(F.covar_pop("value", label_col), stddev_product).alias(
                "correlation"
            )
        )
        .withColumn(
            "is_suspect",
            F.coalesce(abs_corr > LEAKAGE_CORRELATION_THRESHOLD, F.lit(False)),
        )
        .withColumn("corr_rank", F.row_number().over(rank_window))
        .filter(F.col("corr_rank") <= top_n)
    )


def post_outcome_features(extract_date: Column) -> dict[str, Column]:
    """Return leaky post-outcome features, used to measure the impact of target leakage."""
    return {
        "is_active": F.col("is_active").cast("int"),
        "account_level": F.col("account_level"),
        "user_type_identifier": F.col("user_type_identifier"),
        "lifespan_days": F.datediff("latest_tx_date", "activation_date_ever") + 1,
        "days_since_last": F.datediff(extract_date, "latest_tx_date"),
    }
