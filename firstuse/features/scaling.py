"""Scalers and imputers, fitted once with exact statistics and applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firstuse.operators.quantiles import QUARTILES, column_quartiles

# Features with at most this many distinct values are treated as categorical and are not scaled.
MAX_CATEGORICAL_CARDINALITY = 10

SKETCH_LOG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def profile_features_exact(df: DataFrame, features: Sequence[str]) -> dict[str, Row]:
    """Compute ``n_distinct``, ``p25``, ``p50`` and ``p75`` for each feature that is not all null."""
    profiles = {
        row.column_name: row for row in column_quartiles(df, features).collect()
    }
    return {name: profiles[name] for name in features if name in profiles}


def profile_features_approx(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, distinct count and quartiles from sketches, without a shuffle.

    The distinct count is exact below 16,384 values, so ``needs_scaling`` is exact too.
    """
    sketches = [F.expr(f"""struct(
            '{name}' AS feature,
            count({name}) AS n,
            theta_sketch_estimate(theta_sketch_agg(double({name}), {SKETCH_LOG_ENTRIES}))
                AS n_distinct,
            percentile_approx(double({name}), array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})
                AS quartiles)""") for name in features]
    return (
        df.agg(F.array(*sketches).alias("features"))
        .select(F.inline("features"))
        .selectExpr(
            "feature",
            "n",
            "n_distinct",
            f"n_distinct > {MAX_CATEGORICAL_CARDINALITY} AS needs_scaling",
            *[f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)],
        )
    )


@dataclass(frozen=True)
class RobustScaler:
    """Centres non-categorical features on the median and scales by the interquartile range (IQR).

    ``medians`` covers every fitted feature that was not all null; ``ranges`` only the scaled ones.
    """

    medians: dict[str, float]
    ranges: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        max_code_values: int = MAX_CATEGORICAL_CARDINALITY,
    ) -> "RobustScaler":
        """Select the features to scale and fit medians and IQRs; a zero IQR is replaced with 1."""
        profiles = profile_features_exact(df, features)
        return cls(
            medians={name: profile.p50 for name, profile in profiles.items()},
            ranges={
                name: profile.p75 - profile.p25 or 1.0
                for name, profile in profiles.items()
                if profile.n_distinct > max_code_values
            },
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted features present in ``df``, preserving nulls."""
        return df.withColumns(
            {
                name: (F.col(name) - self.medians[name]) / iqr
                for name, iqr in self.ranges.items()
                if name in df.columns
            }
        )


@dataclass(frozen=True)
class Standardiser:
    """Imputes nulls with the median, then standardises by the imputed values' mean and stddev."""

    medians: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Standardiser":
        """Fit each feature's median, mean and standard deviation, skipping all-null features."""
        medians = {
            name: profile.p50
            for name, profile in profile_features_exact(df, features).items()
        }
        if not medians:
            return cls({}, {}, {})
        imputed_cols = [
            F.coalesce(name, F.lit(median)) for name, median in medians.items()
        ]
        means, stddevs = df.agg(
            F.array(*map(F.avg, imputed_cols)),
            F.array(*map(F.stddev_pop, imputed_cols)),
        ).first()
        scales = [stddev or 1.0 for stddev in stddevs]
        return cls(medians, dict(zip(medians, means)), dict(zip(medians, scales)))

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``was_missing``, ``imputed`` and ``standardised`` per key and fitted ``feature``."""
        structs = []
        for name, median in self.medians.items():
            imputed = F.coalesce(name, F.lit(median))
            standardised = (imputed - self.means[name]) / self.deviations[name]
            structs.append(
                F.struct(F.lit(name), F.col(name).isNull(), imputed, standardised)
            )
        fields = (
            "feature string, was_missing boolean, imputed double, standardised double"
        )
        return df.select(
            key, F.inline(F.array(*structs).cast(f"array<struct<{fields}>>"))
        )
