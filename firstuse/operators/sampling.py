"""Exact-size random samples and folds that are independent of file layout and row order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.config import SEED
from firstuse.operators.ordering import Head, find_head, rank_rows


def shuffle_order(key: str, seed: int | str = SEED) -> list[str]:
    """Return a pseudorandom sort order based on hashing a unique key; ``seed`` may name a column."""
    return [f"xxhash64({seed}, {key})", key]


def random_sample(df: DataFrame, key: str, size_expr: str, seed: int = SEED) -> Head:
    """Sample without replacement; ``size_expr`` is a SQL expression over the row count ``n``."""
    return find_head(df.select(key), shuffle_order(key, seed), size_expr)


def small_sample(
    df: DataFrame, key: str, sample_size: int, row_count: int, seed: int = SEED
) -> DataFrame:
    """Select the same rows as :func:`random_sample` in one scan, for samples that fit in one task.

    Of the ``row_count`` input rows, only those under a hash threshold are sorted, so the number of
    input splits does not matter. The threshold has a safety margin of ten standard deviations.
    """
    order_by = [F.expr(expression) for expression in shuffle_order(key, seed)]
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(row_count, 1)
    return (
        df.filter(order_by[0] / 2.0**64 + 0.5 <= fraction)
        .orderBy(*order_by)
        .limit(sample_size)
    )


def stratified_folds(
    df: DataFrame, key: str, stratum_col: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each row a random 0-based ``fold``, distributing every stratum evenly across folds."""
    ranked_df = rank_rows(df, [stratum_col, *shuffle_order(key, seed)])
    return ranked_df.select(*df.columns, F.expr(f"int(row_pos % {num_folds}) AS fold"))
