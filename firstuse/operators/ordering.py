"""Distributed row numbers and running totals over a total order, using range partitioning.

A plain ``Window.partitionBy(group).orderBy(...)`` processes each group in a single task. This module
splits large groups into ranges of similar size, runs the window within each range, and offsets the
results by the totals of the group's preceding ranges.

A row's range depends only on its values, so the assignment is stable across task retries. The
input is scanned several times: materialise it first if it is expensive or non-deterministic.

Sort orders, sizes and conditions are passed as SQL expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from firstuse.functions.literals import typed_literal
from firstuse.sources.scratch import materialise

RANGE = "_range"
KEEP_ALL_POSITIONS = "true"
RANGES_PER_PARTITION = 4
MAX_RANGES = 16_384
SAMPLED_KEYS_PER_RANGE = 32

# Session config key and default for the approximate minimum number of rows per range.
MIN_RANGE_ROWS_SETTING = "spark.firstuse.minRangeRows"
MIN_RANGE_ROWS = 2_000

_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def _sort_key(order_by: Sequence[str]) -> Column:
    fields = ", ".join(
        f"{expression} AS k{idx}" for idx, expression in enumerate(order_by)
    )
    return F.expr(f"struct({fields})")


def count_below(
    df: DataFrame, key: str, sorted_array_col: str, max_length: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of elements in ``sorted_array_col`` that are less than ``key``.

    Uses a binary search with one projection per step so that it runs in generated code. Arrays must
    be sorted ascending and have at most ``max_length`` elements. Do not filter on ``output_col``:
    predicate pushdown would inline every step into the next.
    """
    df = df.withColumn(output_col, F.lit(0))
    for step in (2**bit for bit in reversed(range(max_length.bit_length()))):
        is_below = f"try_element_at({sorted_array_col}, {output_col} + {step}) < {key}"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({is_below}, {step}, 0)")
        )
    return df


def _sample_range_boundaries(keys_df: DataFrame, count: int) -> list[str]:
    """Return evenly spaced keys from a bounded sample, as JSON strings in ascending key order."""
    conf = keys_df.sparkSession.conf
    num_ranges = min(
        math.ceil(count / int(conf.get(MIN_RANGE_ROWS_SETTING, str(MIN_RANGE_ROWS)))),
        RANGES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_RANGES,
    )
    if num_ranges <= 1:
        return []
    sample_size = num_ranges * SAMPLED_KEYS_PER_RANGE
    sample_df = (
        keys_df.sample(min(1.0, sample_size / count), seed=0)
        .orderBy("_key")
        .limit(2 * sample_size)
    )
    sample = [
        key for (key,) in sample_df.select(F.to_json("_key", _EXACT_JSON)).collect()
    ]
    boundaries = [
        sample[len(sample) * idx // num_ranges]
        for idx in range(1, num_ranges)
        if sample
    ]
    return list(dict.fromkeys(boundaries))


def with_ranges(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str], count: int | None = None
) -> tuple[DataFrame, int]:
    """Return the DataFrame with a ``RANGE`` ID column, and the maximum possible range ID.

    A group that contains no boundary is small and stays unsplit in range 0. Every other range
    belongs to one group, with IDs increasing along ``order_by``. Boundaries affect only load
    balancing. Pass the row ``count``, if known, to avoid a scan.
    """
    keyed_df = df.withColumn("_key", _sort_key([*by, *order_by]))
    boundaries = _sample_range_boundaries(
        keyed_df.select("_key"), df.count() if count is None else count
    )
    if not boundaries:
        return df.withColumn(RANGE, F.lit(0)), 0
    array_type = ArrayType(keyed_df.schema["_key"].dataType)
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), array_type, _EXACT_JSON
    )
    keyed_df = keyed_df.withColumn("_cuts", boundary_array)
    ranged_df = count_below(keyed_df, "_key", "_cuts", len(boundaries), RANGE)

    def matches_boundary_group(boundary_idx: str) -> str:
        conditions = [
            f"get(_cuts, {boundary_idx}).k{idx} <=> _key.k{idx}"
            for idx in range(len(by))
        ]
        return " AND ".join(
            [f"{boundary_idx} BETWEEN 0 AND {len(boundaries) - 1}", *conditions]
        )

    range_id = F.expr(
        f"""CASE WHEN {matches_boundary_group(RANGE)} THEN 2 * {RANGE} + 1
                                WHEN {matches_boundary_group(f"{RANGE} - 1")} THEN 2 * {RANGE} ELSE 0 END"""
    )
    return ranged_df.withColumn(RANGE, range_id).drop("_key", "_cuts"), 2 * len(
        boundaries
    )


def rank_rows(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    keep: str = KEEP_ALL_POSITIONS,
    count: int | None = None,
) -> DataFrame:
    """Assign row numbers within each ``by`` group, sorted by ``order_by``.

    ``order_by`` sorts ascending and must uniquely identify a row; negate a numeric column to sort
    it descending, as in ``["-score", "id"]``.

    Adds the 1-based ``row_pos``, the group size ``n``, and ``cum_<c>`` and ``total_<c>`` for each
    non-null integer column in ``sums``.

    ``keep`` is a predicate over ``first_pos``, ``row_pos``, ``n`` and the ``by`` columns that is true
    when the interval from ``first_pos`` to ``row_pos`` contains a requested position. It filters the
    result and prunes non-matching ranges before the shuffle and sort. ``count`` is the input row
    count, if known.
    """
    weighted_df = df.withColumn("ties", F.lit(1))
    return _accumulate(weighted_df, order_by, by, sums, keep, count=count).drop(
        "ties", "first_pos"
    )


def rank_values(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    keep: str = KEEP_ALL_POSITIONS,
    *,
    descending: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Rank like :func:`rank_rows`, but return one row per distinct value in each group.

    Each output row represents ``ties`` input rows at positions ``first_pos`` to ``row_pos`` and holds
    their ``sums``. Equal values are pre-aggregated before the shuffle. ``weight`` names a frequency
    weight column: the number of rows that each input row represents.

    When all positions are kept, the input is scanned only once, so an expensive input is fine.
    """
    weighted_df = df.selectExpr(*by, value_col, *sums, f"{weight or 1} AS ties")
    order_by = [f"-{value_col}" if descending else value_col]
    if keep != KEEP_ALL_POSITIONS:
        return _accumulate(weighted_df, order_by, by, sums, keep, merge_on=value_col)
    distinct_df = materialise(weighted_df.groupBy(*by, value_col).agg(*_totals(sums)))
    return _accumulate(distinct_df, order_by, by, sums, keep)


def _totals(sums: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in ("ties", *sums)]


def _accumulate(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    sums: Sequence[str],
    keep: str,
    merge_on: str | None = None,
    count: int | None = None,
) -> DataFrame:
    ranged_df, max_range_id = with_ranges(df, order_by, by, count)
    stats_rows = (
        range_totals(ranged_df, by, sums, keep).collect() if max_range_id else []
    )
    stats_by_id = {row[RANGE]: row for row in stats_rows if row[RANGE] > 0}
    range_stats = [stats_by_id.get(range_id) for range_id in range(max_range_id + 1)]

    if not all(row.wanted for row in stats_by_id.values()):
        # Exploding an empty array drops the row like a filter, but avoids predicate pushdown.
        keep_mask = typed_literal(
            [[1] * (not row or row.wanted) for row in range_stats], "array<array<int>>"
        )
        ranged_df = ranged_df.withColumn(
            "_pass", F.explode(F.get(keep_mask, RANGE))
        ).drop("_pass")
    if merge_on:
        ranged_df = ranged_df.groupBy(RANGE, *by, merge_on).agg(*_totals(sums))
    ranked_df = _with_running_totals(ranged_df, [RANGE, *by], order_by, sums)
    if stats_by_id:
        ranked_df = ranked_df.withColumns(_group_total_columns(range_stats, sums))
    return _with_first_pos(ranked_df).drop(RANGE).filter(keep)


def range_totals(
    ranged_df: DataFrame, by: Sequence[str], sums: Sequence[str], keep: str
) -> DataFrame:
    """Compute each range's subtotals, running totals, group totals and ``wanted`` flag.

    Ranges are aggregated in parallel. The running sum reads only those aggregates, which are at
    most ``2 * MAX_RANGES + 1`` rows regardless of the number of rows, groups and input splits.
    """
    group_cols = [F.expr(f"if({RANGE} > 0, {name}, NULL) AS {name}") for name in by]
    per_range_df = ranged_df.groupBy(RANGE, *group_cols).agg(*_totals(sums))
    cumulative_df = _with_running_totals(
        per_range_df, [f"{RANGE} > 0", *by], [RANGE], sums
    )
    return _with_first_pos(cumulative_df).selectExpr("*", f"{keep} AS wanted").drop(*by)


def _output_names(sums: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Map each summed column to the names of its running total and total columns."""
    return {
        "ties": ("row_pos", "n"),
        **{name: (f"cum_{name}", f"total_{name}") for name in sums},
    }


def _with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Add a running total and a window partition total for each summed column."""
    window = f"PARTITION BY {', '.join(by)} ORDER BY {', '.join(order_by)} ROWS BETWEEN"
    return df.selectExpr(
        "*",
        *[
            f"sum({name}) OVER ({window} UNBOUNDED PRECEDING AND {frame_end}) AS {output_col}"
            for name, output_cols in _output_names(sums).items()
            for output_col, frame_end in zip(
                output_cols, ("CURRENT ROW", "UNBOUNDED FOLLOWING")
            )
        ],
    )


def _group_total_columns(
    range_stats: Sequence[Row | None], sums: Sequence[str]
) -> dict[str, Column]:
    """Build expressions that convert range-level totals to group-level totals."""
    columns = {}
    for name, (running_col, total_col) in _output_names(sums).items():
        offsets = typed_literal(
            [row[running_col] - row[name] if row else 0 for row in range_stats],
            "array<long>",
        )
        group_totals = typed_literal(
            [row[total_col] if row else None for row in range_stats], "array<long>"
        )
        columns[running_col] = F.expr(running_col) + F.get(offsets, RANGE)
        columns[total_col] = F.coalesce(F.get(group_totals, RANGE), total_col)
    return columns


def _with_first_pos(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "row_pos - ties + 1 AS first_pos")


def position_filter(*positions: str) -> str:
    """Build a ``keep`` predicate for the given positions, each a SQL expression over ``n``."""
    return " OR ".join(
        f"(first_pos <= {pos} AND {pos} <= row_pos)" for pos in positions
    )


def budget_size(pct: int | str) -> str:
    """Return a SQL expression for ``pct`` percent of ``n`` rows, rounded down and at least 1."""
    return f"greatest(1L, n * {pct} div 100)"


@dataclass(frozen=True)
class Head:
    """The first ``size`` rows in a sort order, described by a filter predicate and the last row."""

    size: int
    includes: Column
    last: Row | None


def find_head(
    df: DataFrame, order_by: Sequence[str], size_expr: str, count: int | None = None
) -> Head:
    """Find the first ``size_expr`` rows in the given sort order.

    ``size_expr`` is a SQL expression over ``n`` and must not exceed ``n``. Only the range containing
    the cutoff row is sorted; the other rows are selected by comparison with its sort key.
    """
    sort_key = _sort_key(order_by)
    cutoff_df = rank_rows(
        df, order_by, keep=position_filter(size_expr), count=count
    ).withColumn("_key", sort_key)
    cutoff_rows = cutoff_df.withColumn("_key", F.to_json("_key", _EXACT_JSON)).collect()
    if not cutoff_rows:
        return Head(0, F.lit(False), None)
    last_row = cutoff_rows[0]
    last_key = F.from_json(
        F.lit(last_row["_key"]), cutoff_df.schema["_key"].dataType, _EXACT_JSON
    )
    return Head(last_row.row_pos, sort_key <= last_key, last_row)
