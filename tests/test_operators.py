"""Test ordering, quantiles, joins, sampling and folds against Python references."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstuse.operators import joins
from firstuse.operators.ordering import (
    MIN_RANGE_ROWS_SETTING,
    RANGE,
    budget_size,
    position_filter,
    find_head,
    rank_rows,
    with_ranges,
)
from firstuse.operators.quantiles import quantile_grid
from firstuse.operators.sampling import random_sample, stratified_folds
from firstuse.operators.splits import TooFewRowsError, expanding_folds, purged_folds
from firstuse.operators.weights import ClassSizes
from firstuse.plans.splits import training_subsample
from tests.brute_force import load_labelled_users
from tests.builders import make_dataframe, local, utc
from tests.compare import assert_same_rows

ROW_SCHEMA = "id int, team string, score double, label int"


def skewed_rows() -> list[tuple]:
    """Build rows with one large group, a null group and many singletons; a third tie on score."""
    rng = random.Random(1)
    teams = ["big"] * 300 + [None] * 150 + ["é"] * 2 + [f"lone {n}" for n in range(40)]
    return [
        (
            row_id,
            team,
            rng.choice([0.5, rng.random(), round(rng.random(), 1)]),
            row_id % 3 // 2,
        )
        for row_id, team in enumerate(teams)
    ]


def group_by_team(rows: list[tuple]) -> list[list[tuple]]:
    return [
        [row for row in rows if row[1] == team] for team in {row[1] for row in rows}
    ]


def expected_ranks() -> list[tuple]:
    expected = []
    for group in group_by_team(skewed_rows()):
        group.sort(key=lambda row: (-row[2], row[0]))
        cum_positives = list(accumulate(row[3] for row in group))
        for index, row in enumerate(group):
            expected.append(
                (*row, index + 1, len(group), cum_positives[index], cum_positives[-1])
            )
    return expected


@pytest.mark.parametrize("range_rows", [1, 100, 10_000])
def test_ranks_are_independent_of_range_size(spark, configure, range_rows):
    configure({MIN_RANGE_ROWS_SETTING: range_rows})
    ranked = rank_rows(
        make_dataframe(spark, skewed_rows(), ROW_SCHEMA),
        ["-score", "id"],
        ["team"],
        ["label"],
    )
    assert_same_rows(ranked.collect(), expected_ranks())


def test_range_pruning_returns_exactly_the_requested_positions(spark, configure):
    configure({MIN_RANGE_ROWS_SETTING: 1})
    df = make_dataframe(spark, skewed_rows(), ROW_SCHEMA)
    ranked = rank_rows(
        df, ["-score", "id"], ["team"], ["label"], position_filter("n div 2", "n")
    )
    expected = [row for row in expected_ranks() if row[4] in (row[5] // 2, row[5])]
    assert_same_rows(ranked.collect(), expected)


def test_ranking_supports_thousands_of_ranges(spark, configure):
    configure({MIN_RANGE_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 1_000})
    ranked = rank_rows(
        spark.range(0, 20_000, 1, 2), ["-id"], keep=position_filter("n div 4")
    )
    assert_same_rows(ranked.collect(), [(15_000, 5_000, 20_000)])


def test_hot_key_with_tied_scores_is_split_across_ranges(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS team", "0.5D AS score"
    )
    ranged_df, _ = with_ranges(df, ["-score", "id"], ["team"])
    assert (
        ranged_df.groupBy(RANGE, "team").count().agg(F.max("count")).first()[0] < 2_000
    )


@pytest.mark.parametrize(("parts", "steps"), [(149, range(150)), (100, [10, 50, 90])])
def test_quantile_grid_values_and_counts_match_numpy(spark, configure, parts, steps):
    configure({MIN_RANGE_ROWS_SETTING: 1})
    df = make_dataframe(spark, skewed_rows(), ROW_SCHEMA)
    result = quantile_grid(df, "score", parts, steps, ["team"], ["label"]).collect()
    rows_by_team = {group[0][1]: group for group in group_by_team(skewed_rows())}
    assert len(result) == len(rows_by_team) * len(steps)
    for row in result:
        scores, labels = np.array([record[2:] for record in rows_by_team[row.team]]).T
        assert row.quantile == pytest.approx(
            np.quantile(scores, row.step / parts), abs=1e-12
        )
        assert row.rows_below == (scores < row.quantile).sum()
        assert row.label_below == labels[scores < row.quantile].sum()


def test_head_breaks_ties_by_next_sort_key(spark):
    df = make_dataframe(
        spark, [(name, 0.1 + 0.2) for name in "😀zａé"], "name string, score double"
    )
    head = find_head(df, ["-score", "name"], budget_size(75))
    assert {row.name for row in df.filter(head.includes).collect()} == {"z", "é", "ａ"}


def test_head_is_empty_for_empty_input(spark):
    assert (
        find_head(make_dataframe(spark, [], ROW_SCHEMA), ["id"], budget_size(10)).size
        == 0
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE_SHARE", 0.05)
    df = make_dataframe(spark, skewed_rows(), ROW_SCHEMA).repartition(5)
    lookup = make_dataframe(
        spark, [("big", 1), ("lone 3", 2), (None, 3), ("x", 4)], "team string, x int"
    )
    salted = joins.join_lookup(df, lookup, ["team"], how)
    assert_same_rows(salted.collect(), df.join(lookup, "team", how).collect())


def test_salted_join_distributes_duplicates_across_partitions(
    spark, without_broadcasts, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 64_000, 1, 64).selectExpr("if(id % 10 = 0, id, 0) AS id")
    joined = joins.join_lookup(df, spark.range(64_000), ["id"], "inner")
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 64_000 / 3


def test_sample_depends_on_seed_but_not_row_order(spark):
    def collect_sample(df, seed):
        return set(
            df.filter(random_sample(df, "id", "n div 3", seed).includes).collect()
        )

    df = spark.range(1_000)
    sample = collect_sample(df, 42)
    assert len(sample) == 333
    assert (
        sample
        == collect_sample(spark.range(999, -1, -1, 3), 42)
        != collect_sample(df, 43)
    )


def test_training_subsample_rate_is_uniform_across_labels_and_months(
    spark, awkward_dir
):
    users = load_labelled_users(awkward_dir)
    flagged_df = users.merge(
        local(training_subsample(spark, awkward_dir)), on="user_id"
    )
    assert len(flagged_df) == len(users)
    assert (
        {flagged_df.is_sampled.sum()}
        == set(flagged_df.sample_size)
        == {3 * len(users) // 10}
    )
    for strata in (flagged_df.y, flagged_df.signup_date.map(lambda day: day.month)):
        stats = flagged_df.groupby(strata).is_sampled.agg(["mean", "count"])
        assert ((stats["mean"] - 0.3).abs() < 2.5 / np.sqrt(stats["count"])).all()


def test_stratified_folds_distribute_each_class_evenly(spark):
    folds_df = stratified_folds(
        make_dataframe(spark, skewed_rows(), ROW_SCHEMA), "id", "label", 3
    )
    sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    for label in (0, 1):
        assert np.ptp([sizes[label, fold] for fold in range(3)]) <= 1


@pytest.mark.parametrize(("per_day", "validated"), [(50, 100), (49, 196)])
def test_embargo_is_skipped_when_under_100_validation_rows_remain(
    spark, per_day, validated
):
    days = [
        date(2024, 1, 1) + timedelta(days=row_id // per_day)
        for row_id in range(8 * per_day)
    ]
    df = make_dataframe(spark, enumerate(days), "id int, signup_date date")
    folds_df = local(expanding_folds(df, "id", folds=1))
    assert folds_df.is_validated.sum() == validated
    assert set(folds_df.query("fold == 1").train_end) == {date(2024, 1, 4)}


def test_folds_reject_insufficient_history(spark):
    rows = [(n, date(2024, 1, 1), utc(f"2024-01-01 0{n}:00")) for n in range(5)]
    users = make_dataframe(spark, rows, "id int, signup_date date, signup_ts timestamp")
    with pytest.raises(TooFewRowsError, match="at least 6 rows"):
        expanding_folds(users, "id")
    with pytest.raises(TooFewRowsError, match="6 distinct"):
        purged_folds(users.union(users))


def test_balanced_weight_is_one_for_a_single_class(spark):
    df = make_dataframe(spark, [(1,), (1,)], "label int")
    weight = ClassSizes.of(df, "label").balanced_weight()
    assert_same_rows(df.select(weight).collect(), [(1.0,), (1.0,)])
