"""Permutation feature importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstuse.config import SEED
from firstuse.evaluation.ranking import compute_ranking_metrics
from firstuse.functions.literals import typed_literal
from firstuse.models.boosting import CalibratedBooster
from firstuse.operators.ordering import rank_rows
from firstuse.operators.sampling import shuffle_order
from firstuse.sources.scratch import materialise

TOP_FEATURES = 25

_PERMUTATION_KEY = ("place", "repeat")


def _with_permuted_features(scored_df: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Return each row once per ``repeat``, with a randomly matched row's features in ``donor``.

    Rows are numbered in independent random orders and joined on row number. This gives a uniform
    permutation of the whole table, not just within each partition.
    """
    replicated_df = scored_df.withColumn(
        "repeat", F.expr(f"explode(sequence(0, {repeats}))")
    )
    ranked_df = materialise(
        rank_rows(replicated_df, shuffle_order("id", f"{seed} + repeat"), ["repeat"])
    )
    permuted_df = ranked_df.filter("repeat > 0").selectExpr(
        "row_pos", "repeat", "features AS donor"
    )
    original_df = ranked_df.filter("repeat = 0").select(
        "row_pos", "label", "score", "features"
    )
    num_partitions = int(
        scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return permuted_df.repartition(num_partitions, "row_pos").join(
        original_df.hint("merge"), "row_pos"
    )


def _swap_feature_values(paired_df: DataFrame) -> DataFrame:
    """Emit one row per feature index (``place``) where ``donor`` differs, substituting its value."""
    exploded_df = paired_df.selectExpr(
        "repeat",
        "label",
        "score AS before",
        "features",
        "size(features) AS width",
        "posexplode(donor) AS (place, value)",
    )
    swap_expr = "concat(slice(features, 1, place), array(value), slice(features, place + 2, width))"
    return exploded_df.filter("value != features[place]").withColumn(
        "features", F.expr(swap_expr)
    )


def _permuted_score_counts(scored_df: DataFrame, rescored_df: DataFrame) -> DataFrame:
    """Count rows and positives by score for each permutation that changes at least one score.

    Starts from the baseline counts and applies deltas that move rescored rows to their new score.
    """
    count_aggs = F.count("*").alias("rows"), F.sum("label").alias("label")
    transitions_df = materialise(
        rescored_df.groupBy(*_PERMUTATION_KEY, "before", "score").agg(*count_aggs)
    )
    changed_df = transitions_df.filter("score != before")
    deltas_df = changed_df.selectExpr(
        *_PERMUTATION_KEY,
        "stack(2, score, rows, label, before, -rows, -label) AS (score, rows, label)",
    )
    permutations_df = F.broadcast(changed_df.select(*_PERMUTATION_KEY).distinct())
    return (
        scored_df.groupBy("score")
        .agg(*count_aggs)
        .crossJoin(permutations_df)
        .unionByName(deltas_df)
        .groupBy(*_PERMUTATION_KEY, "score")
        .agg(F.sum("rows").alias("rows"), F.sum("label").alias("label"))
        .filter("rows > 0")
    )


def permutation_importances(
    model: CalibratedBooster,
    examples_df: DataFrame,
    feature_names: Sequence[str],
    repeats: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean drop in average precision when each feature is permuted across all rows.

    All features and repeats run in one job. Only rows whose feature value changes are rescored,
    and a permutation that changes no score has a drop of exactly 0.
    """
    scored_df = materialise(
        model.with_probability(examples_df.select("id", "label", "features"))
    )
    baseline = compute_ranking_metrics(scored_df).first()
    rescored_df = model.with_probability(
        _swap_feature_values(_with_permuted_features(scored_df, repeats, seed))
    )
    base_ap = F.lit(baseline.ap).cast("double")
    importances_df = (
        compute_ranking_metrics(
            _permuted_score_counts(scored_df, rescored_df),
            _PERMUTATION_KEY,
            weight="rows",
        )
        .groupBy("place")
        .agg((F.sum(base_ap - F.col("ap")) / repeats).alias("importance"))
    )
    names_df = examples_df.sparkSession.tvf.posexplode(
        typed_literal(list(feature_names), "array<string>")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return (
        names_df.toDF("place", "feature")
        .join(importances_df, "place", "left")
        .select(
            "feature",
            F.lit(baseline.n).cast("long").alias("n_rows"),
            base_ap.alias("base_ap"),
            F.coalesce("importance", F.lit(0.0)).alias("importance"),
        )
        .withColumns(
            {"importance_rank": rank, f"in_top_{TOP_FEATURES}": rank <= TOP_FEATURES}
        )
    )
