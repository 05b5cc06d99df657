"""Gradient-boosted tree classifiers: uncalibrated, calibrated, and ensembled across folds."""

from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.config import BoostingConfig
from firstuse.models.batch_trees import predict_margin, serialise_tree
from firstuse.models.binning import summarise_features, compute_bin_thresholds
from firstuse.models.block_boosting import (
    ROWS_PER_BLOCK,
    BinnedExamples,
    binned,
    fit_boosted_ensembles,
    tree_weights,
)
from firstuse.models.block_scoring import LOG_ODDS_LIMIT, centring_offset
from firstuse.models.blocks import feature_index_ranges
from firstuse.models.capacity import cached_bytes, room_to_fit
from firstuse.models.examples import (
    BOOSTED_ROWS_PER_TASK,
    Fold,
    repartition_for_training,
)
from firstuse.models.export import to_spark_model
from firstuse.models.saplings import Sapling
from firstuse.models.vectors import (
    VECTOR,
    VectorLayout,
    select_with_features,
    packed_flags,
)
from firstuse.operators.splits import TooFewRowsError
from firstuse.operators.weights import ClassSizes
from firstuse.session import in_parallel
from firstuse.sources.files import read_document, write_document
from firstuse.sources.scratch import checkpoint_root

type Weighting = Callable[[ClassSizes], Column]

# Early stopping tolerance: the minimum relative decrease in validation loss needed to continue.
MIN_IMPROVEMENT = 1e-7
# Row count at which the savings from binned blocks outweigh the cost of starting Python tasks.
MIN_BINNED_ROWS = 100_000

_PARTITIONS_PER_SCORING_TASK = 8


@dataclass(frozen=True)
class TrainingSet:
    """Prepared training data that can be reused across fits with different hyperparameters.

    ``rows`` is in Spark ML's input format; ``weighted`` holds the same rows with raw ``features``.
    """

    rows: DataFrame
    stops_early: bool
    cached_bytes: int
    layout: VectorLayout
    weighted: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        config: BoostingConfig,
        weighting: Weighting | None = None,
        class_col: str = "label",
    ) -> "TrainingSet":
        """Flag validation rows for early stopping and weight rows by class size in ``class_col``."""
        uniform_hash = (
            F.xxhash64(F.lit("stopping"), F.lit(config.seed), "id") / 2.0**64 + 0.5
        )
        flagged_df = examples.withColumn("stops", uniform_hash < config.stopping_share)
        index_ranges = feature_index_ranges(packed_flags(examples))
        num_features = (
            F.lit(index_ranges[-1].stop) if index_ranges else F.size("features")
        )
        agg_exprs = F.count("*").alias("rows"), F.max(num_features).alias("width")
        counts = flagged_df.groupBy(class_col, "stops").agg(*agg_exprs).collect()
        if not counts:
            raise TooFewRowsError("there are no rows to train on")
        sizes = Counter()
        for class_id, _, num_rows, _ in counts:
            sizes[class_id] += num_rows
        is_weighted = weighting and len(sizes) > 1
        weight = (
            weighting(ClassSizes(class_col, dict(sizes))) if is_weighted else F.lit(1.0)
        )
        layout = VectorLayout.of(
            examples, sizes.total(), max(row.width for row in counts)
        )
        vectors_df = layout.with_compressed(flagged_df)
        partitioned_df = repartition_for_training(
            vectors_df, sizes.total(), BOOSTED_ROWS_PER_TASK
        )
        return cls(
            partitioned_df.select("label", "stops", weight.alias("weight"), VECTOR),
            stops_early=len({row.stops for row in counts}) == 2,
            cached_bytes=cached_bytes(sizes.total(), layout.width - len(layout.pairs)),
            layout=layout,
            weighted=select_with_features(examples, "label", weight.alias("weight")),
            count=sizes.total(),
        )

    @property
    def suits_blocks(self) -> bool:
        """Whether to train on binned blocks instead of with Spark ML."""
        return self.count >= MIN_BINNED_ROWS and not self.stops_early

    def boost(self, config: BoostingConfig) -> "Booster":
        """Fit a booster. Spark truncates lineage using the shared checkpoint directory."""
        if self.suits_blocks:
            return _fit_on_blocks([self], config)[0]
        return Booster(_with_margin_output(self._on_vectors(config)), self.layout)

    def _on_vectors(self, config: BoostingConfig) -> GBTClassificationModel:
        checkpoint_root(self.rows.sparkSession)
        estimator = GBTClassifier(
            featuresCol=VECTOR,
            weightCol="weight",
            predictionCol="",
            stepSize=config.learning_rate,
            maxDepth=config.max_depth,
            minInstancesPerNode=config.min_leaf_rows,
            maxIter=config.max_trees,
            maxBins=config.max_bins,
            validationTol=MIN_IMPROVEMENT,
            seed=config.seed,
        )
        if self.stops_early:
            estimator.setValidationIndicatorCol("stops")
        with room_to_fit(self.rows.sparkSession, self.cached_bytes):
            return estimator.fit(self.rows)


def _with_margin_output(trees: GBTClassificationModel) -> GBTClassificationModel:
    return trees.setProbabilityCol("").setRawPredictionCol("_margins")


def _fit_on_blocks(
    datasets: Sequence[TrainingSet], config: BoostingConfig
) -> list["Booster"]:
    """Fit one model per training set, each with its own bin thresholds, in shared Spark jobs."""
    spark = datasets[0].weighted.sparkSession

    def bin_dataset(dataset: TrainingSet) -> BinnedExamples:
        summary = summarise_features(
            dataset.weighted.coalesce(1 + dataset.count // ROWS_PER_BLOCK)
        )
        thresholds = compute_bin_thresholds(summary, config.max_bins)
        examples = cache_stack.enter_context(
            binned(dataset.weighted, dataset.count, thresholds)
        )
        # Materialise the blocks now, since binning can use more parallel tasks than boosting.
        examples.blocks.count()
        return examples

    def build_booster(
        examples: BinnedExamples, fitted_trees: Sequence[Sapling]
    ) -> Booster:
        model = to_spark_model(spark, fitted_trees, examples.thresholds, config)
        weighted_trees = zip(fitted_trees, tree_weights(config))
        serialised = [
            serialise_tree(fitted.tree, examples.thresholds, weight)
            for fitted, weight in weighted_trees
        ]
        return Booster(
            _with_margin_output(model),
            VectorLayout(len(examples.thresholds)),
            plain=serialised,
        )

    with ExitStack() as cache_stack:
        binned_sets = in_parallel(
            spark, [partial(bin_dataset, dataset) for dataset in datasets]
        )
        ensembles = fit_boosted_ensembles(binned_sets, [config])
    return in_parallel(
        spark, [partial(build_booster, *pair) for pair in zip(binned_sets, ensembles)]
    )


@dataclass(frozen=True)
class Booster:
    """A gradient-boosted tree classifier with an ``offset`` added to its log-odds.

    Models trained on binned blocks also store serialised trees in ``plain`` for batch scoring.
    """

    trees: GBTClassificationModel
    layout: VectorLayout
    offset: float = 0.0
    plain: Sequence[dict] = field(default=(), repr=False)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        config: BoostingConfig,
        weighting: Weighting | None = None,
        class_col: str = "label",
    ) -> "Booster":
        """Fit one model on the examples; see :meth:`TrainingSet.of`."""
        return TrainingSet.of(examples, config, weighting, class_col).boost(config)

    @classmethod
    def fit_each(
        cls,
        tables: Sequence[DataFrame],
        config: BoostingConfig,
        weighting: Weighting | None = None,
        class_col: str = "label",
    ) -> list["Booster"]:
        """Fit one model per DataFrame, as :meth:`fit` would. Large fits share Spark jobs."""
        if not tables:
            return []
        spark = tables[0].sparkSession
        fit_args = (config, weighting, class_col)
        datasets = in_parallel(
            spark, [partial(TrainingSet.of, df, *fit_args) for df in tables]
        )
        block_datasets = [dataset for dataset in datasets if dataset.suits_blocks]
        spark_ml_dfs = [
            df for df, dataset in zip(tables, datasets) if not dataset.suits_blocks
        ]
        fit_blocks = (
            partial(_fit_on_blocks, block_datasets, config) if block_datasets else list
        )
        fit_tasks = [
            fit_blocks,
            *(partial(cls.fit, df, *fit_args) for df in spark_ml_dfs),
        ]
        block_models, *spark_ml_models = in_parallel(spark, fit_tasks)
        return [
            (block_models if dataset.suits_blocks else spark_ml_models).pop(0)
            for dataset in datasets
        ]

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Coalesce a fold's small partitions to reduce task overhead when scoring in Python."""
        if not self.plain:
            return rows
        return rows.coalesce(
            1 + rows.rdd.getNumPartitions() // _PARTITIONS_PER_SCORING_TASK
        )

    def with_log_odds(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the log-odds of the positive class. Spark's margin is half the log-odds."""
        if self.plain:
            margin = predict_margin(self.plain, self.layout.width, rows)
            return rows.withColumn(name, margin * 2 + self.offset)
        margins_df = self.trees.transform(
            rows.select("*", self.layout.dense().alias(VECTOR))
        )
        log_odds = vector_to_array(F.col("_margins"))[1] * 2 + self.offset
        return margins_df.withColumn(name, log_odds).drop(VECTOR, "_margins")

    def with_probability(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability of the positive class."""
        return self.with_log_odds(rows, name).withColumn(
            name, F.expr(f"1 / (1 + exp(-{name}))")
        )

    def centred_on(self, examples: DataFrame) -> "Booster":
        """Return a copy, offset so that its mean probability matches the examples' positive rate.

        Spark's GBT is not initialised at the base rate and converges slowly when that rate is low.
        The offset is solved from a histogram of the log-odds and does not affect ranking.
        """
        clipped = f"least(greatest(log_odds, -{LOG_ODDS_LIMIT}), {LOG_ODDS_LIMIT})"
        bucket = F.expr(f"rint({clipped} * 100) / 100")
        scored_df = replace(self, offset=0.0).with_log_odds(examples, "log_odds")
        histogram = (
            scored_df.groupBy(bucket).agg(F.count("*"), F.sum("label")).collect()
        )
        return replace(
            self, offset=centring_offset(*np.array(sorted(histogram), dtype=float).T)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, offset and vector layout."""
        self.trees.write().overwrite().save(f"{path}/trees")
        metadata = {
            "offset": self.offset,
            "layout": asdict(self.layout),
            "plain": self.plain,
        }
        write_document(spark, f"{path}/offset.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Booster":
        """Load a model written by :meth:`save`. Models saved without a layout use raw features."""
        metadata = read_document(spark, f"{path}/offset.json")
        layout = VectorLayout(**metadata.get("layout", {}))
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(trees, layout, metadata["offset"], metadata.get("plain", ()))


@dataclass(frozen=True)
class CalibratedBooster:
    """A booster calibrated with isotonic regression on held-out data."""

    booster: Booster
    calibrator: IsotonicRegressionModel

    @classmethod
    def fit(
        cls, fold: Fold, config: BoostingConfig, weighting: Weighting | None = None
    ) -> "CalibratedBooster":
        """Fit the booster on the fold's training set and the calibrator on its validation set."""
        return cls.around(
            Booster.fit(fold.training, config, weighting), fold.validation
        )

    @classmethod
    def around(cls, booster: Booster, holdout_df: DataFrame) -> "CalibratedBooster":
        """Calibrate a booster. Tied scores are aggregated first to avoid skew from large leaves."""
        calibration_df = (
            booster.with_probability(booster.gathered(holdout_df), "_raw")
            .groupBy("_raw")
            .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
        )
        estimator = IsotonicRegression(
            featuresCol="_raw", weightCol="weight", predictionCol="_fitted"
        )
        return cls(booster, estimator.fit(calibration_df))

    def with_probability(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the calibrated probability of the positive class."""
        return self.calibrated(self.booster.with_probability(rows, name), name)

    def calibrated(self, rows: DataFrame, name: str) -> DataFrame:
        """Replace the raw probabilities in column ``name`` with calibrated ones."""
        calibrated_df = self.calibrator.transform(rows.withColumn("_raw", F.col(name)))
        clipped = F.expr("least(greatest(_fitted, 0D), 1D)")
        return calibrated_df.withColumn(name, clipped).drop("_raw", "_fitted")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the booster and the calibrator."""
        self.booster.save(spark, path)
        self.calibrator.write().overwrite().save(f"{path}/calibrator")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CalibratedBooster":
        """Load a model written by :meth:`save`."""
        booster = Booster.load(spark, path)
        return cls(booster, IsotonicRegressionModel.load(f"{path}/calibrator"))


@dataclass(frozen=True)
class FoldEnsemble:
    """An ensemble that averages the scores of one calibrated model per fold."""

    members: list[CalibratedBooster]

    @classmethod
    def fit(
        cls,
        folds: Sequence[Fold],
        config: BoostingConfig,
        weighting: Weighting | None = ClassSizes.balanced_weight,
    ) -> "FoldEnsemble":
        """Fit and calibrate the models for all folds in parallel."""
        boosters = Booster.fit_each(
            [fold.training for fold in folds], config, weighting
        )
        calibration_tasks = [
            partial(CalibratedBooster.around, booster, fold.validation)
            for booster, fold in zip(boosters, folds)
        ]
        return cls(in_parallel(folds[0].training.sparkSession, calibration_tasks))

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the mean of the members' probabilities."""
        score_cols = [f"_fold_{index}" for index in range(len(self.members))]
        # Apply all boosters before calibrating, so that they share one JVM-Python round trip.
        for name, member in zip(score_cols, self.members):
            rows = member.booster.with_probability(rows, name)
        for name, member in zip(score_cols, self.members):
            rows = member.calibrated(rows, name)
        mean = F.expr(f"({' + '.join(score_cols)}) / {len(score_cols)}")
        return rows.withColumn("score", mean).drop(*score_cols)

    def out_of_fold(self, folds: Sequence[Fold]) -> DataFrame:
        """Score each fold's validation set with its own model. Pass the folds used for fitting."""
        pairs = zip(self.members, folds, strict=True)
        scored_dfs = [
            model.with_probability(model.booster.gathered(fold.validation))
            for model, fold in pairs
        ]
        return reduce(DataFrame.union, scored_dfs)
