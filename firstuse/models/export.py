"""Export trees in Spark ML's model persistence format, so Spark can score with and save them."""

import json
import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from firstuse.config import BoostingConfig
from firstuse.models.block_boosting import tree_weights
from firstuse.models.saplings import Sapling
from firstuse.models.vectors import VECTOR
from firstuse.sources.scratch import temporary_folder

_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def to_spark_model(
    spark: SparkSession,
    fitted_trees: Sequence[Sapling],
    thresholds: Sequence[np.ndarray],
    config: BoostingConfig,
) -> GBTClassificationModel:
    """Convert fitted trees to a Spark GBT model over raw features. Impurities are set to NaN."""
    common_params = {
        "featuresCol": VECTOR,
        "predictionCol": "",
        "impurity": "variance",
        "maxDepth": config.max_depth,
        "minInstancesPerNode": config.min_leaf_rows,
        "maxBins": config.max_bins,
    }

    def build_metadata(class_name: str, extra_params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"trees_{uuid.uuid4().hex}",
        }
        params = {"paramMap": common_params | extra_params, "defaultParamMap": {}}
        return json.dumps(
            header | params | sizes | {"timestamp": 0, "sparkVersion": spark.version}
        )

    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        {"stepSize": config.learning_rate, "maxIter": config.max_trees},
        numFeatures=len(thresholds),
        numTrees=len(fitted_trees),
    )
    tree_rows = [
        (tree_id, build_metadata("regression.DecisionTreeRegressionModel", {}), weight)
        for tree_id, weight in enumerate(tree_weights(config))
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(fitted_trees)
        for node in _to_node_rows(tree, thresholds)
    ]
    outputs = [
        ("metadata", "text", "value string", [(model_metadata,)]),
        (
            "treesMetadata",
            "parquet",
            "treeID int, metadata string, weights double",
            tree_rows,
        ),
        ("data", "parquet", _NODE_SCHEMA, node_rows),
    ]
    with temporary_folder(spark, "trees") as temp_dir:
        for name, file_format, schema, rows in outputs:
            df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
            df.write.save(f"{temp_dir}/{name}", file_format)
        return GBTClassificationModel.load(temp_dir)


def _to_node_rows(
    fitted_tree: Sapling, thresholds: Sequence[np.ndarray]
) -> Iterator[tuple]:
    tree = fitted_tree.tree
    columns = (
        tree.feature,
        tree.cut,
        tree.left,
        fitted_tree.gain,
        *fitted_tree.totals[[0, 1, -1]],
    )
    for node_id, node_values in enumerate(
        zip(*(column.tolist() for column in columns))
    ):
        feature, split_bin, left, gain, total, num_rows, weight = node_values
        common_fields = (
            node_id,
            total / weight,
            math.nan,
            [weight, total, math.nan],
            int(num_rows),
        )
        if left == node_id:
            yield *common_fields, -1.0, -1, -1, (-1, [], -1)
        else:
            split = feature, [float(thresholds[feature][split_bin])], -1
            yield *common_fields, gain / weight, left, left + 1, split
