"""Convert trained trees to an MLlib model that scores, saves and loads without this library."""

import json
import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, struct

from limnostar.ml.cells import MAX_BINS, CandidateSplits
from limnostar.ml.forest import is_leaf
from limnostar.session import run_concurrently
from limnostar.sources.scratch import scratch_location, scratch_scope

# The Spark version whose model persistence format is written here. Later versions can read it.
_MODEL_FORMAT_VERSION = "4.1.0"


def to_mllib(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    splits: CandidateSplits,
    max_depth: int,
    seed: int,
) -> RandomForestClassificationModel:
    """Write the trees in MLlib's model format and load them, as MLlib has no other import path."""
    params = {
        "impurity": "gini",
        "maxBins": MAX_BINS,
        "maxDepth": max_depth,
        "seed": seed,
    }
    sizes = {"numFeatures": splits.n_slots, "numClasses": 2, "numTrees": len(trees)}
    forest_metadata = _metadata(
        "RandomForest", {**params, "numTrees": len(trees)}, **sizes
    )
    nodes = pa.concat_tables(
        _build_node_table(tree_id, tree, splits) for tree_id, tree in enumerate(trees)
    )
    class_counts = array("n_low", "n_high")
    node_data = struct(
        "id",
        (col("n_high") > col("n_low")).cast("double").alias("prediction"),
        "impurity",
        class_counts.alias("impurityStats"),
        (col("n_low") + col("n_high")).cast("bigint").alias("rawCount"),
        "gain",
        "leftChild",
        "rightChild",
        struct(
            "featureIndex",
            array_compact(array("threshold")).alias("leftCategoriesOrThreshold"),
            lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    writers = {
        "metadata": spark.range(1, numPartitions=1)
        .select(lit(forest_metadata))
        .write.text,
        "treesMetadata": spark.range(len(trees), numPartitions=1)
        .select(
            col("id").cast("int").alias("treeID"),
            lit(_metadata("DecisionTree", params)).alias("metadata"),
            lit(1.0).alias("weights"),
        )
        .write.parquet,
        "data": spark.createDataFrame(nodes)
        .select("treeID", node_data.alias("nodeData"))
        .write.parquet,
    }
    with scratch_scope(spark):
        model_dir = scratch_location(spark)
        run_concurrently(
            spark,
            (partial(write, f"{model_dir}/{name}") for name, write in writers.items()),
        )
        return RandomForestClassificationModel.read().session(spark).load(model_dir)


def _metadata(kind: str, params: dict, **sizes: int) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.classification.{kind}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": _MODEL_FORMAT_VERSION,
            "uid": f"{kind}Classifier_{uuid.uuid4().hex[-12:]}",
            "paramMap": params,
            "defaultParamMap": {},
            **sizes,
        }
    )


def _build_node_table(
    tree_id: int, nodes: np.ndarray, splits: CandidateSplits
) -> pa.Table:
    leaf_mask, (n_low, n_high) = is_leaf(nodes["left"]), nodes["counts"].T.copy()
    return pa.table(
        {
            "treeID": np.full(len(nodes), tree_id, np.int32),
            "id": np.arange(len(nodes), dtype=np.int32),
            "n_low": n_low,
            "n_high": n_high,
            "impurity": 2 * n_low * n_high / np.maximum(n_low + n_high, 1) ** 2,
            "gain": np.where(leaf_mask, -1.0, nodes["gain"]),
            "leftChild": np.where(leaf_mask, -1, nodes["left"]),
            "rightChild": np.where(leaf_mask, -1, nodes["left"] + 1),
            "featureIndex": np.where(leaf_mask, -1, splits.slot[nodes["split"]]).astype(
                np.int32
            ),
            "threshold": pa.array(splits.threshold[nodes["split"]], mask=leaf_mask),
        }
    )
