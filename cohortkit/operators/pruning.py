"""Random forest pruning for a hyperparameter MLlib lacks: the minimum fraction of training rows needed to split a node.

MLlib only supports a minimum child size, which rules out the unbalanced splits that isolate a rare class. A split
doesn't depend on its descendants, so growing deeper trees and then collapsing small nodes into leaves is equivalent
to stopping at those nodes. Trees are sampled independently, so the first n trees also form a random forest, and one
trained forest can be reused for every tree count and split fraction.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.runtime import local_frame
from cohortkit.session import ensure_checkpoint_dir
from cohortkit.sources.files import StoragePath

_LEAF_SPLIT_SQL = "named_struct('featureIndex', -1, 'leftCategoriesOrThreshold', array(), 'numCategories', -1)"


class PrunableForest:
    """A fully grown forest saved in the checkpoint directory. Pruned copies are built by editing MLlib's saved tables."""

    def __init__(self, spark: SparkSession, forest: RandomForestClassificationModel):
        self._spark = spark
        self._folder = (
            StoragePath(spark, ensure_checkpoint_dir(spark))
            / "forests"
            / uuid.uuid4().hex
        )
        model_dir = self._folder / "grown"
        forest.save(model_dir.path)
        self._metadata = json.loads(
            spark.read.text((model_dir / "metadata").path).first().value
        )
        self._trees, self._nodes = (
            spark.read.parquet((model_dir / subdir).path)
            for subdir in ("treesMetadata", "data")
        )

    def cut(
        self, trees: int, min_split_fraction: float
    ) -> RandomForestClassificationModel:
        """Return the first ``trees`` trees as a model, collapsing nodes with under ``min_split_fraction`` of a tree's rows."""
        output_dir = self._folder / uuid.uuid4().hex
        metadata = {
            **self._metadata,
            "numTrees": trees,
            "paramMap": {**self._metadata["paramMap"], "numTrees": trees},
        }
        local_frame(self._spark, [(json.dumps(metadata),)], "value string").write.text(
            (output_dir / "metadata").path
        )
        self._trees.where(self._trees[0] < trees).coalesce(1).write.parquet(
            (output_dir / "treesMetadata").path
        )
        _prune_nodes(
            self._nodes.where(F.col("treeID") < trees), min_split_fraction
        ).write.parquet((output_dir / "data").path)
        return RandomForestClassificationModel.load(output_dir.path)


def _prune_nodes(nodes_df: DataFrame, min_split_fraction: float) -> DataFrame:
    """Keep the root and the children of every retained split, renumbering each tree's nodes from 0."""

    def should_split(node: Column) -> Column:
        return (node.rawCount >= F.col("least_rows")) & (node.leftChild >= 0)

    def remap_id(old_id: Column) -> Column:
        return (F.array_position("kept", old_id) - 1).cast("int")

    trees_df = nodes_df.groupBy("treeID").agg(
        F.collect_list("nodeData").alias("nodes"),
        (min_split_fraction * F.max("nodeData.rawCount")).alias("least_rows"),
    )
    parents = F.filter("nodes", should_split)
    node = F.col("node")
    updated_node = (
        node.withField("id", remap_id(node.id))
        .withField("leftChild", remap_id(node.leftChild))
        .withField("rightChild", remap_id(node.rightChild))
        .withField("gain", F.when(should_split(node), node.gain).otherwise(-1.0))
        .withField(
            "split",
            F.when(should_split(node), node["split"]).otherwise(
                F.expr(_LEAF_SPLIT_SQL)
            ),
        )
    )
    return (
        trees_df.withColumn(
            "kept",
            F.sort_array(F.concat(F.lit([0]), parents.leftChild, parents.rightChild)),
        )
        .select("treeID", "least_rows", "kept", F.explode("nodes").alias("node"))
        .where(F.array_contains("kept", node.id))
        .select("treeID", updated_node.alias("nodeData"))
    )
