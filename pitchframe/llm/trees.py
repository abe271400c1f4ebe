"""Boosted trees as SQL expressions.

Spark ML fits the trees; their splits are then written as nested ``CASE WHEN``
columns, so that elements of an array can be scored inside a document's own row.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_trees(rows: DataFrame, trees: int = 12, depth: int = 3, step: float = 0.1, seed: int = 7) -> GBTClassificationModel:
    """Fit on ``features`` (array of doubles) and ``label`` (0.0 or 1.0)."""
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=step, seed=seed, maxBins=32).fit(
        rows.select(array_to_vector("features").alias("features"), "label")
    )


def _branch(node, features: Column) -> Column:
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        features[int(split.featureIndex())] <= F.lit(float(split.threshold())), _branch(node.leftChild(), features)
    ).otherwise(_branch(node.rightChild(), features))


def margin(model: GBTClassificationModel, features: Column) -> Column:
    """The boosted sum of an array column; above zero speaks for label 1."""
    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights):
        total = total + F.lit(float(weight)) * _branch(tree._call_java("rootNode"), features)
    return total
