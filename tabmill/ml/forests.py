"""Grid search over random forest depth and tree count.

A forest averages the probabilities of independent trees, so a 50-tree forest can be built from sub-forests
of 20 and 30 trees. Trees grow level by level, so a shallow forest is a truncated deep one. The search
therefore trains only at the maximum depth, and only the additional trees each tree count needs. For five
depths and 20, 50 and 100 trees, this trains 100 trees per fold instead of 850 and scores all sizes in one
pass over the holdout set.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.concurrency import run_concurrently
from tabmill.functions.expressions import col, cols, struct_of
from tabmill.functions.numbers import ratio_or_zero
from tabmill.ml.classifiers import Classifier, random_forest
from tabmill.ml.metrics import roc_auc
from tabmill.ml.predictor import Task
from tabmill.ml.validation import (
    FIT,
    GridResult,
    fold_holdouts,
    holdout_classifiers,
    mean_scores,
)
from tabmill.operators.joins import union_all
from tabmill.sources.filesystem import temporary_folder
from tabmill.workspace import get_checkpoint_dir

_POSITIVE_LABEL = 1


class ForestSize(NamedTuple):
    """Maximum depth and tree count of a random forest."""

    depth: int
    trees: int


def search_forest_sizes(
    train: DataFrame,
    task: Task,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    folds: int,
    seed: int,
) -> GridResult[ForestSize]:
    """Return the cross-validated ROC AUC of each forest size, in ascending order of depth, then tree count."""
    depths = sorted(set(depths))
    increments = {
        trees: trees - previous
        for previous, trees in pairwise([0, *sorted(tree_counts)])
    }
    model_names = {
        ForestSize(depth, trees): f"{depth}x{trees}"
        for depth in depths
        for trees in increments
    }
    # Start the largest sub-forests first so that the smaller ones can train alongside them.
    estimators = {
        f"_to_{n}": random_forest(increments[n], depths[-1], seed + n)
        for n in reversed(increments)
    }
    holdouts = fold_holdouts(train, task, folds)
    forests = holdout_classifiers(holdouts, estimators)

    score_structs = []
    for depth_index, depth in enumerate(depths):
        weighted_sums = accumulate(
            F.col(f"_to_{trees}")[depth_index] * weight
            for trees, weight in increments.items()
        )
        for trees, total in zip(increments, weighted_sums, strict=True):
            score_structs.append(
                struct_of(
                    model_name=F.lit(model_names[depth, trees]), score=total / trees
                )
            )

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = holdouts[fold - 1].test
        for name in estimators:
            holdout_df = _with_depth_scores(
                holdout_df, forests[name, fold], depths, name
            )
        return holdout_df.select(
            col(task.label),
            F.lit(fold).alias("fold"),
            F.inline(F.array(*score_structs)),
        )

    predictions = run_concurrently(
        train.sparkSession,
        [partial(predict_fold, fold) for fold in range(1, folds + 1)],
    )
    auc_df = roc_auc(
        union_all(predictions), task.label, by=FIT, positive=_POSITIVE_LABEL
    )
    scores = mean_scores(auc_df, "auc", model_names.values())
    return GridResult({size: scores[name] for size, name in model_names.items()})


def _with_depth_scores(
    df: DataFrame, forest: Classifier, depths: Sequence[int], output_col: str
) -> DataFrame:
    """Add an array column with the positive-class probability of the forest truncated at each depth."""
    labels = forest.classes.labels
    if forest.model is None or _POSITIVE_LABEL not in labels:
        return df.withColumn(
            output_col, F.lit([float(_POSITIVE_LABEL in labels)] * len(depths))
        )
    nodes = _extract_nodes(df.sparkSession, forest.model, labels.index(_POSITIVE_LABEL))
    is_leaf = nodes["left"] < 0
    leaf_scores = np.column_stack(
        [_scores_at_depth(nodes, depth)[is_leaf] for depth in depths]
    )
    _, leaf_offsets = np.unique(nodes["tree"][is_leaf], return_index=True)

    @F.arrow_udf("array<double>")
    def average_tree_scores(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().astype("int64").reshape(-1, len(leaf_offsets))
            + leaf_offsets
        )
        means = sum(leaf_scores[tree_leaves] for tree_leaves in leaf_indices.T) / len(
            leaf_offsets
        )
        return pa.ListArray.from_arrays(
            np.arange(len(means) + 1, dtype="int32") * means.shape[1], means.ravel()
        )

    leaves_df = forest.model.transform(df, {forest.model.leafCol: "_leaves"})
    return leaves_df.select(
        *cols(df.columns),
        average_tree_scores(vector_to_array(F.col("_leaves"))).alias(output_col),
    )


def _extract_nodes(
    spark: SparkSession, model: RandomForestClassificationModel, class_index: int
) -> dict[str, np.ndarray]:
    """Return the forest's nodes in leaf index order. The model must be saved to access them from Python."""
    counts = F.col("nodeData.impurityStats")
    with temporary_folder(spark, get_checkpoint_dir(spark), "forest") as model_dir:
        model.save(model_dir)
        nodes_df = spark.read.parquet(f"{model_dir}/data").select(
            F.col("treeID").alias("tree"),
            "nodeData.id",
            "nodeData.prediction",
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            ratio_or_zero(
                counts[class_index],
                F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x),
            ).alias("score"),
        )
        nodes = nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    return {name: nodes[name].to_numpy() for name in nodes.column_names}


def _scores_at_depth(nodes: dict[str, np.ndarray], depth: int) -> np.ndarray:
    """Return node scores after truncating at ``depth``. Pruned nodes take the score of the leaf replacing them."""
    root = np.arange(len(nodes["id"])) - nodes["id"]
    left = root + nodes["left"]
    right = root + nodes["right"]
    is_leaf = nodes["left"] < 0
    levels, level = [], np.unique(root)
    while len(level := level[~is_leaf[level]]):
        levels.append(level)
        level = np.concatenate([left[level], right[level]])

    for level in levels[depth:]:
        is_leaf[level] = True
    # MLlib merges sibling leaves that predict the same class into their parent.
    for level in reversed(levels[:depth]):
        same_prediction = (
            nodes["prediction"][left[level]] == nodes["prediction"][right[level]]
        )
        is_leaf[level] = is_leaf[left[level]] & is_leaf[right[level]] & same_prediction

    scores = nodes["score"].copy()
    for level in levels:
        collapsed = level[is_leaf[level]]
        scores[left[collapsed]] = scores[right[collapsed]] = scores[collapsed]
    return scores
