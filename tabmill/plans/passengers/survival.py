"""Feature pipeline, train/test split and random forest models for passenger survival."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.concurrency import run_concurrently
from tabmill.ml import metrics
from tabmill.ml.classifiers import random_forest
from tabmill.ml.forests import search_forest_sizes
from tabmill.ml.predictor import Predictor, Task
from tabmill.ml.stages import feature_pipeline
from tabmill.ml.validation import Holdout, holdout_scores
from tabmill.operators.columns import literal_table
from tabmill.operators.filters import drop_missing, filter_equals
from tabmill.operators.splitting import TEST, TRAIN, assign_random_folds, split_random

KEY, LABEL = "passenger_id", "survived"
PASSENGER_SCHEMA = {
    KEY: "bigint",
    LABEL: "int",
    "pclass": "int",
    "passenger_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
NON_FEATURE_COLUMNS = (KEY, LABEL, "passenger_name")

TEST_SIZE, FOLDS, SEED = 0.2, 3, 7576
DEPTHS = (2, 4, 6, 8, 10)
TREE_COUNTS = (20, 50, 100)

_GRID_SCHEMA = {
    "max_depth": "int",
    "num_trees": "int",
    "usable_rows": "bigint",
    "test_rows": "bigint",
    "cv_auc": "double",
    "chosen": "boolean",
    "test_auc": "double",
}


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Drop passengers with a missing label."""
    return drop_missing(passengers, LABEL)


def build_feature_pipeline(passengers: DataFrame) -> Pipeline:
    """Build the feature pipeline for all numeric and string columns except the ID, name and label."""
    return feature_pipeline(passengers, NON_FEATURE_COLUMNS)


def split_train_test(passengers: DataFrame) -> DataFrame:
    """Add a ``split`` column: ``train`` or ``test`` where the label is 0 or 1, otherwise ``unlabelled``."""
    split = F.when(F.col(LABEL).isin(0, 1), F.col("split")).otherwise("unlabelled")
    return split_random(passengers, KEY, TEST_SIZE, SEED).withColumn("split", split)


def train_forest(
    passengers: DataFrame, num_trees: int = 100, max_depth: int = 6
) -> Predictor:
    """Fit the feature pipeline and a random forest on the training set from :func:`split_train_test`."""
    task = Task(KEY, LABEL, build_feature_pipeline(passengers))
    train_df = filter_equals(split_train_test(passengers), split=TRAIN)
    return Predictor.train(task, train_df, random_forest(num_trees, max_depth, SEED))


def score(predictor: Predictor, passengers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each passenger's key, ``extra_cols``, survival ``probability`` and ``prediction``."""
    return predictor.predict(passengers).select(
        KEY, *extra_cols, F.col("score").alias("probability"), "prediction"
    )


def tune_pipeline(
    passengers: DataFrame,
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
) -> DataFrame:
    """Return the cross-validated ROC AUC of each configuration and the test AUC of the refitted best model."""
    spark = passengers.sparkSession
    task = Task(KEY, LABEL, build_feature_pipeline(passengers))
    train_df, test_df = (
        filter_equals(split_train_test(passengers), split=split)
        for split in (TRAIN, TEST)
    )
    folds_df = assign_random_folds(train_df, KEY, FOLDS, SEED)
    search, holdout, test_count = run_concurrently(
        spark,
        [
            partial(
                search_forest_sizes, folds_df, task, depths, tree_counts, FOLDS, SEED
            ),
            partial(Holdout.of, task, train_df, test_df),
            test_df.count,
        ],
    )
    best_params = search.best()
    models = {"best": random_forest(best_params.trees, best_params.depth, SEED)}
    test_auc = {
        best_params: row.auc
        for row in holdout_scores([holdout], LABEL, models, metrics.roc_auc).collect()
    }

    counts = (holdout.train.size + test_count, test_count)
    rows = [
        (*params, *counts, auc, params == best_params, test_auc.get(params))
        for params, auc in search.scores.items()
    ]
    return literal_table(spark, rows, _GRID_SCHEMA)
