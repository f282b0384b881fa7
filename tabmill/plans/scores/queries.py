"""Queries over the ``scored_cases`` table."""

from pyspark.sql import DataFrame, SparkSession

from tabmill.plans.scores import evaluation
from tabmill.sources.inputs import read_table


def _read_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_cases")


def scores_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and class-weighted precision, recall and F1 per daily run and model."""
    return evaluation.weighted_metrics(_read_scored_cases(spark, data_dir))


def scores_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and positive-class metrics per daily run and heart model."""
    return evaluation.heart_binary_metrics(_read_scored_cases(spark, data_dir))


def scores_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per daily run and heart model."""
    return evaluation.heart_roc_auc(_read_scored_cases(spark, data_dir))


def scores_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate model per task and daily run."""
    return evaluation.select_best_models(_read_scored_cases(spark, data_dir))


def scores_champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion/challenger decision for each daily wine run."""
    return evaluation.wine_challenger_decisions(_read_scored_cases(spark, data_dir))
