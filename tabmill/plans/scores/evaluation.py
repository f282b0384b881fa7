"""Metrics and model selection per daily run. Logged cases are deduplicated before evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.ml import metrics
from tabmill.ml.selection import select_best_model, champion_challenger
from tabmill.operators.filters import filter_equals

CHAMPION = "production"
CHALLENGERS = ("max", "product")

_RUN_KEYS = ("task", "run_date")
_RUN_MODEL_KEYS = (*_RUN_KEYS, "model_name")
_DAILY_MODEL_KEYS = ("run_date", "model_name")


def _distinct_cases(log: DataFrame, *columns: str) -> DataFrame:
    return log.select(*_RUN_MODEL_KEYS, "case_id", "actual", *columns).distinct()


def weighted_metrics(log: DataFrame) -> DataFrame:
    """Compute accuracy and class-weighted precision, recall and F1 for each model."""
    return metrics.multiclass_metrics(
        _distinct_cases(log, "predicted"), "actual", "predicted", _RUN_MODEL_KEYS
    )


def heart_binary_metrics(log: DataFrame) -> DataFrame:
    """Compute the confusion matrix and positive-class (disease) metrics for each heart model."""
    cases = _distinct_cases(filter_equals(log, task="heart"), "predicted")
    return metrics.binary_metrics(cases, "actual", "predicted", _DAILY_MODEL_KEYS)


def heart_roc_auc(log: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each heart model."""
    cases = _distinct_cases(filter_equals(log, task="heart"), "score")
    return metrics.roc_auc(cases, "actual", "score", _DAILY_MODEL_KEYS)


def select_best_models(log: DataFrame) -> DataFrame:
    """Select the most accurate model per task and run date."""
    cases = _distinct_cases(log, "predicted", "model_rank")
    rank = F.min("model_rank").alias("model_rank")
    scores = metrics.accuracy(
        cases, "actual", "predicted", _RUN_MODEL_KEYS, totals=[rank]
    )
    return select_best_model(scores, _RUN_KEYS).select(
        *_RUN_MODEL_KEYS, "accuracy", "n", "candidates"
    )


def wine_challenger_decisions(log: DataFrame) -> DataFrame:
    """Decide whether to keep the production wine model or advance a challenger to evaluation."""
    cases = _distinct_cases(filter_equals(log, task="wine"), "predicted")
    scores = metrics.accuracy(cases, "actual", "predicted", _DAILY_MODEL_KEYS)
    return champion_challenger(scores, CHAMPION, CHALLENGERS, "run_date")
