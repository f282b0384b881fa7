"""Job entry point for evaluating the prediction log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabmill.plans.scores import evaluation
from tabmill.sources.inputs import Source, TableInput
from tabmill.sources.tables import FolderTables, replace_tables

SCORED_CASE_SCHEMA = {
    "case_id": "bigint",
    "task": "string",
    "run_date": "date",
    "model_name": "string",
    "model_rank": "int",
    "actual": "int",
    "predicted": "int",
    "score": "double",
}
_REPORTS = {
    "weighted_metrics": evaluation.weighted_metrics,
    "heart_binary_metrics": evaluation.heart_binary_metrics,
    "heart_roc_auc": evaluation.heart_roc_auc,
    "best_models": evaluation.select_best_models,
    "wine_decisions": evaluation.wine_challenger_decisions,
}


def evaluate_log(spark: SparkSession, cases: Source, output: str) -> DataFrame:
    """Write metrics and model selection reports for every daily run, and return each run's best model."""
    log_df = TableInput(SCORED_CASE_SCHEMA).open(spark, cases)
    report_builders = {name: partial(build, log_df) for name, build in _REPORTS.items()}
    return replace_tables(FolderTables(spark, output), report_builders)["best_models"]
