"""Build and join three preprocessing branches of the exam data, and compare models trained on them."""

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.ml import classifiers, metrics
from tabmill.ml.predictor import Task
from tabmill.ml.selection import select_best_model
from tabmill.ml.validation import Holdout, holdout_scores
from tabmill.operators.columns import drop_columns
from tabmill.operators.features import square_columns
from tabmill.operators.filters import drop_missing, filter_equals
from tabmill.operators.joins import join_many, union_all
from tabmill.operators.lookup import Lookup
from tabmill.operators.splitting import TEST, TRAIN
from tabmill.plans.heart import cleaning
from tabmill.plans.heart.exams import KEY, LABEL
from tabmill.plans.heart.models import with_split
from tabmill.plans.rates.extraction import smoking_rates
from tabmill.plans.runs import StagedRun

_CLINICAL_FEATURES = [
    name for name in cleaning.MODELLING if name not in ("smoke", LABEL)
]
_FEATURES = {
    "median": [*(f"{name}_x" for name in _CLINICAL_FEATURES), "thalach_squared"],
    "constant": [*(f"{name}_y" for name in _CLINICAL_FEATURES), "thaldur_squared"],
    "merged": ["thalach_squared", "thaldur_squared", *cleaning.FEATURES],
}
_QUICK_LINEAR = {
    "logistic": classifiers.logistic_regression(penalty=0.0, max_iter=10),
    "linear_svm": classifiers.linear_svm(max_iter=10),
}
_LEARNERS = {
    "median": {
        "logistic": classifiers.logistic_regression(),
        "kernel_svm": classifiers.rbf_svm(),
    },
    "constant": _QUICK_LINEAR,
    "merged": _QUICK_LINEAR,
}
CANDIDATES = [
    f"{branch}_{model}" for branch, learners in _LEARNERS.items() for model in learners
]


def merge_branches(
    run: StagedRun, raw_exams: DataFrame, rate_pages: DataFrame
) -> DataFrame:
    """Stage both cleaned tables and the three branches, then join the branches on the exam ID.

    Columns from the median branch have the suffix ``_x``; those from the constant branch have ``_y``.
    """
    get_exams = cache(partial(cleaning.modelling_columns, raw_exams))
    rates, median_cleaned_df = run.stages(
        {
            "smoking_rates": partial(smoking_rates, rate_pages),
            "clean_by_median": lambda: cleaning.clean_by_median(get_exams()),
        }
    )
    constant_cleaned_df = run.stage(
        "clean_by_constant", lambda: cleaning.clean_by_constant(get_exams())
    )
    branches = run.stages(
        {
            "median_branch": lambda: square_columns(median_cleaned_df, "thalach"),
            "constant_branch": lambda: square_columns(constant_cleaned_df, "thaldur"),
            "smoking_branch": lambda: cleaning.fill_smoking_gaps(
                constant_cleaned_df, Lookup.of(rates)
            ),
        }
    )
    return run.stage("merged", lambda: join_many(branches, KEY))


def _score_branch(merged: DataFrame, branch: str) -> DataFrame:
    complete_cases = drop_missing(drop_columns(merged, ["smoke_x", "smoke_y"]))
    split_df = with_split(complete_cases.select(KEY, LABEL, *_FEATURES[branch]))
    task = Task.on_columns(KEY, LABEL, _FEATURES[branch])
    holdout = Holdout.of(
        task, filter_equals(split_df, split=TRAIN), filter_equals(split_df, split=TEST)
    )
    learners = {
        f"{branch}_{model}": learner for model, learner in _LEARNERS[branch].items()
    }
    return holdout_scores([holdout], LABEL, learners, metrics.accuracy).select(
        "model_name",
        F.array_position(F.lit(CANDIDATES), F.col("model_name"))
        .cast("int")
        .alias("model_rank"),
        (F.col("n") + holdout.train.size).alias("usable_rows"),
        F.col("n").alias("test_rows"),
        "accuracy",
    )


def compare_models(run: StagedRun, merged: DataFrame) -> DataFrame:
    """Train two classifiers per branch, evaluate all six on the same test set, and flag the best model."""
    scoring_stages = {
        f"{branch}_scores": partial(_score_branch, merged, branch)
        for branch in _LEARNERS
    }
    scores = union_all(run.stages(scoring_stages))
    best_model_name = select_best_model(scores).select("model_name").scalar()
    return run.stage(
        "candidates",
        lambda: scores.withColumn("is_best", F.col("model_name") == best_model_name),
    )
