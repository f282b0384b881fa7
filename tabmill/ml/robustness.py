"""Evaluation of classifier robustness to input noise."""

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, cols
from tabmill.ml.metrics import accuracy
from tabmill.operators.features import add_gaussian_noise
from tabmill.settings import shuffle_partitions


def evaluate_noise_robustness(
    predict: Callable[[DataFrame], DataFrame],
    test_df: DataFrame,
    key: Names,
    label: str,
    columns: Names,
    std: float = 1.2,
    trials: int = 50,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute ``accuracy`` on the original test set (``trial`` 0) and with new Gaussian noise in each later trial.

    ``predict`` must accept unscaled rows and add a ``prediction`` column. All trials are scored in one pass.
    Each output row also includes the mean accuracy of the noisy trials, with its standard error and
    confidence interval.
    """
    trial = F.col("trial")
    # Repartition before exploding: partitions sized for a single trial would be too large for many.
    repartitioned_df = test_df.repartition(
        shuffle_partitions(test_df.sparkSession), *cols(key)
    )
    trials_df = repartitioned_df.withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(trials)))
    )
    trial_std = F.when(trial > 0, std).otherwise(0.0)
    noisy_df = add_gaussian_noise(
        trials_df, [*as_list(key), "trial"], columns, trial_std
    )
    accuracy_df = accuracy(predict(noisy_df), label, by="trial").withColumnRenamed(
        "n", "test_rows"
    )

    noisy_accuracy = F.when(trial > 0, F.col("accuracy"))
    mean = F.col("noisy_mean")
    margin = F.col("std_error") * NormalDist().inv_cdf((1 + confidence_level) / 2)
    summary_df = accuracy_df.agg(
        F.collect_list(F.struct("*")).alias("trials"),
        F.avg(noisy_accuracy).alias("noisy_mean"),
        (F.stddev_pop(noisy_accuracy) / math.sqrt(trials)).alias("std_error"),
    )
    ci_bounds = {"ci_low": mean - margin, "ci_high": mean + margin}
    return summary_df.select(F.inline("trials"), mean, "std_error").withColumns(
        ci_bounds
    )
