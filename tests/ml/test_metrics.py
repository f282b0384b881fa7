import numpy as np
import pytest
from pyspark.sql import functions as F
from tabmill.ml.robustness import evaluate_noise_robustness
from tabmill.ml.selection import select_best_model, champion_challenger
from tests.support import assert_rows, table


def test_select_best_model_breaks_ties_by_rank_then_name(spark):
    rows = [
        ("a", 3, 0.9),
        ("c", 2, 0.9),
        ("b", 2, 0.9),
        ("d", 1, 0.8),
        ("untested", 0, None),
    ]
    scores = table(spark, "model_name string, model_rank int, accuracy double", rows)
    assert_rows(select_best_model(scores), [("b", 2, 0.9, 4)])
    assert_rows(select_best_model(scores.limit(0)), [])


def test_champion_is_retained_only_if_it_beats_challengers_by_margin(spark):
    runs = {
        (0.9, 0.88, 0.87): "champion",
        (0.9, 0.895, 0.87): "first",
        (0.9, 0.95, 0.95): "second",
        (0.9, None, None): "champion",
        (None, 0.1, None): "first",
    }
    names = ("champion", "first", "second")
    rows = [
        (run, *score)
        for run, scores in enumerate(runs)
        for score in zip(names, scores, strict=True)
    ]
    scores = table(
        spark, "run int, model_name string, accuracy double", [*rows, (0, "other", 1.0)]
    ).dropna()
    expected = [
        (run, *accuracies, decision)
        for run, (accuracies, decision) in enumerate(runs.items())
    ]
    assert_rows(champion_challenger(scores, "champion", names[1:], "run"), expected)


def test_threshold_classifier_accuracy_under_noise_matches_theory(spark):
    test_df = spark.range(400).withColumns({"x": F.lit(1.0), "label": F.lit(True)})

    def predict(df):
        return df.withColumn("prediction", F.col("x") > 0)

    baseline, *noisy_trials = sorted(
        evaluate_noise_robustness(
            predict, test_df, "id", "label", "x", std=1.0
        ).collect()
    )
    accuracies = np.array([trial.accuracy for trial in noisy_trials])
    std_error = accuracies.std() / np.sqrt(50)
    assert (len(noisy_trials), baseline.test_rows, baseline.accuracy) == (50, 400, 1)
    assert (
        baseline.noisy_mean
        == pytest.approx(accuracies.mean())
        == pytest.approx(0.8413, abs=0.01)
    )
    assert (
        baseline.std_error,
        baseline.ci_high - baseline.noisy_mean,
    ) == pytest.approx((std_error, 1.959964 * std_error))
