import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabmill.plans.wines import jobs, queries, samples, sql
from tabmill.plans.wines.sql import MEASURES
from tabmill.sources.inputs import read_table
from tabmill.sources.tables import FolderTables
from tabmill.workspace import unique_name
from tests.brute_force import multinomial_probabilities
from tests.support import assert_tables_equal, run_sql


def test_split_size_is_exact_and_scaling_uses_training_range(spark, rough_dir):
    clean = (
        run_sql(sql.CLEAN_WINES, rough_dir)
        .to_pandas()
        .set_index("sample_id")
        .sort_index()
    )
    actual = (
        queries.wine_split_and_scale(spark, rough_dir)
        .toPandas()
        .set_index("sample_id")
        .sort_index()
    )
    features = clean[[*MEASURES, "cellar_encoded"]]
    train = features[actual.split == "train"]
    assert len(features) - len(train) == math.ceil(len(features) / 5)
    expected = (features - train.min()) / (train.max() - train.min())
    pd.testing.assert_frame_equal(actual[features.columns], expected)


def test_gaussian_noise_is_independent_per_feature(spark, medium_dir):
    wines = (
        pd.read_parquet(f"{medium_dir}/wines.parquet")
        .set_index("sample_id")[MEASURES]
        .astype(float)
    )
    noise = (
        queries.wine_gaussian_noise(spark, medium_dir)
        .toPandas()
        .set_index("sample_id")[MEASURES]
        - wines
    )
    std_error = 1 / math.sqrt(len(wines))
    assert noise.count().equals(wines.count())
    assert (
        noise.mean().abs().max() < 6 * std_error
        and (noise.std() - 1.2).abs().max() < 4.5 * std_error
    )
    assert np.abs(noise.corr() - np.eye(len(MEASURES))).max(axis=None) < 5 * std_error


def test_classifier_converges_and_noise_reduces_accuracy(spark, medium_dir):
    scored = queries.wine_logistic_predictions(spark, medium_dir).toPandas()
    test = scored[scored.split == "test"]
    accuracy = (test.prediction == test.cultivar).mean()
    assert accuracy > scored.cultivar.value_counts(normalize=True).max() + 0.25

    clean = (
        run_sql(sql.CLEAN_WINES, medium_dir)
        .to_pandas()
        .set_index("sample_id")
        .loc[scored.sample_id]
    )
    features = clean[[*MEASURES, "cellar_encoded"]].to_numpy()
    train_mask = scored.split.to_numpy() == "train"
    scaled = (features - features[train_mask].min(axis=0)) / np.ptp(
        features[train_mask], axis=0
    )
    expected_probs = multinomial_probabilities(
        scaled[train_mask], scored.cultivar.to_numpy()[train_mask], scaled
    )
    assert scored.probability.to_numpy() == pytest.approx(
        expected_probs.max(axis=1), abs=1e-4
    )

    trials = sorted(queries.wine_noise_robustness(spark, medium_dir).collect())
    assert [(trial.trial, trial.test_rows) for trial in trials] == [
        (i, len(test)) for i in range(51)
    ]
    assert trials[0].accuracy == pytest.approx(accuracy)
    assert trials[0].ci_low < trials[0].noisy_mean < trials[0].ci_high < accuracy


def test_daily_runs_evaluate_only_a_winning_challenger(
    spark, medium_dir, tmp_path, monkeypatch
):
    wines = read_table(spark, medium_dir, "wines")
    database = unique_name("wines")

    def run_selection(df, run_id, **overrides):
        settings = replace(samples.DEFAULTS, **overrides)
        return jobs.select_feature_set(
            spark, df, str(tmp_path), run_id, database, settings
        )

    monday_result = run_selection(wines, "monday", champion_tolerance=1.0).toArrow()
    feature_sets = monday_result.to_pandas().set_index("feature_set")
    winner = feature_sets[feature_sets.chosen].squeeze()
    assert feature_sets.n_features.to_dict() == {
        "production": 14,
        "max": 105,
        "product": 105,
    }
    assert set(feature_sets.validation_rows) == {
        math.ceil((winner.fit_rows + winner.validation_rows) / 5)
    }
    assert (
        winner.validation_accuracy
        == feature_sets.validation_accuracy[["max", "product"]].max()
    )
    assert (
        feature_sets.validation_accuracy.min() > 0.7
        and winner.noisy_accuracy < winner.test_accuracy
    )
    assert feature_sets.test_accuracy.count() == 1
    assert not list(tmp_path.glob("monday/*_features*"))

    subset_df = wines.select("sample_id", "cultivar", "ash", "hue").toDF(
        "sample_id", "kind", "Ash.g", "A hue"
    )
    tuesday_result = run_selection(
        subset_df, "tuesday", label="kind", champion_tolerance=-1.0
    ).toPandas()
    assert tuesday_result.feature_set[tuesday_result.chosen].tolist() == ["production"]
    assert tuesday_result.test_accuracy.isna().all()
    assert not spark.catalog.tableExists(f"{database}.noise_trials")

    monkeypatch.setattr(
        samples, "clean", lambda *_: pytest.fail("a finished stage was redone")
    )
    assert_tables_equal(
        run_selection(wines, "monday", champion_tolerance=1.0), monday_result
    )
    assert spark.table(f"{database}.noise_trials").count() == 51


def test_pair_features_are_pairwise_maxima_and_products(spark, rough_dir, tmp_path):
    scaled_df = queries.wine_split_and_scale(spark, rough_dir)
    tables = FolderTables(spark, str(tmp_path))
    actual = {
        row.sample_id: row
        for row in jobs.stage_pair_features(tables, scaled_df).collect()
    }
    assert len(actual) == scaled_df.count()
    for row in scaled_df.collect():
        features = [row[name] for name in [*MEASURES, "cellar_encoded"]]
        pairs = list(combinations(features, 2))
        expected = (
            row.cultivar,
            row.split,
            features,
            [*map(max, pairs)],
            [*map(math.prod, pairs)],
        )
        assert actual[row.sample_id][1:] == expected
    for name in ("max_features", "product_features"):
        stored = {row.sample_id: list(row[2:]) for row in tables.read(name).collect()}
        assert stored == {
            sample_id: row[name]
            for sample_id, row in actual.items()
            if row.split == "train"
        }
