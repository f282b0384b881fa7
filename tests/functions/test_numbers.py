import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmill.functions import draws, numbers
from tests.support import NAN, evaluate_column_function


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.135, 2.675, -0.125, 1234.5678, 1e15]
    assert (
        evaluate_column_function(spark, numbers.round_half_even, values, "double")
        == np.round(values, 2).tolist()
    )


def test_missing_values_propagate_as_null(spark):
    assert evaluate_column_function(
        spark, numbers.to_double_or_null, [1.5, NAN, None], "double"
    ) == [1.5, None, None]
    assert evaluate_column_function(
        spark, numbers.clip_lower, [-3.0, 2.0, None], "double"
    ) == [0, 2, None]


def test_is_finite_is_false_for_nan_and_infinity(spark):
    values = [0.0, NAN, float("inf"), float("-inf"), None]
    assert evaluate_column_function(spark, numbers.is_finite, values, "double") == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_hhmm_times_are_converted_without_validation(spark):
    times = [1330, 0, 2400, 1090, None]
    assert evaluate_column_function(spark, numbers.hhmm_to_hours, times, "int") == [
        13.5,
        0,
        24,
        11.5,
        None,
    ]
    assert evaluate_column_function(spark, numbers.hhmm_to_minutes, times, "int") == [
        810,
        0,
        1440,
        690,
        None,
    ]


def test_rate_per_hour_is_null_for_zero_or_null_duration(spark):
    rates = evaluate_column_function(
        spark,
        lambda minutes: numbers.rate_per_hour(F.lit(100), minutes),
        [30, 0, None],
        "int",
    )
    assert rates == [200, None, None]


def test_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    def assign_bin(value):
        return numbers.equal_width_bin(value, F.lit(0.0), F.lit(10.0), 5)

    assert evaluate_column_function(
        spark, assign_bin, [0.0, 1.9, 2.0, 9.9, 10.0], "double"
    ) == [0, 0, 1, 4, 4]


def test_unknown_codes_pass_through(spark):
    labels = evaluate_column_function(
        spark, lambda code: numbers.decode_values(code, {1: "one"}), [1, 9, None], "int"
    )
    assert labels == ["one", "9", None]


def test_random_draws_match_distribution_and_are_uncorrelated(spark):
    columns = [
        draws.uniform(["id"], 1, "a"),
        draws.uniform(["id"], 1, "b"),
        draws.normal(["id"], 1, "a"),
    ]
    uniform_a, uniform_b, normal = np.array(
        spark.range(20_000).select(*columns).collect()
    ).T
    assert 0 <= uniform_a.min() and uniform_a.max() < 1
    assert np.quantile(uniform_a, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.015
    )
    assert np.quantile(normal, [0.1587, 0.5, 0.9772]) == pytest.approx(
        [-1, 0, 2], abs=0.06
    )
    assert np.abs(np.corrcoef([uniform_a, uniform_b, normal]) - np.eye(3)).max() < 0.03
