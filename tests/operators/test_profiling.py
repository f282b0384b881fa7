import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabmill.operators import profiling
from tabmill.operators.distribution import Distribution
from tests.support import NAN, assert_rows, table

CELLS = st.one_of(
    st.none(), st.just(NAN), st.integers(-3, 3).map(float), st.floats(-1e6, 1e6)
)


def nan_to_none(values):
    return [None if pd.isna(value) else float(value) for value in values]


@settings(max_examples=3)
@given(st.lists(CELLS, min_size=12, max_size=60))
@example([1.0, 2.0, 3.0, 10.0])
def test_describe_matches_pandas(spark, both_plans, values):
    expected = pd.Series(values, dtype="float64").describe()
    actual = profiling.describe(
        table(spark, "`x.y` double", [(value,) for value in values])
    )
    assert_rows(actual, [("x.y", expected["count"], *nan_to_none(expected.iloc[1:]))])


def test_describe_handles_columns_with_too_few_values(spark):
    df = table(
        spark,
        "none int, one int, same double",
        [(None, value, 0.1) for value in (4, None, None)],
    )
    expected = [
        ("none", 0, *[None] * 7),
        ("one", 1, 4, None, *[4] * 5),
        ("same", 3, 0.1, 0, *[0.1] * 5),
    ]
    assert_rows(profiling.describe(df), expected)
    assert_rows(profiling.describe(df.limit(0), "one"), [("one", 0, *[None] * 7)])


def test_mode_is_smallest_on_ties_and_lower_median_is_observed_value(spark, both_plans):
    df = table(
        spark, "x int", [(9,), (9,), (2,), (2,), (1,), (5,), (None,), (None,), (None,)]
    )
    assert_rows(
        profiling.column_stats(Distribution.of(df, "x")), [("x", 3, 6, 9, 2, 3.5, 2)]
    )


def test_column_is_categorical_in_low_cardinality_groups(spark):
    rows = [
        ("a", 0.0),
        ("a", -0.0),
        ("a", NAN),
        ("a", 1.0),
        (None, 1.0),
        (None, 2.0),
        (None, 3.0),
    ]
    distribution = Distribution.of(
        table(spark, "g string, x double", rows), "x", by="g"
    )
    profile = profiling.profile(distribution, continuous_from=3)
    assert_rows(
        profile.select("g", "missing_share", "distinct_values", "var_type"),
        [("a", 0.25, 2, "Categorical"), (None, 0.0, 3, "Continuous")],
    )
    assert_rows(
        profiling.category_counts(distribution, continuous_from=3),
        [("a", "x", 0, 2), ("a", "x", 1, 1)],
    )


@pytest.fixture
def gaps(spark):
    rows = [("NaN", 0.0, 1), ("", -0.0, 1), (None, NAN, 1), ("", None, None)]
    return table(spark, "text string, real double, whole int", rows)


def test_float_nan_counts_as_missing_but_nan_and_empty_strings_do_not(gaps):
    assert_rows(profiling.table_shape(gaps), [(4, 3)])
    assert_rows(
        profiling.missing_counts(gaps),
        [("text", 1, 4, 2), ("real", 2, 4, 2), ("whole", 1, 4, 2)],
    )
    assert_rows(
        profiling.distinct_counts(gaps),
        [("text", 2, 4, 3), ("real", 1, 4, 3), ("whole", 1, 4, 3)],
    )
    assert_rows(profiling.value_counts(gaps, "whole"), [(1, 3), (None, 1)])


def test_missing_fractions_are_rounded_half_to_even_before_filtering(spark):
    columns = {f"gaps_{n}": F.when(F.col("id") >= n, 1) for n in (1, 3, 5)}
    fractions = profiling.missing_fractions(spark.range(200).withColumns(columns))
    assert_rows(fractions, [("gaps_3", 3, 0.02), ("gaps_5", 5, 0.02)])


def test_skewness_is_bias_corrected(spark):
    groups = {
        "skewed": [1.0, 2.0, 3.0, 10.0, NAN],
        "same": [0.1] * 3,
        "pair": [1.0, 2.0],
        "none": [None],
    }
    df = table(
        spark,
        "g string, x double",
        [(g, x) for g, values in groups.items() for x in values],
    )
    series = {g: pd.Series(values, dtype="float64") for g, values in groups.items()}
    expected = [
        (g, x.count(), *nan_to_none([x.mean(), x.skew()])) for g, x in series.items()
    ]
    assert_rows(profiling.group_skewness(df, "g", "x"), expected)
    assert_rows(profiling.group_mean(df, "g", "x"), [row[:3] for row in expected])


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 2.0, 0.1, None),
        (2.0, NAN, 0.1, None),
        (3.0, 5.0, 0.1, None),
        (7.0, 6.0, 0.1, None),
    ]
    matrix = pd.DataFrame(rows, columns=list("abcd"), dtype="float64").corr()
    df = table(spark, "a double, b double, c double, d double", rows)
    actual = profiling.correlation_matrix(df, df.columns)
    expected = [
        (a, b, *nan_to_none([matrix.loc[a, b]])) for a in "abcd" for b in "abcd"
    ]
    assert_rows(actual.drop("n"), expected)
    counts = actual.where("column_a = 'a'").select("column_b", "n")
    assert_rows(counts, [("a", 4), ("b", 3), ("c", 4), ("d", 0)])


def test_approximate_profile_is_within_error_bounds(spark):
    num_rows = 300_000
    columns = {"few": (F.col("id") % 3).cast("double"), "none": F.lit(NAN)}
    profile = profiling.profile_approx(
        spark.range(num_rows, numPartitions=6).withColumns(columns)
    )
    stats_by_column = {row.column_name: row for row in profile.collect()}
    id_stats = stats_by_column["id"]
    assert (id_stats.n, id_stats.min_value, id_stats.max_value) == (
        num_rows,
        0,
        num_rows - 1,
    )
    assert (
        np.abs(
            np.array([id_stats.q1, id_stats.median, id_stats.q3]) / num_rows
            - [0.25, 0.5, 0.75]
        ).max()
        < 0.001
    )
    assert id_stats.distinct_estimate == pytest.approx(num_rows, rel=0.03)
    assert tuple(stats_by_column["few"]) == ("few", num_rows, 0, 0, 1, 2, 2, 3)
    assert tuple(stats_by_column["none"]) == (
        "none",
        0,
        None,
        None,
        None,
        None,
        None,
        0,
    )
