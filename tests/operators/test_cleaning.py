import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabmill.operators import cleaning
from tabmill.operators.cleaning import Cleaner
from tabmill.operators.profiling import describe, describe_distribution
from tests.support import (
    NAN,
    assert_rows,
    assert_tables_equal,
    get_physical_plan,
    table,
)


def column(spark, values, data_type="double"):
    return table(spark, f"id int, x {data_type}", list(enumerate(values)))


def collect_values(df):
    return [row.x for row in sorted(df.collect())]


def test_replaces_missing_and_invalid_values_with_constants(spark):
    df = column(spark, [None, -9, 0, 1, 22], "int")
    assert collect_values(cleaning.null_invalid(df, "x", F.col("x") <= 0)) == [
        None,
        None,
        None,
        1,
        22,
    ]
    assert collect_values(cleaning.fill_constant(df, {"x": 2.5})) == [2.5, -9, 0, 1, 22]
    assert collect_values(cleaning.replace_range_constant(df, "x", 7, 0, 1)) == [
        None,
        7,
        0,
        1,
        7,
    ]
    assert collect_values(cleaning.clean_flags(df, "x")) == [0, -9, 0, 1, 0]


def test_constant_replacement_treats_nan_as_missing(spark):
    df = column(spark, [NAN])
    assert collect_values(cleaning.fill_constant(df, {"x": 1})) == [1]
    assert collect_values(cleaning.replace_range_constant(df, "x", 7, 0, 1)) == [None]


def test_imputers_fill_only_missing_values_with_expected_statistic(spark):
    observed = [1.0, 1.0, 2.0, 5.0, 9.0, 9.0]
    cleaner = Cleaner.of(column(spark, [None, NAN, *observed]), "x")
    fill_values = {
        cleaner.impute_median: 3.5,
        cleaner.impute_median_discrete: 2,
        cleaner.impute_mode: 1,
        cleaner.impute_max: 9,
    }
    for impute, fill_value in fill_values.items():
        assert collect_values(impute("x").rows) == [fill_value, fill_value, *observed]


def test_imputes_missing_values_with_median_computed_after_range_replacement(spark):
    cleaner = Cleaner.of(column(spark, [0, 0, 110, 130, None], "int"), "x")
    assert collect_values(cleaner.replace_range_median({"x": (100, None)}).rows) == [
        55,
        55,
        110,
        130,
        82.5,
    ]


def test_chained_cleaning_steps_match_pandas(spark):
    rng = np.random.default_rng(3)
    raw = pd.Series([*rng.integers(0, 30, 80), 900, -400, *[NAN] * 15], dtype="float64")
    imputed = raw.fillna(raw.median())
    cleaned = imputed.mask(
        (imputed - imputed.mean()).abs() > 3 * imputed.std(ddof=0), imputed.median()
    )
    scaled = (cleaned - cleaned.mean()) / cleaned.std(ddof=0)

    cleaner = Cleaner.of(column(spark, raw.tolist()), "x")
    result = cleaner.impute_median("x").outliers_to_median("x").standard_scale("x")
    assert collect_values(result.rows) == pytest.approx(scaled.tolist())
    assert_tables_equal(
        describe_distribution(result.distribution), describe(result.rows, "x")
    )
    assert "Exchange" not in get_physical_plan(result.rows)
    assert_rows(
        cleaner.impute_median("x").outliers("id", "x").select("old_value"),
        [(900,), (-400,)],
    )


def test_cleaning_handles_all_null_and_constant_columns(spark):
    df = table(spark, "none int, same double", [(None, 0.1), (None, 0.1), (None, None)])
    cleaner = (
        Cleaner.of(df, df.columns)
        .impute_mode(df.columns)
        .outliers_to_median(df.columns)
    )
    assert_rows(cleaner.standard_scale(df.columns).rows, [(None, 0.0)] * 3)


def test_value_at_exactly_three_standard_deviations_is_not_an_outlier(spark):
    flags = [1.0] + [0.0] * 9
    assert (
        collect_values(
            Cleaner.of(column(spark, flags), "x").outliers_to_median("x").rows
        )
        == flags
    )


def test_cleaner_rejects_undeclared_columns(spark):
    with pytest.raises(ValueError, match="were not named"):
        Cleaner.of(column(spark, [1.0]), "x").impute_max("id")


def test_drop_outliers_processes_columns_sequentially(spark):
    inliers = [(i % 2, i % 2, 0.1) for i in range(30)]
    df = table(
        spark, "a int, b int, same double", [*inliers, (500, 500, 0.1), (0, 20, 0.1)]
    )
    # The first outlier masks the second in column b unless filtering on column a has already removed it.
    assert cleaning.drop_outliers(df, ["same", "a", "b"]).count() == 30
    assert cleaning.drop_outliers(df, ["b", "a"]).count() == 31


def test_drop_outliers_matches_pandas_and_keeps_missing_values(spark):
    rng = np.random.default_rng(6)
    values = rng.standard_t(8, size=(2000, 3))
    values[rng.random(values.shape) < 0.01] = NAN
    values[:40] = 100
    expected = pd.DataFrame(values, columns=list("abc"))
    for name in "abc":
        expected = expected[
            ~(
                (expected[name] - expected[name].mean()).abs()
                >= 3.01 * expected[name].std()
            )
        ]
    df = table(
        spark,
        "id int, a double, b double, c double",
        [(i, *row) for i, row in enumerate(values)],
    )
    assert sorted(
        row.id for row in cleaning.drop_outliers(df, list("abc")).collect()
    ) == list(expected.index)
