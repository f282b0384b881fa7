import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmill.operators import encoding, features, scaling
from tabmill.operators.distribution import Distribution
from tabmill.operators.words import word_count
from tests.support import NAN, assert_rows, table


def test_integer_products_do_not_overflow(spark):
    df = table(spark, "a int, b int", [(2**31 - 1, None)])
    products = features.pairwise_products(df, ["a", "b"], include_self=True)
    assert products.columns[2:] == ["a_x_a", "a_x_b", "b_x_b"]
    assert_rows(products.drop("a", "b"), [((2**31 - 1) ** 2, None, None)])
    assert features.pairwise_products(df, ["a", "b"]).columns[2:] == ["a_x_b"]
    assert features.square_columns(df, "a").first().a_squared == (2**31 - 1) ** 2


def test_pairwise_max_skips_missing_values(spark):
    df = table(spark, "a double, b double", [(1.0, 2.0), (NAN, -1.0), (None, NAN)])
    assert_rows(
        features.pairwise_max(df, ["a", "b"]).select("max_a_b"), [(2,), (-1,), (None,)]
    )


def test_log1p_clips_negative_values_to_zero(spark):
    df = table(spark, "x double", [(-5.0,), (math.e - 1,), (NAN,)])
    assert_rows(
        features.log1p_columns(df, "x"), [(0, 0), (math.e - 1, 1), (None, None)]
    )


def test_gaussian_noise_is_independent_across_columns_and_skips_missing_values(spark):
    df = spark.range(10_000).withColumns(
        {"a": F.lit(5), "b": F.lit(0.0), "gap": F.lit(NAN)}
    )
    noisy = features.add_gaussian_noise(df, "id", ["a", "b", "gap"], std=2.0).toArrow()
    a = noisy["a"].to_numpy()
    b = noisy["b"].to_numpy()
    assert (a.mean(), a.std(), np.corrcoef(a, b)[0, 1]) == pytest.approx(
        (5, 2, 0), abs=0.08
    )
    assert noisy["gap"].null_count == 10_000


def test_minmax_parameters_are_fitted_on_training_data_only(spark):
    schema = "x double, same int, none int"
    train_df = table(spark, schema, [(2.0, 7, None), (6.0, 7, None), (NAN, None, None)])
    parameters = scaling.minmax_parameters(train_df, train_df.columns)
    assert_rows(
        parameters, [("x", 2, 6, 0.25), ("same", 7, 7, 1), ("none", None, None, None)]
    )
    test_df = table(spark, schema, [(10.0, 9, 1), (NAN, 7, None)])
    assert_rows(
        scaling.minmax_scale(test_df, parameters), [(2, 2, None), (None, 0, None)]
    )


def test_impute_mean_uses_unrounded_training_mean(spark):
    train_df = table(spark, "x int, none double", [(0, NAN), (1, None), (None, None)])
    imputed = scaling.impute_mean(
        train_df, scaling.column_means(train_df, train_df.columns)
    )
    assert_rows(
        imputed.select("imputed_x", "imputed_none"), [(0, None), (1, None), (0.5, None)]
    )


def make_text_df(spark, *values):
    return table(spark, "t string, none string", [(value, None) for value in values])


def test_label_encode_orders_by_unicode_code_point(spark, both_plans):
    values = ["b", "B", "", "é", "b ", "😀", "～", "b", None]
    ranks = {value: rank for rank, value in enumerate(sorted(set(values) - {None}))}
    encoded = encoding.label_encode(make_text_df(spark, *values), ["t", "none"])
    assert_rows(encoded, [(value, None, ranks.get(value), None) for value in values])


def test_frequency_index_and_category_imputation_are_fitted_on_training_data(
    spark, both_plans
):
    train_df = make_text_df(spark, "z", "z", "b", "a", None, None, None)
    test_df = make_text_df(spark, "z", "a", "b", "new", None)
    indexed = encoding.frequency_index(train_df, test_df, test_df.columns).drop("none")
    assert_rows(
        indexed, [("z", 0, 0), ("a", 1, 0), ("b", 2, 0), ("new", 3, 0), (None, 3, 0)]
    )
    imputed = encoding.impute_category(train_df, test_df, test_df.columns).drop(
        *test_df.columns
    )
    assert_rows(imputed, [(text, None) for text in "zabzz"])


def test_one_hot_keeps_all_levels_and_encodes_missing_values_as_zeros(spark):
    df = table(spark, "cp double, kind string", [(4.0, "a"), (-0.5, None), (NAN, "a")])
    levels = encoding.get_category_levels(df, df.columns)
    assert encoding.get_category_levels(Distribution.of(df, "cp"), "cp") == {
        "cp": levels["cp"]
    }
    encoded = encoding.one_hot(df, levels)
    assert encoded.columns == ["cp_-0.5", "cp_4", "kind_a"]
    assert_rows(encoded, [(0, 1, 1), (1, 0, 0), (0, 0, 1)])


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="codes instead of flags"):
        encoding.get_category_levels(
            spark.range(encoding.MAX_ONE_HOT_COLUMNS + 1), "id"
        )


def test_word_count_splits_on_single_spaces_only(spark):
    lines = table(
        spark, "line string", [("the The the,  the",), ("",), ("a\tb a\tb",), (None,)]
    )
    assert_rows(
        word_count(lines, "line", min_count=2), [("the", 2), ("", 2), ("a\tb", 2)]
    )
