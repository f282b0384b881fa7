import ast

from hypothesis import given
from hypothesis import strategies as st

from tabmill.functions import text
from tests.support import evaluate_column_function


def test_parse_decimal_accepts_only_sign_digits_and_fraction(spark):
    assert evaluate_column_function(
        spark, text.parse_decimal, ["63", " +63.50 ", "-0.5", "007"]
    ) == [63, 63.5, -0.5, 7]
    invalid_values = [
        "",
        ".5",
        "5.",
        "1e3",
        "58,5",
        "61 yrs",
        "\t5",
        "5\n",
        "NaN",
        "٣",
        "5d",
        None,
    ]
    assert evaluate_column_function(spark, text.parse_decimal, invalid_values) == [
        None
    ] * len(invalid_values)


def test_parse_finite_double_accepts_scientific_notation(spark):
    values = ["1e3", ".5", "5.", " 2\n", "1e999", "Infinity", "NaN", "0x10", "1f"]
    assert evaluate_column_function(spark, text.parse_finite_double, values) == [
        1000,
        0.5,
        5,
        2,
        None,
        None,
        None,
        None,
        None,
    ]


def test_integer_parsers_differ_on_fractions_and_reject_int32_overflow(spark):
    values = [
        "39",
        "39.0",
        "-39.9",
        "2147483647",
        "2147483648",
        "0.99999999999999999999",
    ]
    assert evaluate_column_function(spark, text.parse_integer, values) == [
        39,
        None,
        None,
        2**31 - 1,
        None,
        None,
    ]
    assert evaluate_column_function(spark, text.parse_whole_number, values) == [
        39,
        39,
        None,
        2**31 - 1,
        None,
        None,
    ]
    assert evaluate_column_function(spark, text.parse_truncated_decimal, values) == [
        39,
        39,
        -39,
        2**31 - 1,
        None,
        0,
    ]


def test_split_on_whitespace_handles_unicode_whitespace(spark):
    assert evaluate_column_function(
        spark, text.split_on_whitespace, [" a\xa0b\n  c ", ""]
    ) == [["a", "b", "c"], []]


def test_to_string_literal_matches_repr(spark):
    values = [
        "plain",
        "",
        "it's",
        'a "b"',
        "'\"",
        "back\\slash",
        "tab\t",
        "no\xa0break",
        "é😀",
    ]
    assert evaluate_column_function(spark, text.to_string_literal, values) == [
        repr(value) for value in values
    ]


@given(st.lists(st.text(st.sampled_from("a'\"\\\t\r\n\0 é")), min_size=20))
def test_to_string_literal_round_trips(spark, values):
    assert [
        ast.literal_eval(literal)
        for literal in evaluate_column_function(spark, text.to_string_literal, values)
    ] == values
