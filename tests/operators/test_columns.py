import pytest

from tabmill.operators import columns
from tests.support import NAN, assert_rows, table


@pytest.fixture
def mixed(spark):
    return table(
        spark,
        "id bigint, `a.b` double, `full name` string, ok boolean",
        [(1, -2.7, " x\t ", True)],
    )


def test_select_drop_and_rename_use_literal_column_names(mixed):
    assert columns.select_columns(mixed, ["a.b", "id"]).columns == ["a.b", "id"]
    assert columns.drop_columns(mixed, "a.b").columns == ["id", "full name", "ok"]
    assert columns.rename_columns(mixed, {"id": "ok", "ok": "id"}).columns == [
        "ok",
        "a.b",
        "full name",
        "id",
    ]


@pytest.mark.parametrize(
    "operator",
    [columns.select_columns, columns.drop_columns, columns.conform_to_schema],
)
def test_error_lists_missing_columns(mixed, operator):
    with pytest.raises(ValueError, match=r"lacks the columns \['x', 'y'\]"):
        operator(mixed, {"id": "bigint", "x": "int", "y": "int"})


def test_selects_columns_by_type(mixed):
    assert columns.columns_of_type(mixed, "numeric", exclude="id") == ["a.b"]
    assert columns.columns_of_type(mixed, "integer") == ["id"]
    assert columns.select_by_type(mixed, "non_numeric").columns == ["full name", "ok"]


def test_cast_truncates_toward_zero_and_trim_preserves_tabs(mixed):
    assert_rows(
        columns.trim_strings(columns.cast_columns(mixed, "a.b", "int")),
        [(1, -2, "x\t", True)],
    )


def test_non_numeric_strings_and_nan_become_null(spark):
    df = table(
        spark,
        "text string, real float, whole int",
        [(" 63.0", NAN, 1), ("n/a", 0.5, None)],
    )
    coerced_df = columns.coerce_numeric(df, df.columns)
    assert {data_type for _, data_type in coerced_df.dtypes} == {"double"}
    assert_rows(coerced_df, [(63.0, None, 1.0), (None, 0.5, None)])
    assert columns.nan_to_null(df).dtypes == df.dtypes
    assert_rows(columns.nan_to_null(df).select("real"), [(None,), (0.5,)])


def test_conform_to_schema_casts_each_field_independently(spark):
    df = table(
        spark,
        "extra int, b string, a string",
        [(0, "1.5e1", "63.0"), (0, "junk", "63.5")],
    )
    conformed_df = columns.conform_to_schema(df, {"a": "int", "b": "double"})
    assert conformed_df.dtypes == [("a", "int"), ("b", "double")]
    assert_rows(conformed_df, [(63, 15.0), (None, None)])
