"""Column selection, renaming and type conversion."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tabmill.functions.expressions import Names, as_list, col, cols, quote_identifier
from tabmill.functions.numbers import to_double_or_null
from tabmill.functions.text import (
    parse_finite_double,
    parse_decimal,
    parse_whole_number,
)

Schema = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""

_TYPE_PREDICATES = {
    "numeric": lambda data_type: isinstance(data_type, NumericType),
    "integer": lambda data_type: isinstance(data_type, IntegralType),
    "floating": lambda data_type: isinstance(data_type, FloatType | DoubleType),
    "string": lambda data_type: isinstance(data_type, StringType),
    "non_numeric": lambda data_type: not isinstance(data_type, NumericType),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, for results such as metrics or coefficients."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def require_columns(df: DataFrame, columns: Names) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    available_cols = df.columns
    missing_cols = [name for name in as_list(columns) if name not in available_cols]
    if missing_cols:
        raise ValueError(
            f"The input lacks the columns {missing_cols}; it has {available_cols}."
        )


def select_columns(df: DataFrame, columns: Names) -> DataFrame:
    """Select the given columns in the order listed."""
    require_columns(df, columns)
    return df.select(*cols(columns))


def drop_columns(df: DataFrame, columns: Names) -> DataFrame:
    """Drop the given columns. Unknown names raise an error so a typo cannot leak a label into the features."""
    require_columns(df, columns)
    return df.drop(*as_list(columns))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two names can be swapped."""
    require_columns(df, new_names)
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def columns_of_type(df: DataFrame, kind: str, exclude: Names = ()) -> list[str]:
    """Return the names of columns matching ``kind``: numeric, integer, floating, string or non_numeric."""
    if kind not in _TYPE_PREDICATES:
        raise ValueError(
            f"Unknown kind of column {kind!r}; choose from {list(_TYPE_PREDICATES)}."
        )
    excluded = as_list(exclude)
    return [
        field.name
        for field in df.schema
        if _TYPE_PREDICATES[kind](field.dataType) and field.name not in excluded
    ]


def select_by_type(df: DataFrame, kind: str, exclude: Names = ()) -> DataFrame:
    """Select the columns returned by :func:`columns_of_type`."""
    return df.select(*cols(columns_of_type(df, kind, exclude)))


def cast_columns(df: DataFrame, columns: Names, data_type: str) -> DataFrame:
    """Cast columns to ``data_type``. Integer casts truncate toward zero, and failed casts return null."""
    return df.withColumns(
        {name: col(name).try_cast(data_type) for name in as_list(columns)}
    )


def nan_to_null(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (all by default), preserving their types."""
    target_cols = df.columns if columns is None else as_list(columns)
    float_cols = {
        name: col(name)
        for name in columns_of_type(df, "floating")
        if name in target_cols
    }
    return df.withColumns(
        {name: F.when(~F.isnan(value), value) for name, value in float_cols.items()}
    )


def coerce_numeric(df: DataFrame, columns: Names) -> DataFrame:
    """Convert columns to double. NaN values and strings that are not plain decimals become null."""
    converters = {
        "string": parse_decimal,
        "float": to_double_or_null,
        "double": to_double_or_null,
    }
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: converters.get(dtypes[name], lambda value: value.cast("double"))(
                col(name)
            )
            for name in as_list(columns)
        }
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces, but not tabs, from all string columns."""
    return df.withColumns(
        {name: F.trim(quote_identifier(name)) for name in columns_of_type(df, "string")}
    )


def _cast_if_needed(name: str, source_type: str, target_type: str) -> Column | str:
    if source_type == target_type:
        return quote_identifier(name)
    if source_type == "string" and target_type in ("int", "bigint"):
        return parse_whole_number(col(name), target_type).alias(name)
    if source_type == "string" and target_type == "double":
        return parse_finite_double(col(name)).alias(name)
    return col(name).try_cast(target_type).alias(name)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the columns in ``schema`` and cast them to their declared types. Failed casts return null."""
    require_columns(df, schema)
    dtypes = dict(df.dtypes)
    return df.select(
        *[
            _cast_if_needed(name, dtypes[name], target_type)
            for name, target_type in schema.items()
        ]
    )
