"""Shared test helpers."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabmill.operators.columns import literal_table

NAN = float("nan")


def table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from ``rows`` and a DDL ``schema`` string."""
    columns = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return literal_table(spark, rows, columns)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = table(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        result for _, result in sorted(df.select("place", function(df.value)).collect())
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set Spark session configs temporarily and unset them on exit. Previous values are not restored."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files, preserving line endings, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB can wrongly infer that a column contains no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (2, value)


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float | int):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only ``columns`` if given."""
    table = _as_arrow(table)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return _sort_rows(list(zip(*values, strict=True)))


def assert_rows(table: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the table has exactly the expected rows, in any order and within floating-point tolerance."""
    found, expected = collect_sorted_rows(table), _sort_rows(expected)
    mismatches = [
        pair for pair in zip(found, expected, strict=False) if not _values_match(*pair)
    ]
    assert len(found) == len(
        expected
    ), f"{len(found)} rows instead of {len(expected)}: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (found, expected): {mismatches[:2]}"


def assert_tables_equal(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows."""
    found = _as_arrow(found)
    expected = _as_arrow(expected)
    assert (
        found.column_names == expected.column_names
    ), f"{found.column_names} != {expected.column_names}"
    for left, right in zip(found.schema, expected.schema, strict=True):
        assert (
            left.type.id == right.type.id
        ), f"{left.name} is {left.type} instead of {right.type}"
    assert_rows(found, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
