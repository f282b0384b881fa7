from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support import get_physical_plan

# Non-null columns of the tables that get injected missing values, followed by the tables that allow duplicate rows.
NON_NULL_COLUMNS = {
    "flights": [
        "report_id",
        "flight_year",
        "flight_month",
        "day_of_month",
        "origin",
        "dest",
        "received_at",
    ],
    "heart_exams": ["exam_id"],
    "passengers": ["passenger_id"],
    "wines": ["sample_id"],
    "scored_cases": [
        "case_id",
        "task",
        "run_date",
        "model_name",
        "model_rank",
        "logged_at",
    ],
}
TABLES_WITH_DUPLICATES = ("flights", "scored_cases")


def inject_missing_values(table: pa.Table, non_null_columns: list[str]) -> pa.Table:
    """Replace some values with null or NaN, selected by row ID so that duplicate rows stay identical."""
    ids = table.column(0).to_numpy()
    for index, field in enumerate(table.schema):
        if field.name not in non_null_columns:
            values = pc.if_else(
                (ids + 7 * index) % 61 == 0,
                pa.scalar(None, field.type),
                table[field.name],
            )
            if pa.types.is_floating(field.type):
                values = pc.if_else((ids + 11 * index) % 67 == 0, float("nan"), values)
            table = table.set_column(index, field.name, values)
    return table


@pytest.fixture(scope="session")
def rough_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the small tables, adding nulls and NaNs and duplicating one row until it is a third of its table."""
    output_dir = tmp_path_factory.mktemp("rough")
    for path in Path(small_dir).glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem in NON_NULL_COLUMNS:
            table = inject_missing_values(table, NON_NULL_COLUMNS[path.stem])
        if path.stem in TABLES_WITH_DUPLICATES:
            table = pa.concat_tables([table, table.take(np.full(len(table) // 2, 40))])
        pq.write_table(
            table.take(np.random.default_rng(0).permutation(len(table))),
            output_dir / path.name,
        )
    return str(output_dir)


@pytest.fixture
def fail_after(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a helper that makes selected calls to a function raise after completing, simulating a worst-case crash."""

    def inject_failure(target: object, name: str, *failing_calls: int) -> None:
        original, calls = getattr(target, name), []

        def failing_wrapper(*args: object, **kwargs: object) -> object:
            result = original(*args, **kwargs)
            calls.append(None)
            if len(calls) in failing_calls:
                raise OSError("stopped for the test")
            return result

        monkeypatch.setattr(target, name, failing_wrapper)

    return inject_failure


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plans of all checkpoints and Parquet writes, which the final result's plan omits."""
    plans = []

    def capture_plans(
        target: type, name: str, get_df: Callable[[object], DataFrame]
    ) -> None:
        original = getattr(target, name)

        def wrapper(self: object, *args: object, **kwargs: object) -> object:
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans
