"""Test the arguments passed to Spark's JDBC source. No database is required; the URL is a placeholder."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tabmill.sources import jdbc
from tests.support import NAN, assert_rows, table

URL = "jdbc:example://database.invalid/clinic"


@pytest.fixture
def calls(spark, monkeypatch):
    recorded_calls = []

    def fake_load(reader, **options):
        recorded_calls.append(options)
        return table(spark, "low_key int, high_key int", [(3, 90)])

    def fake_save(writer, **options):
        recorded_calls.append(options | {"rows": writer._df})

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    return recorded_calls


def test_scan_jdbc_queries_partition_bounds_from_database(spark, calls):
    jdbc.scan_jdbc(spark, URL, "exams", split_by="exam_id", numPartitions=4)
    assert 'MIN("exam_id")' in calls[1]["dbtable"]
    expected = {
        "dbtable": "exams",
        "partitionColumn": "exam_id",
        "lowerBound": 3,
        "upperBound": 90,
    }
    assert (
        expected | {"format": "jdbc", "url": URL, "numPartitions": 4}
    ).items() <= calls[2].items()


def test_replace_overwrites_table_and_writes_nan_as_null(spark, calls):
    jdbc.JdbcTables(spark, URL, user="analyst").replace(
        "wines", table(spark, "x double", [(NAN,)])
    )
    assert {
        "mode": "overwrite",
        "dbtable": "wines",
        "user": "analyst",
    }.items() <= calls[0].items()
    assert_rows(calls[0]["rows"], [(None,)])


def test_append_sets_create_table_column_types(spark, calls):
    jdbc.append_jdbc_table(
        table(spark, "name string", []), URL, "exams", {"name": "varchar(20)"}
    )
    assert {
        "mode": "append",
        "createTableColumnTypes": "`name` varchar(20)",
    }.items() <= calls[0].items()


def test_partition_column_is_configured_per_table(spark, calls):
    tables = jdbc.JdbcTables(spark, URL, split_by={"wines": "sample id"})
    tables.read("scaling")
    assert len(calls) == 1 and "partitionColumn" not in calls[0]
    tables.read("wines")
    assert (
        'MAX("sample id")' in calls[2]["dbtable"]
        and calls[3]["partitionColumn"] == "sample id"
    )
