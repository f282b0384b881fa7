import csv
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabmill.sources import files, sinks
from tests.support import NAN, assert_rows, assert_tables_equal, table, write_files

SCHEMA = {"model": "string", "year": "int"}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " padded ",
        'a "quote", too',
        "two\nlines",
        "two\r\nlines",
        "back\\",
        "#",
        "é😀",
        None,
    ]
    df = table(
        spark, "text string, id int", [(text, i) for i, text in enumerate(texts)]
    )
    sinks.write_csv(df.repartition(3), str(tmp_path / "out"))
    assert_tables_equal(
        files.scan_csv(spark, str(tmp_path / "out"), multiline=True), df
    )
    assert_tables_equal(
        files.scan_csv_subset(spark, str(tmp_path / "out"), multiline=True), df
    )
    sinks.write_csv(df, str(tmp_path / "bare"), header=False)
    explicit_schema_df = files.scan_csv_with_schema(
        spark, str(tmp_path / "bare"), dict(df.dtypes), multiline=True
    )
    assert_tables_equal(explicit_schema_df, df)


def test_csv_types_are_inferred_across_files_or_overridden(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": "x,code\n1,007\n", "b.csv": "x,code\n1.5,8\n"}
    )
    assert files.scan_csv(spark, folder).dtypes == [("x", "double"), ("code", "int")]
    assert_rows(
        files.scan_csv(spark, folder, types={"code": "string"}),
        [(1.0, "007"), (1.5, "8")],
    )
    assert_rows(
        files.scan_csv(spark, folder, infer=False), [("1", "007"), ("1.5", "8")]
    )


def test_scan_csv_rejects_mismatched_headers(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"})
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        files.scan_csv(spark, folder).collect()


def test_explicit_schema_nulls_only_malformed_fields(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "a, 7\nb,n/a\nc\n"})
    assert_rows(
        files.scan_csv_with_schema(spark, folder, SCHEMA),
        [("a", 7), ("b", None), ("c", None)],
    )


def test_scan_csv_subset_selects_columns_and_first_n_rows(spark, tmp_path):
    folder = write_files(
        tmp_path, {"b.csv": "x,y\n3,0\n4,0\n5,0\n", "a.csv": "x,y\n9,0\n1,0\n"}
    )
    assert_rows(
        files.scan_csv_subset(spark, folder, ["x"], nrows=3), [(9,), (1,), (3,)]
    )


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    folder = write_files(
        tmp_path, {"part-100000-x.csv": "x\n2\n", "part-99999-x.csv": "x\n1\n"}
    )
    assert_rows(files.scan_csv_subset(spark, folder, nrows=1), [(1,)])


def test_scan_folder_unions_csv_json_and_xml(spark, tmp_path):
    contents = {
        "a.csv": "year,model\n2001,0640\n",
        "b.json": '{"model": "b ", "year": "unknown", "extra": 1}\n',
        "c.xml": "<root><row><model>c &amp; d</model><year>2003</year></row></root>",
        "d.txt": "ignored",
    }
    folder = write_files(tmp_path, contents)
    expected = [
        ("a.csv", "0640", 2001),
        ("b.json", "b ", None),
        ("c.xml", "c & d", 2003),
    ]
    assert_rows(files.scan_folder(spark, folder, SCHEMA), expected)
    assert_rows(files.scan_xml(spark, f"{folder}/c.xml", SCHEMA), [("c & d", 2003)])
    assert_rows(files.scan_jsonl(spark, f"{folder}/b.json").select("extra"), [(1,)])


def test_scan_folder_resolves_csv_headers_per_file(spark, tmp_path):
    contents = {
        "a.csv": "year,model\n2001,0640\n",
        "b.csv": "model,fuel,year\nb,diesel,2002\n",
        "c.csv": "model\nc\n",
        "empty.csv": "",
    }
    expected = [("a.csv", "0640", 2001), ("b.csv", "b", 2002), ("c.csv", "c", None)]
    assert_rows(
        files.scan_folder(spark, write_files(tmp_path, contents), SCHEMA), expected
    )


def test_scan_parquet_merges_schemas_by_column_name(spark, tmp_path):
    folder = str(tmp_path / "staging")
    sinks.write_parquet(table(spark, "a int, b double", [(1, NAN)]), folder)
    sinks.write_parquet(table(spark, "c string, a int", [("x", 2)]), folder, "append")
    assert_rows(
        files.scan_parquet(spark, folder).select(*"abc"),
        [(1, NAN, None), (2, None, "x")],
    )


def test_scan_text_preserves_empty_lines(spark, tmp_path):
    lines = files.scan_text(spark, write_files(tmp_path, {"a.txt": "one\n\n two\r\n"}))
    assert_rows(
        lines.drop("line_id"), [("a.txt", "one"), ("a.txt", ""), ("a.txt", " two")]
    )


def test_write_single_csv_writes_one_header_and_removes_temp_dir(spark, tmp_path):
    df = table(
        spark,
        "id int, at timestamp_ntz",
        [(i, datetime(2020, 1, 2, 3, 4, 5, 6)) for i in range(9)],
    )
    sinks.write_single_csv(df.repartition(3), str(tmp_path / "all.csv"))
    with open(tmp_path / "all.csv") as file:
        header, *rows = csv.reader(file)
    assert header == ["id", "at"]
    assert sorted(rows) == [[str(i), "2020-01-02T03:04:05.000006"] for i in range(9)]
    assert not [path for path in tmp_path.iterdir() if path.is_dir()]
    with pytest.raises(FileExistsError):
        sinks.write_single_csv(df, str(tmp_path / "all.csv"))


@pytest.mark.parametrize(
    "sink",
    [
        sinks.write_csv,
        sinks.write_parquet,
        lambda df, folder: sinks.write_text(df, folder, "%d", "id"),
    ],
)
def test_sinks_reject_existing_output_dir(spark, tmp_path, sink):
    with pytest.raises(AnalysisException, match="already exists"):
        sink(spark.range(1), str(tmp_path))


def test_overwrite_partitions_replaces_only_incoming_partitions(spark, tmp_path):
    df = table(spark, "month int, x int", [(1, 10), (2, 20)])
    sinks.overwrite_partitions(df, str(tmp_path), "month")
    updates_df = df.filter("month = 2").withColumn("x", F.lit(21))
    assert_rows(
        sinks.overwrite_partitions(updates_df, str(tmp_path), "month"),
        [(1, 10), (2, 21)],
    )
