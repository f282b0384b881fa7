import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tabmill.sources import sinks
from tabmill.sources.files import scan_csv_subset
from tabmill.sources.inputs import (
    TableInput,
    add_hashed_row_id,
    read_files,
    repartition_small_scan,
)
from tests.support import assert_rows, get_physical_plan, table, write_files

FLIGHTS = TableInput(
    {"id": "bigint", "flight_year": "int", "tail_number": "string"},
    "id",
    aliases={"year": "flight_year"},
)


def test_table_input_accepts_dataframe_csv_or_parquet(spark, tmp_path):
    df = table(
        spark,
        "year int, tail_number string, flight_year int, id int",
        [(0, "007", 2019, 5)],
    )
    sinks.write_csv(df, str(tmp_path / "text"))
    sinks.write_parquet(df, str(tmp_path / "columns"))
    for source in (df, str(tmp_path / "text"), str(tmp_path / "columns")):
        assert_rows(FLIGHTS.open(spark, source), [(5, 2019, "007")])


def test_table_input_maps_csv_headers_and_assigns_row_ids(spark, tmp_path):
    header = "Year,Quarter,TailNumber\n"
    folder = write_files(
        tmp_path,
        {"2.csv": header + "2020,1,C\n", "1.csv": header + "2019,4,B\n2019,4,A\n"},
    )
    assert_rows(
        FLIGHTS.open(spark, folder), [(0, 2019, "B"), (1, 2019, "A"), (2, 2020, "C")]
    )
    assert "Scan csv" in get_physical_plan(
        FLIGHTS.only("tail_number").open(spark, folder)
    )


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    files = {
        "a [1] é.csv": "Year,TailNumber\n2019,A\n",
        "b.csv": 'Note,TailNumber,Year\n"x, y",B,2020\n',
    }
    folder = write_files(tmp_path, files)
    assert_rows(FLIGHTS.open(spark, folder), [(0, 2019, "A"), (1, 2020, "B")])
    assert_rows(
        scan_csv_subset(spark, folder, ["TailNumber", "Year"]),
        [("A", 2019), ("B", 2020)],
    )
    with pytest.raises(ValueError, match=r"c\.csv lacks the columns \['tail_number'\]"):
        FLIGHTS.open(spark, write_files(tmp_path, {"c.csv": "Year\n2021\n"}))


def test_hashed_row_ids_are_unique_across_files_and_stable_across_loads(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, dict.fromkeys(["a.csv", "b.csv"], "Year,TailNumber\n2019,A\n2019,A\n")
    )
    source = replace(FLIGHTS, numbering=add_hashed_row_id)
    b_ids, all_ids = (
        {row.id for row in source.open(spark, path).collect()}
        for path in (f"{folder}/b.csv", folder)
    )
    assert len(b_ids) == 2 and len(all_ids) == 4 and b_ids < all_ids


def test_missing_required_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="tail_number"):
        FLIGHTS.open(spark, write_files(tmp_path, {"1.csv": "id,Year\n1,2019\n"}))


def test_read_files_preserves_names_and_prunes_by_modification_time(spark, tmp_path):
    folder = write_files(tmp_path, {"old.csv": "old", "new é+50%.csv": "new\r\n"})
    os.utime(tmp_path / "old.csv", (1e9, 1e9))
    recent_df = read_files(spark, folder).filter(
        F.col("landed_at") >= "2002-01-01 00:00:00"
    )
    (tmp_path / "old.csv").unlink()
    assert_rows(recent_df.drop("landed_at"), [("new é+50%.csv", "new\r\n")])


def test_scan_is_repartitioned_only_when_it_has_few_partitions(spark):
    assert "Exchange" in get_physical_plan(
        repartition_small_scan(spark.range(99, numPartitions=1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.range(99, numPartitions=32), "id")
    )
