"""Tests for the car offer jobs, using synthetic offers and a deliberately truncated JSON line."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tabmill.plans.cars import jobs
from tabmill.sources.landing import HIDDEN_FILE_MESSAGE
from tabmill.sources.tables import FolderTables
from tabmill.streaming.tables import AppendTable, UpsertTable
from tests.support import assert_rows, write_files

EARLY_FILES = {
    "a.json": '{"car_model": "x", "price": 0.125, "fuel": "Diesel"}\n{"car_mo\n{"price": 1}\n'
}
LATE_FILES = {"z.csv": "car_model,price\nx,\ny,2.675\n,3\n"}
EXPECTED_MERGED_ROWS = [
    ("x", None, None, None, "z.csv", 1, 2),
    ("y", None, 2.68, None, "z.csv", 2, 1),
    (None, None, 3, None, "z.csv", 3, 2),
]


def test_consolidate_folder_is_idempotent(spark, tmp_path):
    landing = write_files(tmp_path / "landing", EARLY_FILES | LATE_FILES)
    staging = str(tmp_path / "staging")
    jobs.consolidate_folder(spark, landing, staging)
    assert_rows(
        jobs.consolidate_folder(spark, landing, staging),
        [row[:-1] for row in EXPECTED_MERGED_ROWS],
    )
    tables = FolderTables(spark, staging)
    assert_rows(tables.read("unreadable_lines"), [("a.json", 2, '{"car_mo')])
    assert_rows(tables.read("shapes"), [(5, 6, "extracted"), (3, 6, "staged")])


def test_merge_retry_after_partial_failure_does_not_double_count_files(
    spark, tmp_path, fail_after
):
    landing = write_files(tmp_path / "landing", EARLY_FILES)
    output = str(tmp_path / "output")
    jobs.merge_new_files(spark, landing, output)
    write_files(tmp_path / "landing", LATE_FILES)
    fail_after(UpsertTable, "upsert", 1)
    with pytest.raises(OSError):
        jobs.merge_new_files(spark, landing, output)
    assert_rows(jobs.merge_new_files(spark, landing, output), EXPECTED_MERGED_ROWS)
    assert_rows(jobs.merge_new_files(spark, landing, output), EXPECTED_MERGED_ROWS)


def test_out_of_order_file_with_earlier_mtime_takes_precedence(
    spark, tmp_path, fail_after
):
    landing = write_files(tmp_path / "landing", LATE_FILES)
    output = str(tmp_path / "output")
    fail_after(UpsertTable, "upsert", 1)
    with pytest.raises(StreamingQueryException):
        jobs.stream_catalog(spark, landing, output)
    write_files(tmp_path / "landing", EARLY_FILES)
    os.utime(f"{landing}/a.json", (1e9, 1e9))
    expected = [
        ("x", None, 0.12, "Diesel", "a.json", 1, 2),
        EXPECTED_MERGED_ROWS[1],
        (None, None, 1, None, "a.json", 3, 2),
    ]
    assert_rows(jobs.stream_catalog(spark, landing, output), expected)


def test_unexpected_parquet_file_is_ignored_and_hidden_file_is_reported_as_unreadable(
    spark, tmp_path
):
    files = LATE_FILES | {
        "old.parquet": "not a table",
        "_b.csv": "car_model\nw\n",
        "_SUCCESS": "",
    }
    staging = str(tmp_path / "staging")
    assert (
        jobs.consolidate_folder(
            spark, write_files(tmp_path / "landing", files), staging
        ).count()
        == 3
    )
    assert_rows(
        FolderTables(spark, staging).read("unreadable_lines"),
        [("_b.csv", 1, HIDDEN_FILE_MESSAGE)],
    )


def test_backfill_merges_files_with_same_mtime_in_three_batches(spark, tmp_path):
    landing = write_files(
        tmp_path / "landing", {f"{i}.csv": "car_model\nx\n" for i in range(6)}
    )
    for path in (tmp_path / "landing").iterdir():
        os.utime(path, (1e9, 1e9))
    assert_rows(
        jobs.backfill_catalog(spark, landing, str(tmp_path)),
        [("x", None, None, None, "0.csv", 1, 6)],
    )
    merged_files = AppendTable(
        spark, f"{tmp_path}/merged_files", {"file_name": "string"}
    )
    assert [merged_files.read([batch]).count() for batch in merged_files.batches()] == [
        2,
        2,
        2,
    ]
