"""Tests for loading monthly CSV files, using synthetic flight reports."""

from tabmill.plans.flights import jobs
from tabmill.plans.flights.reports import MONTHLY_FILES_INPUT, STUDY_SCHEMA
from tabmill.sources.tables import FolderTables
from tests.support import assert_rows, get_physical_plan, session_settings, write_files


def make_csv_text(columns, month, origins):
    rows = [
        {"flight_year": "2019", "flight_month": month, "origin": origin}
        for origin in origins
    ]
    return "\n".join(
        [
            ",".join(columns),
            *(",".join(row.get(name, "") for name in columns) for row in rows),
        ]
    )


FILES = {
    "january-b.csv": make_csv_text([*STUDY_SCHEMA], "01", ["C"]),
    "january-a.csv": make_csv_text(
        [*reversed(STUDY_SCHEMA)], "1", ["B", '" A, ""x"""']
    ),
    "july.csv": make_csv_text(["remark", *STUDY_SCHEMA], "7", ["D", "D"]),
}
EXPECTED_RECORDS = [
    (1, 1, "B"),
    (1, 2, ' A, "x"'),
    (1, 3, "C"),
    (7, 1, "D"),
    (7, 2, "D"),
]


def test_record_numbers_are_stable_when_month_is_reloaded(spark, tmp_path, both_plans):
    input_dir = write_files(tmp_path / "files", FILES)
    output = str(tmp_path / "output")
    for source in (input_dir, f"{input_dir}/july.csv"):
        loaded = jobs.load_monthly_files(spark, source, output)
        assert_rows(
            loaded.select("flight_month", "record_no", "origin"), EXPECTED_RECORDS
        )
    assert_rows(
        FolderTables(spark, output).read("records_per_month"),
        [(2019, 1, 3), (2019, 7, 2)],
    )


def test_generates_stable_report_ids_for_files_without_ids(spark, tmp_path):
    input_dir = write_files(tmp_path / "files", FILES)
    output = str(tmp_path / "output")
    expected = [
        ((201900 + month) * 10**12 + record_no, origin)
        for month, record_no, origin in EXPECTED_RECORDS
    ]
    for source in (input_dir, f"{input_dir}/july.csv"):
        assert_rows(
            jobs.write_monthly_partitions(spark, source, output).select(
                "report_id", "origin"
            ),
            expected,
        )


def test_records_are_numbered_without_sorting(spark, tmp_path):
    records = MONTHLY_FILES_INPUT.open(spark, write_files(tmp_path, FILES))
    assert "Sort" not in get_physical_plan(records)
    assert_rows(records.select("flight_month", "record_no", "origin"), EXPECTED_RECORDS)


def test_interleaved_months_are_numbered_in_order_across_file_splits(
    spark, tmp_path, both_plans
):
    months = [1] * 80 + [1, 2, None, 2] * 20 + [None] * 40 + [2] * 80
    lines = [
        make_csv_text([*STUDY_SCHEMA], str(month or ""), [f"A{i}"]).split("\n")[1]
        for i, month in enumerate(months)
    ]
    input_dir = write_files(
        tmp_path, {"year.csv": "\n".join([",".join(STUDY_SCHEMA), *lines])}
    )
    expected = [
        (month, months[: i + 1].count(month), f"A{i}") for i, month in enumerate(months)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        records = MONTHLY_FILES_INPUT.open(spark, input_dir)
    assert_rows(records.select("flight_month", "record_no", "origin"), expected)
