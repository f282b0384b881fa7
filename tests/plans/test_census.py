import csv
import math

from tabmill.plans.census import jobs, records
from tabmill.sources.inputs import read_lines, read_table
from tabmill.sources.tables import FolderTables
from tests.support import assert_rows, assert_tables_equal, write_files

# Synthetic census records with deliberately malformed fields.
COMPLETE_LINE = (
    '39, ?, 2000000000, "A", 13.9, Divorced, B\t, , C, D, -1.5, 0, 40, E, F, extra'
)
LINES = f"{COMPLETE_LINE}\n   \n39.0,,3000000000\n"


def test_fields_are_parsed_independently(spark, tmp_path):
    parsed = records.parse_records(
        read_lines(spark, write_files(tmp_path, {"a.csv": LINES}))
    )
    complete_row = (
        39,
        "?",
        2_000_000_000,
        '"A"',
        13,
        "Divorced",
        "B\t",
        "",
        "C",
        "D",
        -1,
        0,
        40,
        "E",
        "F",
    )
    assert_rows(parsed.drop("line_id"), [complete_row, (None,) * 15])


def test_csv_export_matches_returned_rows(spark, small_dir, tmp_path):
    input_dir = write_files(tmp_path / "lines", {"a.csv": LINES})
    output = tmp_path / "output"
    write_files(output / "features_csv", {"earlier.csv": "stale\nrow\n"})
    features = jobs.export_features(
        spark, input_dir, f"{small_dir}/marital_stats.parquet", str(output)
    )
    files = (output / "features_csv").glob("*.csv")
    written = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    returned = [
        ["" if value is None else str(value) for value in row]
        for row in features.collect()
    ]
    assert sorted(
        [row[name] for name in features.columns] for row in written
    ) == sorted(returned)
    assert len(returned) == 5

    tables = FolderTables(spark, str(output))
    assert_rows(
        tables.read("missing_values").drop("column_name").distinct(), [(1, 2, 1)]
    )
    assert_rows(tables.read("gain_by_status"), [("Divorced", 1, -1)])
    assert tables.read("divorced_preview").count() == 1


def test_rebalance_writes_eight_evenly_sized_files(spark, medium_dir, tmp_path):
    lines = read_table(spark, medium_dir, "census_lines")
    assert_tables_equal(
        jobs.rebalance_files(spark, lines, str(tmp_path)).drop("output_no"), lines
    )
    file_sizes = sorted(FolderTables(spark, str(tmp_path)).read("file_sizes").collect())
    expected_size = lines.count() / 8
    assert [(row.output_no, row.output_file[:10], row.files) for row in file_sizes] == [
        (i, f"part-0000{i}", 8) for i in range(8)
    ]
    assert all(
        abs(row.n - expected_size) < 5 * math.sqrt(expected_size) for row in file_sizes
    )


def test_quoted_fields_preserve_commas_and_quotes(spark, tmp_path):
    line = r'39," Self-emp, inc"," 77516", "A",13,," Clerk \"senior\" \\ \t", B'
    parsed = jobs.load_records(
        spark,
        write_files(tmp_path / "lines", {"a.csv": line}),
        str(tmp_path),
        quoted=True,
    )
    expected_fields = (
        39,
        "Self-emp, inc",
        77516,
        '"A"',
        13,
        None,
        r'Clerk "senior" \ \t',
        "B",
    )
    assert_rows(parsed.drop("line_id"), [expected_fields + (None,) * 7])
