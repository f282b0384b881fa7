import csv

from hypothesis import given
from hypothesis import strategies as st

from tabmill.functions import records
from tests.support import evaluate_column_function


@given(
    st.lists(st.text(st.sampled_from('ab ,"'), min_size=1, max_size=12), min_size=40)
)
def test_split_csv_line_matches_csv_module(spark, lines):
    assert evaluate_column_function(spark, records.split_csv_line, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_parse_json_record_requires_exactly_one_object(spark):
    def parse_line(line):
        return records.parse_json_record(line, ["a", "b"])

    valid_lines = ['{"a": "x", "b": 2, "c": [1]}', " {} ", '{"a": 640, "b": null}']
    assert evaluate_column_function(spark, parse_line, valid_lines) == [
        ("x", "2"),
        (None, None),
        ("640", None),
    ]
    # These synthetic lines are intentionally invalid.
    invalid_lines = [
        '{"a": "x"',
        '{"a": 1} z',
        "{}{}",
        "{},{}",
        "[{}]",
        "{}]",
        "{'a': 1}",
        "null",
        "5",
        " ",
    ]
    assert evaluate_column_function(spark, parse_line, invalid_lines) == [None] * len(
        invalid_lines
    )


def test_parse_xml_records_extracts_rows_directly_under_root(spark):
    documents = [
        "<r><row id='1'><a> x &amp; <![CDATA[<y>]]></a></row><!-- <row/> --><row/><deep><row/></deep></r>",
        "<r/>",
        "<r><row>",
    ]
    actual = evaluate_column_function(
        spark, lambda document: records.parse_xml_records(document, ["a"]), documents
    )
    assert actual == [[(" x & <y>",), (None,)], [], None]


def test_parse_json_record_preserves_number_formatting(spark):
    lines = [
        '{"a": 1.50, "b": 1e3}',
        '{"b": -7, "x": "\\": 1.0,", "a": -0.10 }',
        '{"a": 01.5}',
        '{1.5: "a"}',
    ]
    actual = evaluate_column_function(
        spark, lambda line: records.parse_json_record(line, ["a", "b"]), lines
    )
    assert actual == [("1.50", "1e3"), ("-0.10", "-7"), None, None]
