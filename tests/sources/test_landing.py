import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabmill.sources import landing
from tabmill.sources.inputs import read_records
from tests.support import assert_rows, session_settings, table

SCHEMA = {"model": "string", "year": "int", "price": "double"}

# Synthetic files with intentionally malformed content.
FILES = {
    "a.csv": (
        "\ufeffprice,note,model,year\r\n\r\n"
        '1.5,x,"a, ""b""",2001\r\nask,x,0640 ,2002.0\n,\n1e999,,c,1,extra'
    ),
    "b.json": '{"model": 640, "year": 3000000000}\n\n{"model": "cut\n[]\n{"model": "", "price": 2}\n',
    "c.xml": "<root>\n <row><year> 2003 </year><model> é &lt;</model></row>\n <row/>\n</root>",
    "d.xml": "<root><row>",
    "e.xml": "<root><!-- <row/> --><row><year>1</year></row></root>",
    "empty.csv": "",
    "empty.xml": "",
    "header.csv": "model,year\n",
    "other.CSV": "model\nx",
    "other.csv.tmp": "model\nx",
}


@pytest.mark.parametrize("large_file_bytes", [landing.LARGE_FILE_BYTES, 20])
def test_parse_errors_affect_only_the_malformed_field_or_record(
    spark, large_file_bytes
):
    files_df = table(spark, "file_name string, body string", list(FILES.items()))
    parsed_df = landing.parse_files(files_df, SCHEMA, large_file_bytes)
    assert_rows(
        landing.get_valid_records(parsed_df),
        [
            ("a.csv", 1, 'a, "b"', 2001, 1.5),
            ("a.csv", 2, "0640 ", 2002, None),
            ("a.csv", 3, None, None, None),
            ("a.csv", 4, "c", 1, None),
            ("b.json", 1, "640", None, None),
            ("b.json", 4, None, None, 2.0),
            ("c.xml", 1, " é <", 2003, None),
            ("c.xml", 2, None, None, None),
            ("e.xml", 1, None, 1, None),
        ],
    )
    expected_corrupt = [
        ("b.json", 2, '{"model": "cut'),
        ("b.json", 3, "[]"),
        ("d.xml", 1, "<root><row>"),
    ]
    assert_rows(landing.get_corrupt_records(parsed_df), expected_corrupt)


def test_line_based_read_matches_whole_file_parsing(spark, tmp_path):
    """The long files span multiple input splits and exceed the size limit for whole-file reads."""
    contents = FILES | {
        "long.csv": "\nyear,model\r\n"
        + "".join(f"{year},a\rb\r\n\n" for year in range(400)),
        "long.json": "".join(f'{{"year": {year}}}\n' for year in range(400)),
    }
    for name, text in (contents | {"_hidden.csv": "model\nx"}).items():
        (tmp_path / name).write_bytes(text.encode())
    files_df = table(
        spark,
        "file_name string, body string",
        [*contents.items(), ("_hidden.csv", None)],
    )
    limits = {
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    expected = list(map(tuple, read_records(spark, files_df, SCHEMA).collect()))
    with session_settings(spark, limits):
        assert_rows(read_records(spark, str(tmp_path), SCHEMA), expected)


# XML fragments mapped to the expected `model` value of each record they contain.
XML_PARTS = {
    '<row note="x>y"/>': [None],
    "<row><model>a</model><!-- </row><row> --><year>1</year></row>": ["a"],
    "<row><model><![CDATA[</row><row>]]></model></row>": ["</row><row>"],
    "<row><Model>b</Model><model>c&amp;d</model><MODEL>e</MODEL></row>": ["c&d"],
    "<ROW><model>f</model></ROW>": [],
    "<?note <row/> ?><!-- <row/> -->": [],
    "<group><row><model>g</model></row></group>": [],
}


@given(st.lists(st.sampled_from(list(XML_PARTS)), min_size=8))
def test_small_and_large_xml_files_parse_identically(spark, parts):
    paddings = {"small.xml": "", "large.xml": " " * landing.LARGE_FILE_BYTES}
    bodies = [
        (name, f"<root>{''.join(parts)}{padding}</root>")
        for name, padding in paddings.items()
    ]
    parsed_df = landing.parse_files(
        table(spark, "file_name string, body string", bodies), {"model": "string"}
    )
    models = [model for part in parts for model in XML_PARTS[part]]
    assert_rows(
        parsed_df,
        [(name, *record, None) for name in paddings for record in enumerate(models, 1)],
    )
