"""Tests against hand-computed results, using synthetic input with deliberate data errors."""

from datetime import datetime

from tabmill.operators.columns import literal_table
from tabmill.plans.cars import offers
from tabmill.plans.flights import reports
from tabmill.plans.rates import extraction
from tests.support import NAN, assert_rows, table


def make_sparse_table(spark, schema, columns, rows):
    """Build a DataFrame with the given columns populated and all other schema columns null."""
    return literal_table(
        spark,
        [[dict(zip(columns, row)).get(name) for name in schema] for row in rows],
        schema,
    )


def test_deduplicate_reports_keeps_earliest_and_breaks_ties_by_lowest_id(spark):
    early = datetime(2019, 1, 1)
    late = datetime(2019, 1, 2)
    rows = [
        (1, "ORD", late, 1.0),
        (3, "ORD", early, 3.0),
        (2, "ORD", early, NAN),
        *[(4, "SFO", late, 4.0)] * 2,
    ]
    flights = make_sparse_table(
        spark,
        reports.REPORT_SCHEMA,
        ["report_id", "origin", "received_at", "arr_delay"],
        rows,
    )
    deduplicated = reports.deduplicate_reports(flights).select(
        "origin", "report_id", "arr_delay", "reports"
    )
    assert_rows(deduplicated, [("ORD", 2, None, 3), ("SFO", 4, 4.0, 2)])


def test_audit_files_reports_format_and_counts_per_file(spark):
    files = {
        "a.csv": "car_model,year_of_manufacture,price,fuel\nx,2001,5,Gas\nx,old,5,Gas\ny,2002,6,Gas\n",
        "b.json": '{"car_model": "x"}\n{"car_mo\n',
        "c.xml": "<root/>",
        "d.txt": "car_model\nx\n",
    }
    audit = offers.audit_files(
        table(spark, "file_name string, body string", list(files.items()))
    )
    expected = [
        ("csv", 3, 1, 0, 2),
        ("json", 1, 1, 1, 1),
        ("xml", 0, 0, 0, 0),
        ("ignored", 0, 0, 0, 0),
    ]
    assert_rows(audit, [(name, *counts) for name, counts in zip(files, expected)])


def test_smoking_rates_use_latest_successfully_fetched_national_pages(spark):
    def make_table_html(*age_bands):
        rows = "".join(
            f"<tr><th>{band}</th>{'<td>0</td>' * 9}<td>{rate}</td></tr>"
            for band, rate in age_bands
        )
        return (
            f"<table></table><table><tbody><tr><th>Age</th></tr>{rows}</tbody></table>"
        )

    def make_card_html(*sentences):
        items = "".join(
            f'<li class="main">Some 9 in each 100 {sentence}</li>'
            for sentence in sentences
        )
        return f'<div class="card-body"><ul>{items}</ul></div>'

    cards_html = make_card_html() * 2 + make_card_html(
        "surveyed men (12.0%)", "surveyed women (9.5%)"
    )
    cards_html += make_card_html("residents aged 19–21 years (7.0%)")
    pages = [
        (
            1,
            "national",
            "table",
            datetime(2024, 1, 1),
            200,
            make_table_html(("18–20", 1)),
        ),
        (
            2,
            "national",
            "table",
            datetime(2024, 2, 1),
            200,
            make_table_html(("18&ndash;20", 2), ("20–20", 3)),
        ),
        (
            3,
            "national",
            "table",
            datetime(2024, 3, 1),
            503,
            make_table_html(("18–20", 4)),
        ),
        (4, "north", "table", datetime(2024, 4, 1), 200, make_table_html(("18–20", 5))),
        (5, "national", "cards", datetime(2024, 1, 1), 200, cards_html),
    ]
    rates = extraction.smoking_rates(
        literal_table(spark, pages, extraction.PAGES_INPUT.schema)
    )
    expected_by_age = [(18, 2.0, None), (19, 2.0, 7.0), (20, 3.0, 7.0), (21, None, 7.0)]
    assert_rows(rates, [(*row, 12.0, 9.5) for row in expected_by_age])
