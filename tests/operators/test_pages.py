"""Tests for HTML table and list extraction, using synthetic pages."""

import random
from html.parser import HTMLParser

from tabmill.operators.pages import html_list_items, html_table_rows
from tests.support import assert_rows, get_physical_plan, table

TABLES_HTML = """<!DOCTYPE html><!-- <table><tr><th>comment</th></tr></table> -->
<script>if (a < b) document.write("<table>")</script><a title="<table>">link</a>
<table><tr><th>first table</th><td>0</td><td>0</td></tr></table>
<TABLE data-note='a > b'>
  <thead><tr><th>skipped</th><td>0</td><td>0</td></tr><tr><th>no cells</th></tr></thead>
  <tbody>
    <tr><th>skipped</th><td>0</td><td>0</td></tr>
    <TR><TH scope=row>&nbsp;18&ndash;24 </TH><th>other</th><TD>0</TD><TD> <b>9</b>.5&#160;</TD></TR>
    <tr><th>short</th><td>0</td></tr>
    <tr><td>no label</td><td>0</td></tr>
    <tr><th>a < b &amp;lt; c<td><table><tr><td>x</td><td>y</td></tr></table><td>unclosed
  </tbody>
  <tr><th>skipped</th><td>0</td><td>0</td></tr><tr><th></th><td>0</td><td></td></tr>
</TABLE>
<table><tr></tr><tr><th>third table</th><td>0</td><td>0</td></tr></table>"""

CARDS_HTML = """<div class="card-body-title"><li>no card</li></div><div data-class="card-body"></div>
<div class=card-body><li>first card</li></div><div class="CARD-BODY"></div>
<DIV id=x CLASS='wide
  card-body'>
  <div><div><li class="main last">one\n two</li></div></div>
  <!-- <li class="main">comment</li> </div> --><li class="mainland">Tom &amp; <i>Jo</i></li>
  <LI class="main">outer <ul><li>inner</li></ul> end</LI><li class="Main"> </li><link rel="x">
</DIV><li class="main">outside</li>"""


def make_pages_df(spark, *pages):
    return table(spark, "id int, html string", list(enumerate(pages)))


def test_extracts_rows_from_sections_of_selected_table(spark):
    rows = html_table_rows(
        make_pages_df(spark, TABLES_HTML, "<table></table>", "", None),
        "html",
        table=1,
        cell=1,
    )
    assert_rows(
        rows,
        [(0, 1, "18–24", "9.5"), (0, 2, "a < b &lt; c", "unclosed"), (0, 3, "", "")],
    )
    assert "Exchange" not in get_physical_plan(rows)


def test_extracts_card_items_up_to_matching_closing_tag(spark):
    selectors = {"main": (1, "main"), "all": (1, None), "absent": (2, None)}
    items = html_list_items(
        make_pages_df(spark, CARDS_HTML, "plain text", None), "html", selectors
    )
    expected = {
        "main": ["one\n two", "outer inner end"],
        "all": ["one\n two", "Tom & Jo", "outer inner end", "inner", ""],
    }
    assert_rows(
        items,
        [
            (0, topic, *item)
            for topic in expected
            for item in enumerate(expected[topic], start=1)
        ],
    )


class ItemCollector(HTMLParser):
    """Collect the text of the second card's list items using the standard library HTML parser."""

    def __init__(self):
        super().__init__()
        self.cards = 0
        self.open_divs = []
        self.open_items = []
        self.items = []

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            is_card = "card-body" in (dict(attrs).get("class") or "").split()
            self.cards += is_card
            self.open_divs.append(is_card and self.cards == 2)
        elif tag == "li":
            self.open_items.append([])
            if any(self.open_divs):
                self.items.append(self.open_items[-1])

    def handle_endtag(self, tag):
        if tag in ("div", "li"):
            (self.open_divs if tag == "div" else self.open_items).pop()

    def handle_data(self, data):
        for item in self.open_items:
            item.append(data)


def random_markup(rng, depth=0):
    if depth == 5 or rng.random() < 0.15:
        return rng.choice(
            [
                "",
                " é ",
                "&amp;",
                "&nbsp;x",
                "1 < 2",
                "<br/>",
                "<!-- </div><li> -->",
                "\n",
            ]
        )
    tag = rng.choice(["div", "DIV", "li", "Li", "b"])
    attributes = rng.choice(
        ["", ' class="card-body"', " id='>' class='a card-body'", " class=card-bodyx"]
    )
    inner_html = "".join(random_markup(rng, depth + 1) for _ in range(rng.randrange(5)))
    return f"<{tag}{attributes}>{inner_html}</{tag}>"


def test_list_items_match_html_parser_on_random_pages(spark):
    rng = random.Random(7)
    pages = [random_markup(rng) for _ in range(300)]
    expected = []
    for page_id, page in enumerate(pages):
        parser = ItemCollector()
        parser.feed(page)
        expected += [
            (page_id, "all", i, "".join(item).strip())
            for i, item in enumerate(parser.items, start=1)
        ]
    assert len(expected) > 100
    assert_rows(
        html_list_items(make_pages_df(spark, *pages), "html", {"all": (1, None)}),
        expected,
    )


def test_large_page_is_fully_parsed(spark):
    filler = (
        f"<p {'a=b ' * 5000}>{'word ' * 50_000}</p><!-- {'-' * 50_000} -->"
        + "<div>x</div>" * 2000
    )
    page = f'<div class="card-body">{filler}<li>last</li></div>'
    assert_rows(
        html_list_items(make_pages_df(spark, page), "html", {"all": (0, None)}),
        [(0, "all", 1, "last")],
    )
