import html
from html.entities import html5

from tabmill.functions.entities import decode_entities
from tests.support import evaluate_column_function


def test_decode_entities_matches_html_unescape(spark):
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F600,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    texts = [
        "".join(f"&{name}z " for name in html5),
        "".join(
            f"&#{code_point};&#x00{code_point:X}g&#X{code_point:x};"
            for code_point in code_points
        ),
        "&amp;lt; &notit; &unknown; AT&T & &# &#x; &; &&amp &#x0; &",
        "plain",
        "",
    ]
    assert evaluate_column_function(spark, decode_entities, [*texts, None]) == [
        *map(html.unescape, texts),
        None,
    ]
