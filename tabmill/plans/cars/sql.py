"""DuckDB reference SQL for the car queries. XML is parsed by regex and only predefined entities are decoded."""

from tabmill.plans.cars.offers import OFFER_SCHEMA
from tabmill.plans.sql_parts import format_each

_CSV_VALUES = """
list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda value: if(value LIKE '"%"', replace(value[2:-2], '""', '"'), value)
)
"""
_XML_VALUE = """
regexp_extract(line, '<{c}>(.*?)</{c}>', 1, 's').replace('&lt;', '<').replace('&gt;', '>')
    .replace('&quot;', '"').replace('&apos;', '''').replace('&amp;', '&')
"""

_WITH_OFFERS = rf"""
WITH files AS (
    SELECT *,
           coalesce(nullif(regexp_extract(file_name, '\.(csv|json|xml)$', 1), ''), 'ignored') AS file_format
    FROM car_files
), pieces AS (
    SELECT file_name, file_format, unnest(parts) AS line, unnest(generate_series(1, len(parts))) AS line_no
    FROM (
        SELECT file_name, file_format,
               if(file_format = 'xml', regexp_extract_all(body, '(?s)<row/>|<row>.*?</row>'),
                  list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '')) AS parts
        FROM files
    )
), lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
    FROM pieces
), csv_lines AS (
    SELECT file_name, line_no, {_CSV_VALUES} AS fields FROM lines WHERE file_format = 'csv'
), texts AS (
    SELECT file_name, record.line_no - 1 AS record_no,
           {format_each("record.fields[list_position(header.fields, '{c}')] AS {c}", OFFER_SCHEMA)}
    FROM csv_lines record JOIN csv_lines header USING (file_name)
    WHERE header.line_no = 1 AND record.line_no > 1
    UNION ALL
    SELECT file_name, line_no, {format_each("json_extract_string(line, '$.{c}')", OFFER_SCHEMA)}
    FROM lines WHERE file_format = 'json' AND is_object
    UNION ALL
    SELECT file_name, line_no, {format_each(_XML_VALUE, OFFER_SCHEMA)} FROM lines WHERE file_format = 'xml'
), offers AS (
    SELECT file_name, record_no::INT AS record_no, nullif(car_model, '') AS car_model,
           if(regexp_full_match(year_of_manufacture, '\s*[+-]?[0-9]+(\.0+)?\s*'),
              try_cast(year_of_manufacture AS INT), NULL) AS year_of_manufacture,
           if(isfinite(try_cast(price AS DOUBLE)), try_cast(price AS DOUBLE), NULL) AS price,
           nullif(fuel, '') AS fuel
    FROM texts
)
"""


def _first_offers(order_by: str) -> str:
    return f"""{_WITH_OFFERS}
    SELECT car_model, year_of_manufacture, round_even(price * 100, 0) / 100 AS price, fuel, file_name,
           record_no, count(*) OVER (PARTITION BY car_model) AS offers
    FROM offers JOIN files USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY car_model ORDER BY {order_by}, file_name, record_no) = 1
    """


OFFERS = f"{_WITH_OFFERS} SELECT * FROM offers"

UNREADABLE_LINES = f"""{_WITH_OFFERS}
SELECT file_name, line_no::INT AS record_no, line AS raw_text
FROM lines WHERE file_format = 'json' AND NOT is_object
"""

FILE_AUDIT = f"""{_WITH_OFFERS}
SELECT file_name, file_format, count(record_no) AS records,
       count(record_no) FILTER ({format_each("{c} IS NULL", OFFER_SCHEMA, " OR ")}) AS incomplete_records,
       (SELECT count(*) FROM lines
        WHERE lines.file_name = files.file_name AND file_format = 'json' AND NOT is_object) AS broken_lines,
       count(DISTINCT car_model) AS distinct_models
FROM files LEFT JOIN offers USING (file_name) GROUP BY files.file_name, file_format
"""

MERGED_CATALOG = _first_offers("file_format")
CONSOLIDATED_OFFERS = f"SELECT * EXCLUDE (offers) FROM ({MERGED_CATALOG})"
FIRST_LANDED_CATALOG = _first_offers("landed_at")
