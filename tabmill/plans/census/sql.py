"""DuckDB reference SQL for the census queries with exact results."""

from tabmill.plans.census.records import FIELDS, NUMERIC_FIELDS
from tabmill.plans.sql_parts import SUMMARY_AGGREGATES, cells, format_each


def _parse_field(name: str) -> str:
    text = (
        f"trim(nullif(string_split(raw_line, ',')[{FIELDS.index(name) + 1}], ''), ' ')"
    )
    if name not in NUMERIC_FIELDS:
        return f"{text} AS {name}"
    pattern = "[+-]?[0-9]+" if name == "age" else r"[+-]?[0-9]+(\.[0-9]+)?"
    number = f"try_cast(trunc(try_cast({text} AS DOUBLE)) AS INT)"
    return f"if(regexp_full_match({text}, '{pattern}'), {number}, NULL) AS {name}"


_PRODUCTS = {
    f"{a}_x_{b}": f"{a}::BIGINT * {b}"
    for i, a in enumerate(NUMERIC_FIELDS)
    for b in NUMERIC_FIELDS[i:]
}

TYPED_RECORDS = f"""
SELECT line_id, {", ".join(map(_parse_field, FIELDS))} FROM census_lines WHERE trim(raw_line, ' ') <> ''
"""

_WITH_RECORDS = f"""
WITH records AS ({TYPED_RECORDS}),
     complete AS (SELECT * FROM records WHERE {format_each("{c} IS NOT NULL", FIELDS, " AND ")})
"""

_MISSING = """
SELECT '{c}' AS column_name, count(*) - count({c}) AS missing_rows, count(*) AS total_rows,
       (SELECT count(*) FROM complete) AS complete_rows
FROM records
"""
MISSING_COUNTS = _WITH_RECORDS + format_each(_MISSING, FIELDS, "UNION ALL")

GAIN_BY_STATUS = f"""{_WITH_RECORDS}
SELECT marital_status, count(*) AS n, avg(capital_gain) AS average_capital_gain FROM complete GROUP BY ALL
"""

DIVORCED_PREVIEW = f"""{_WITH_RECORDS}
SELECT * FROM complete WHERE marital_status = 'Divorced' ORDER BY line_id LIMIT 5
"""

FEATURES = f"""{_WITH_RECORDS}
SELECT complete.*, {", ".join(f"{product} AS {name}" for name, product in _PRODUCTS.items())}, marital_stats.*
FROM complete FULL JOIN marital_stats ON marital_status = marital_status_statistics
"""

AGE_BAND_SUMMARY = f"""
WITH band AS (SELECT * FROM ({FEATURES}) WHERE age BETWEEN 30 AND 50)
SELECT column_name, {SUMMARY_AGGREGATES}
FROM ({cells("band", [*NUMERIC_FIELDS, *_PRODUCTS, "male", "female"])}) GROUP BY ALL
"""
