"""DuckDB SQL equivalents of the passenger queries that have exact results."""

from itertools import combinations

from tabmill.plans.sql_parts import NAN_TO_NULL, format_each

_NUMERIC_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")
_STRING_COLUMNS = ("sex", "ticket", "cabin", "embarked")

_VOCABULARY = """
{c}_codes AS (
    SELECT {c}, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS {c}_code
    FROM train WHERE {c} IS NOT NULL GROUP BY {c}
)"""
_IMPUTED_NUMERIC = f"coalesce({NAN_TO_NULL}, (SELECT avg({NAN_TO_NULL}) FROM train))"

_WITH_CODES = f"""
WITH train AS (SELECT * FROM passengers WHERE survived IS NOT NULL), {format_each(_VOCABULARY, _STRING_COLUMNS)}, coded AS (
    SELECT *, {format_each(_IMPUTED_NUMERIC + " AS imputed_{c}", _NUMERIC_COLUMNS)}
    FROM passengers {format_each("LEFT JOIN {c}_codes USING ({c})", _STRING_COLUMNS, " ")}
)
"""

FREQUENCY_CODES = f"""{_WITH_CODES}
SELECT passenger_id, {format_each("coalesce({c}_code, (SELECT count(*) FROM {c}_codes)) AS {c}_index", _STRING_COLUMNS)}
FROM coded
"""

_IMPUTED_STRING = "if({c}_code IS NULL, (SELECT {c} FROM {c}_codes WHERE {c}_code = 0), {c}) AS imputed_{c}"
IMPUTED = f"""{_WITH_CODES}
SELECT passenger_id, {format_each("imputed_{c}", _NUMERIC_COLUMNS)}, {format_each(_IMPUTED_STRING, _STRING_COLUMNS)} FROM coded
"""

_VALUES = [f"coalesce(imputed_{name}, 0)" for name in _NUMERIC_COLUMNS]
FEATURE_VECTORS = f"""{_WITH_CODES}
SELECT passenger_id, [
    {", ".join(f"{a} * {b}" for a, b in combinations(_VALUES, 2))}, {format_each("{c} * {c}", _VALUES)},
    {format_each("{c}", _VALUES)}, {format_each("coalesce({c}_code, 0)::DOUBLE", _STRING_COLUMNS)}
] AS features
FROM coded
"""
