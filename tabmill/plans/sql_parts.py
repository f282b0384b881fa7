"""DuckDB SQL fragments shared across datasets."""

from collections.abc import Iterable

NAN_TO_NULL = "if(isnan({c}), NULL, {c})::DOUBLE"
"""Template for :func:`format_each` that replaces NaN with null and casts the column to double."""


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{c}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(c=name) for name in names)


def select_nan_as_null(columns: Iterable[str]) -> str:
    """Build a select list that replaces NaN with null and preserves column names."""
    return format_each(NAN_TO_NULL + " AS {c}", columns)


def cells(table: str, columns: Iterable[str], id_cols: str = "") -> str:
    """Build a query that unpivots ``columns`` into ``column_name`` and the value ``v``, which is null if missing."""
    id_prefix = f"{id_cols}, " if id_cols else ""
    template = (
        f"SELECT {id_prefix}'{{c}}' AS column_name, {NAN_TO_NULL} AS v FROM {table}"
    )
    return format_each(template, columns, " UNION ALL ")


def parse_decimal_sql(expr: str) -> str:
    """Build an expression that parses a plain decimal string as a double, or returns null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN trim({expr})::DOUBLE END"


def bin_index(value: str, window: str) -> str:
    """Build an expression that assigns ``value`` to one of 25 equal-width bins over its range in a named window."""
    low = f"min({value}) OVER {window}"
    high = f"max({value}) OVER {window}"
    return f"if({high} > {low}, least(floor(25 * ({value} - {low}) / ({high} - {low})), 24), 0)::INT"


def box_statistics(subquery: str, group_keys: str) -> str:
    """Build a query for quartiles, whiskers and outlier counts. ``subquery`` must have the schema of :func:`cells`."""
    return f"""
    WITH boxed AS (
        SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.75) OVER box AS q3
        FROM ({subquery}) WHERE v IS NOT NULL WINDOW box AS (PARTITION BY {group_keys})
    ), fenced AS (
        SELECT *, greatest(q1 - v, v - q3) <= 1.5 * (q3 - q1) * (1 + 1e-10) AS inside FROM boxed
    )
    SELECT {group_keys}, count(*) AS n, q1, median(v) AS median, q3, min(v) FILTER (inside) AS whisker_low,
           max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM fenced GROUP BY ALL
    """


SUMMARY_AGGREGATES = """
    count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
    median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
"""
