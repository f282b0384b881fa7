"""DuckDB SQL equivalents of the flight queries that have exact results."""

from collections.abc import Iterable

from tabmill.plans.flights.reports import CAUSES, DELAYS, REPORT_SCHEMA, STUDY_SCHEMA
from tabmill.plans.sql_parts import (
    SUMMARY_AGGREGATES,
    bin_index,
    box_statistics,
    cells,
    format_each,
    select_nan_as_null,
)

_MONTH_KEYS = "flight_year, flight_month"
_NUMERIC_COLUMNS = [
    name for name, data_type in STUDY_SCHEMA.items() if data_type != "string"
]
_DOUBLE_COLUMNS = [
    name for name, data_type in STUDY_SCHEMA.items() if data_type == "double"
]

# Shared CTEs: ``reports`` nulls out NaN, ``floored`` clips negative delays to zero, ``routes`` keeps the study routes.
_WITH_REPORTS = f"""
WITH reports AS (
    SELECT *, 60 * distance / nullif(air_time, 0) AS speed
    FROM (SELECT * REPLACE ({select_nan_as_null(_DOUBLE_COLUMNS)}) FROM flights)
), floored AS (
    SELECT *, {format_each("ln(1 + {c}) AS log_{c}", DELAYS)}
    FROM (SELECT * REPLACE ({format_each("if({c} < 0, 0, {c}) AS {c}", DELAYS)}) FROM reports)
), routes AS (
    SELECT * FROM floored WHERE origin = 'ORD' AND dest IN ('SFO', 'LGA')
)
"""


def _histograms(table: str, columns: Iterable[str], keys: str) -> str:
    return f"""{_WITH_REPORTS}, finite AS (
        SELECT * FROM ({cells(table, columns, keys)}) WHERE isfinite(v)
    ), ranges AS (
        SELECT {keys}, column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
               max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM finite GROUP BY ALL
    )
    SELECT {keys}, column_name, bin::INT AS bin_no, lo + bin * (hi - lo) / 25 AS bin_low,
           lo + (bin + 1) * (hi - lo) / 25 AS bin_high,
           count(*) FILTER (least(floor(25 * (v - lo) / (hi - lo)), 24) = bin) AS n
    FROM (SELECT *, unnest(range(25)) AS bin FROM ranges) JOIN finite USING ({keys}, column_name) GROUP BY ALL
    """


def _scatter(table: str, column_pairs: Iterable[tuple[str, str]], keys: str) -> str:
    points_sql = " UNION ALL ".join(
        f"SELECT {keys}, '{x}' AS x_column, '{y}' AS y_column, {x}::DOUBLE AS x, {y} AS y FROM {table}"
        for x, y in column_pairs
    )
    return f"""{_WITH_REPORTS}, binned AS (
        SELECT *, {bin_index("x", "chart")} AS x_bin, {bin_index("y", "chart")} AS y_bin
        FROM ({points_sql}) WHERE isfinite(x) AND isfinite(y)
        WINDOW chart AS (PARTITION BY {keys}, x_column, y_column)
    )
    SELECT * EXCLUDE (x, y), count(*) AS n, count(*) FILTER (y > x) AS above_diagonal FROM binned GROUP BY ALL
    """


MONTH_EXTRACT = f"""{_WITH_REPORTS}
SELECT * EXCLUDE (received_at, speed) RENAME (
    reporting_airline AS unique_carrier, flight_number_reporting_airline AS flight_num,
    tail_number AS tail_num
) FROM reports
"""

_FLIGHT_KEYS = f"{_MONTH_KEYS}, day_of_month, reporting_airline, flight_number_reporting_airline, origin"
FIRST_REPORTS = f"""{_WITH_REPORTS}
SELECT {_FLIGHT_KEYS}, report_id, dest, dep_delay, arr_delay, count(*) OVER (PARTITION BY {_FLIGHT_KEYS}) AS reports
FROM reports QUALIFY row_number() OVER (PARTITION BY {_FLIGHT_KEYS} ORDER BY received_at, report_id) = 1
"""

PREVIEW = f"""{_WITH_REPORTS}
SELECT {_MONTH_KEYS}, row_number() OVER (PARTITION BY {_MONTH_KEYS} ORDER BY report_id)::INT AS row_no, report_id,
       day_of_month, reporting_airline, origin, dest, crs_dep_time, dep_delay, arr_delay
FROM reports QUALIFY row_no <= 5
"""

LONG_FLIGHTS = f"""{_WITH_REPORTS}
SELECT report_id, {_MONTH_KEYS}, day_of_month, reporting_airline, tail_number, origin, dest, distance, air_time
FROM reports WHERE air_time > 500
"""

ROW_NUMBERS = """
SELECT row_number() OVER (ORDER BY received_at, report_id) - 1 AS row_id, report_id, origin, dest FROM flights
"""

DERIVED_FEATURES = f"""{_WITH_REPORTS}
SELECT report_id,
       CASE WHEN day_of_week BETWEEN 1 AND 7 THEN dayname(make_date(2024, 1, day_of_week))
            ELSE day_of_week::VARCHAR END AS weekday,
       arr_delay, dep_delay, log_arr_delay, log_dep_delay,
       floor(crs_dep_time / 100) + (crs_dep_time - 100 * floor(crs_dep_time / 100)) / 60 AS decimal_dep_time,
       speed, coalesce(speed <= 650, false) AS plausible_speed
FROM floored
"""

_LABEL_CODE = "if({c} IS NULL, NULL, dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1) AS {c}_encoded"
LABEL_CODES = f"""
SELECT report_id, {format_each(_LABEL_CODE, ["reporting_airline", "tail_number", "origin", "dest"])} FROM flights
"""

MONTHLY_PROFILE = f"""
SELECT {_MONTH_KEYS}, column_name, {SUMMARY_AGGREGATES}, (count(*) - count(v)) / count(*) AS missing_share,
       count(DISTINCT v) AS distinct_values,
       if(count(DISTINCT v) >= 100, 'Continuous', 'Categorical') AS var_type
FROM ({cells("flights", _NUMERIC_COLUMNS, _MONTH_KEYS)}) GROUP BY ALL
"""

_NULL_FLAG = (
    f"SELECT {_MONTH_KEYS}, '{{c}}' AS column_name, {{c}} IS NULL AS gap FROM reports"
)
MISSING_FRACTIONS = f"""{_WITH_REPORTS}
SELECT {_MONTH_KEYS}, column_name, count(*) FILTER (gap) AS missing_rows,
       round_even(100 * missing_rows / count(*), 0) / 100 AS missing_share
FROM ({format_each(_NULL_FLAG, STUDY_SCHEMA, " UNION ALL ")}) GROUP BY {_MONTH_KEYS}, column_name HAVING missing_share > 0
"""

CATEGORY_COUNTS = f"""
SELECT {_MONTH_KEYS}, column_name, v AS column_value, count(*) AS n
FROM ({cells("flights", _NUMERIC_COLUMNS, _MONTH_KEYS)}) WHERE v IS NOT NULL GROUP BY {_MONTH_KEYS}, column_name, v
QUALIFY count(*) OVER (PARTITION BY {_MONTH_KEYS}, column_name) < 100
"""

_DISTINCT = """
SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(*) AS total_rows,
       31 AS total_columns
FROM reports
"""
DISTINCT_COUNTS = _WITH_REPORTS + format_each(_DISTINCT, REPORT_SCHEMA, "UNION ALL")

MONTHLY_HISTOGRAMS = _histograms("reports", ["crs_dep_time", *DELAYS], _MONTH_KEYS)
ROUTE_HISTOGRAMS = _histograms("routes", DELAYS, f"{_MONTH_KEYS}, dest")

MONTHLY_SCATTER = _scatter(
    "reports",
    [
        ("dep_delay", "arr_delay"),
        ("crs_dep_time", "arr_delay"),
        ("distance", "air_time"),
    ],
    _MONTH_KEYS,
)
ROUTE_SCATTER = f"""
SELECT * EXCLUDE (x_column, y_column)
FROM ({_scatter("routes", [("dep_delay", "arr_delay")], f"{_MONTH_KEYS}, dest")})
"""

_BOX_COLUMNS = [
    *DELAYS,
    "air_time",
    "distance",
    "taxi_in",
    "taxi_out",
    *CAUSES,
    "speed",
]
MONTHLY_BOX_STATS = box_statistics(
    _WITH_REPORTS + cells("reports", _BOX_COLUMNS, _MONTH_KEYS),
    f"{_MONTH_KEYS}, column_name",
)
CAUSE_BOX_STATS = box_statistics(cells("flights", CAUSES), "column_name")

LOG_DELAY_SUMMARY = f"""{_WITH_REPORTS}
SELECT {_MONTH_KEYS}, column_name, {SUMMARY_AGGREGATES}
FROM ({cells("floored", [*DELAYS, "log_dep_delay", "log_arr_delay"], _MONTH_KEYS)}) GROUP BY ALL
"""

ROUTE_DAILY_STATS = f"""{_WITH_REPORTS}
SELECT {_MONTH_KEYS}, dest, column_name, v::INT AS day_value, count(*) AS n, avg(dep_delay) AS mean_dep_delay,
       avg(arr_delay) AS mean_arr_delay, count(*) FILTER (arr_delay > dep_delay) AS lost_time_rows
FROM ({cells("routes", ["day_of_month", "day_of_week"], f"{_MONTH_KEYS}, dest, dep_delay, arr_delay")})
WHERE v IS NOT NULL GROUP BY ALL
"""

MONTHLY_SUMMARY = f"""{_WITH_REPORTS}
SELECT {_MONTH_KEYS}, count(*) AS n_rows, count(*) FILTER (air_time > 500) AS long_flights,
       count(*) FILTER (speed <= 650) AS plausible_speed_rows, median(speed) AS median_speed,
       avg(arr_delay) AS mean_arr_delay, avg(if(arr_delay < 0, 0, arr_delay)) AS mean_floored_arr_delay,
       avg(ln(1 + if(arr_delay < 0, 0, arr_delay))) AS mean_log_arr_delay,
       count(*) FILTER (origin = 'ORD' AND dest = 'SFO') AS ord_sfo_rows,
       count(*) FILTER (origin = 'ORD' AND dest = 'LGA') AS ord_lga_rows
FROM reports GROUP BY ALL
"""

AIRLINE_DELAYS = f"""{_WITH_REPORTS}
SELECT reporting_airline, count(dep_delay) AS n, avg(dep_delay) AS dep_delay_mean,
       CASE WHEN n < 3 THEN NULL WHEN min(dep_delay) = max(dep_delay) THEN 0
            ELSE skewness(dep_delay) END AS dep_delay_skew
FROM reports WHERE reporting_airline IS NOT NULL GROUP BY reporting_airline
"""

DELAY_SUMMARY = f"""{_WITH_REPORTS}
SELECT column_name, {SUMMARY_AGGREGATES} FROM (
    {cells("reports", CAUSES)}
    UNION ALL
    SELECT 'airline_mean_dep_delay', avg(dep_delay)
    FROM reports WHERE reporting_airline IS NOT NULL GROUP BY reporting_airline
) GROUP BY ALL
"""

CAUSE_CORRELATIONS = _WITH_REPORTS + "UNION ALL".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM reports WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in CAUSES for b in CAUSES)

DAILY_DELAYS = f"""{_WITH_REPORTS}
SELECT {_MONTH_KEYS}, day_of_month, reporting_airline, count(*) AS reports,
       count(*) FILTER (cancelled = 1) AS cancelled_reports, avg(dep_delay) AS mean_dep_delay
FROM (SELECT DISTINCT ON (report_id) * FROM reports) GROUP BY ALL
"""
