"""Flight report schemas and record-level transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.numbers import (
    to_double_or_null,
    decode_values,
    hhmm_to_hours,
    rate_per_hour,
)
from tabmill.functions.text import parse_whole_number
from tabmill.operators.columns import nan_to_null, rename_columns, select_columns
from tabmill.operators.features import log1p_columns
from tabmill.operators.filters import dedup_keep_first, filter_threshold
from tabmill.sources.inputs import TableInput, add_group_row_number

KEY = "report_id"
MONTH = ("flight_year", "flight_month")
DAY = (*MONTH, "day_of_month")
AIRLINE = "reporting_airline"
DELAYS = ("dep_delay", "arr_delay")
CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
ARRIVAL_ORDER = ("received_at", KEY)

# Subset of the published report columns used in the study.
STUDY_SCHEMA = {
    "flight_year": "int",
    "flight_month": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "dep_time": "double",
    "crs_dep_time": "int",
    "arr_time": "double",
    "crs_arr_time": "int",
    "reporting_airline": "string",
    "flight_number_reporting_airline": "int",
    "tail_number": "string",
    "actual_elapsed_time": "double",
    "crs_elapsed_time": "double",
    "air_time": "double",
    "arr_delay": "double",
    "dep_delay": "double",
    "origin": "string",
    "dest": "string",
    "distance": "double",
    "taxi_in": "double",
    "taxi_out": "double",
    "cancelled": "double",
    "cancellation_code": "string",
    "diverted": "double",
    **dict.fromkeys(CAUSES, "double"),
}
EXTRACT_SCHEMA = {KEY: "bigint", **STUDY_SCHEMA}
REPORT_SCHEMA = {**EXTRACT_SCHEMA, "received_at": "timestamp_ntz"}

# Short column aliases used in the study.
SHORT_NAMES = {
    "reporting_airline": "unique_carrier",
    "flight_number_reporting_airline": "flight_num",
    "tail_number": "tail_num",
}
WEEKDAYS = {
    1: "Monday",
    2: "Tuesday",
    3: "Wednesday",
    4: "Thursday",
    5: "Friday",
    6: "Saturday",
    7: "Sunday",
}
LONG_FLIGHT_MINUTES = 500
TOP_SPEED_MPH = 650

_FLIGHT_KEYS = (*DAY, AIRLINE, "flight_number_reporting_airline", "origin")
_PUBLISHED_ALIASES = {"year": "flight_year", "month": "flight_month"}
_IDS_PER_MONTH = 10**12


def _month_number() -> Column:
    """Parse the raw year and month strings into a YYYYMM integer, treating ``07`` and ``7`` as the same month."""
    year, month = (
        F.coalesce(parse_whole_number(F.col(name), "bigint"), F.lit(0))
        for name in MONTH
    )
    return year * 100 + month


def _add_monthly_row_number(rows: DataFrame, key: str) -> DataFrame:
    return add_group_row_number(
        rows.withColumn("_month", _month_number()), key, "_month"
    ).drop("_month")


def _add_stable_ids(rows: DataFrame, key: str) -> DataFrame:
    """Add IDs built from the year, month and row number within the month, so they are stable across reloads."""
    return _add_monthly_row_number(rows, key).withColumn(
        key, _month_number() * _IDS_PER_MONTH + F.col(key)
    )


PUBLISHED_INPUT = TableInput(
    EXTRACT_SCHEMA, KEY, _PUBLISHED_ALIASES, numbering=_add_stable_ids
)
MONTHLY_FILES_INPUT = TableInput(
    {"record_no": "bigint", **STUDY_SCHEMA},
    "record_no",
    _PUBLISHED_ALIASES,
    numbering=_add_monthly_row_number,
)


def select_study_columns(flights: DataFrame) -> DataFrame:
    """Select the ID and study columns, replace NaN with null and apply the ``SHORT_NAMES`` aliases."""
    return rename_columns(
        nan_to_null(select_columns(flights, EXTRACT_SCHEMA)), SHORT_NAMES
    )


def deduplicate_reports(flights: DataFrame) -> DataFrame:
    """Keep the earliest received report per flight, with the flight's total report count in ``reports``."""
    reports = flights.select(*_FLIGHT_KEYS, KEY, "dest", *DELAYS, "received_at")
    deduplicated_df = dedup_keep_first(
        reports, _FLIGHT_KEYS, ARRIVAL_ORDER, [F.count("*").alias("reports")]
    )
    return nan_to_null(deduplicated_df.drop("received_at"))


def filter_long_flights(flights: DataFrame) -> DataFrame:
    """Return reports whose air time exceeds ``LONG_FLIGHT_MINUTES``."""
    return nan_to_null(filter_threshold(flights, "air_time", ">", LONG_FLIGHT_MINUTES))


def with_speed(flights: DataFrame) -> DataFrame:
    """Add the average airborne ``speed`` in miles per hour."""
    return flights.withColumn(
        "speed", to_double_or_null(rate_per_hour(F.col("distance"), F.col("air_time")))
    )


def derive_features(flights: DataFrame) -> DataFrame:
    """Add weekday name, log delays, decimal departure time and speed. Negative delays are clipped to zero."""
    return log1p_columns(with_speed(flights), DELAYS).withColumns(
        {
            "weekday": decode_values(F.col("day_of_week"), WEEKDAYS),
            "decimal_dep_time": hhmm_to_hours(F.col("crs_dep_time")),
            "plausible_speed": F.coalesce(
                F.col("speed") <= TOP_SPEED_MPH, F.lit(False)
            ),
        }
    )
