"""DuckDB SQL equivalents of the heart queries that have exact results.

Each step operates on unpivoted values and computes column statistics with window functions.
"""

from collections.abc import Iterable

from tabmill.plans.heart.cleaning import ENRICHED, FLAGS, MODELLING
from tabmill.plans.heart.exams import CLINICAL, CATEGORICAL_COLUMNS, CONTINUOUS_COLUMNS
from tabmill.plans.rates.sql import SMOKING_RATES
from tabmill.plans.sql_parts import (
    SUMMARY_AGGREGATES,
    bin_index,
    box_statistics,
    cells,
    format_each,
    parse_decimal_sql,
    select_nan_as_null,
)


def _column_name_in(columns: Iterable[str]) -> str:
    return "column_name IN (" + format_each("'{c}'", columns) + ")"


def _with_statistics(values_sql: str) -> str:
    return f"""
    SELECT exam_id, column_name, v, avg(v) OVER alike AS mean, median(v) OVER alike AS median,
           quantile_disc(v, 0.5) OVER alike AS lower_median, max(v) OVER alike AS max_value,
           if(min(v) OVER alike < max(v) OVER alike, stddev_pop(v) OVER alike, NULL) AS std,
           first_value(v) OVER (PARTITION BY column_name ORDER BY copies DESC, v) AS mode_value
    FROM (SELECT *, count(v) OVER (PARTITION BY column_name, v) AS copies FROM ({values_sql}))
    WINDOW alike AS (PARTITION BY column_name)
    """


def _replace_values(values_sql: str, replacement_expr: str) -> str:
    return f"SELECT exam_id, column_name, {replacement_expr} AS v FROM ({_with_statistics(values_sql)})"


def _pivot_columns(columns: Iterable[str]) -> str:
    return format_each("max(v) FILTER (column_name = '{c}') AS {c}", columns)


_AGE = parse_decimal_sql("age")

TYPED_EXAMS = f"""
SELECT * REPLACE (CASE WHEN {_AGE} > 0 THEN {_AGE} END AS age,
                  {select_nan_as_null(["thaldur", "thaltime", "oldpeak"])})
FROM heart_exams
"""

_CELLS = f"WITH typed AS ({TYPED_EXAMS}) {cells('typed', CLINICAL, 'exam_id')}"
_IMPUTED = _replace_values(
    _CELLS,
    f"coalesce(v, CASE WHEN {_column_name_in(CONTINUOUS_COLUMNS)} THEN median WHEN {_column_name_in(CATEGORICAL_COLUMNS)} THEN mode_value END)",
)
_REPAIRED = _replace_values(_IMPUTED, "if(abs(v - mean) > 3 * std, median, v)")
_SCALED = _replace_values(
    _REPAIRED,
    f"if({_column_name_in(CONTINUOUS_COLUMNS)}, coalesce((v - mean) / std, v * 0), v)",
)

FILL_VALUES = f"""
SELECT column_name, count(*) - count(v) AS missing_rows, count(v) AS n,
       max_value, mode_value, median, lower_median
FROM ({_with_statistics(_CELLS)}) GROUP BY ALL
"""

IMPUTED_EXAMS = (
    f"SELECT exam_id, {_pivot_columns(CLINICAL)} FROM ({_IMPUTED}) GROUP BY exam_id"
)

OUTLIER_REPAIRS = f"""
SELECT exam_id, column_name, v AS old_value, (v - mean) / std AS z_score, median AS new_value
FROM ({_with_statistics(_IMPUTED)}) WHERE abs(v - mean) > 3 * std
"""

REPAIRED_SUMMARY = (
    f"SELECT column_name, {SUMMARY_AGGREGATES} FROM ({_REPAIRED}) GROUP BY column_name"
)

SCALED_BOX_STATS = box_statistics(
    f"SELECT * FROM ({_SCALED}) WHERE {_column_name_in(['age', 'trestbps', 'chol', 'thalach', 'oldpeak'])}",
    "column_name",
)

PULSE_SCATTER = f"""
WITH exams AS (
    SELECT {_pivot_columns(["age", "trestbps", "thalach", "target"])} FROM ({_REPAIRED}) GROUP BY exam_id
), binned AS (
    SELECT column_name AS x_column, {bin_index("v", "chart")} AS x_bin, {bin_index("thalach", "chart")} AS y_bin,
           target::INT AS target
    FROM ({cells("exams", ["age", "trestbps"], "thalach, target")})
    WHERE isfinite(v) AND isfinite(thalach) WINDOW chart AS (PARTITION BY column_name)
)
SELECT *, count(*) AS n FROM binned GROUP BY ALL
"""

MODEL_READY = f"""
WITH flagged AS (
    SELECT *, column_name || '_' || if(v = floor(v), v::BIGINT::VARCHAR, v::VARCHAR) AS flag FROM ({_SCALED})
)
SELECT exam_id, {_pivot_columns(CONTINUOUS_COLUMNS)},
       coalesce(string_agg(flag, ',' ORDER BY flag) FILTER ({_column_name_in(CATEGORICAL_COLUMNS)}), '') AS flags_set,
       {_pivot_columns(["target"])}
FROM flagged GROUP BY exam_id
"""

_MODELLING_CELLS = f"""
WITH aged AS (SELECT * REPLACE ({_AGE} AS age) FROM heart_exams) {cells("aged", MODELLING, "exam_id")}
"""
_PATIENT_CODES = ["sex", "painloc", "painexer", "cp"]
_TEST_MEASURES = ["trestbps", "oldpeak", "thaldur", "thalach"]
_LOW_PRESSURE = "column_name = 'trestbps' AND v < 100"
_OLDPEAK_OUT_OF_RANGE = "column_name = 'oldpeak' AND (v < 0 OR v > 4)"

_BY_MEDIAN = _replace_values(
    _replace_values(
        _MODELLING_CELLS, f"if({_LOW_PRESSURE} OR {_OLDPEAK_OUT_OF_RANGE}, median, v)"
    ),
    f"""CASE WHEN {_column_name_in([*_PATIENT_CODES, "exang", "slope"])} THEN coalesce(v, mode_value)
             WHEN {_column_name_in(_TEST_MEASURES)} THEN coalesce(v, median)
             WHEN {_column_name_in(FLAGS)} THEN if(v <= 1, v, 0) ELSE v END""",
)
CLEAN_BY_MEDIAN = (
    f"SELECT exam_id, {_pivot_columns(MODELLING)} FROM ({_BY_MEDIAN}) GROUP BY exam_id"
)

_BY_CONSTANT = _replace_values(
    _replace_values(
        _MODELLING_CELLS,
        f"""coalesce(v, CASE WHEN {_column_name_in(_PATIENT_CODES)} THEN max_value
                             WHEN {_column_name_in(_TEST_MEASURES)} THEN lower_median END)""",
    ),
    f"""CASE WHEN {_LOW_PRESSURE} THEN 120 WHEN {_OLDPEAK_OUT_OF_RANGE} THEN 1
             WHEN {_column_name_in(FLAGS)} AND v > 1 THEN 0 ELSE v END""",
)
CLEAN_BY_CONSTANT = f"SELECT exam_id, {_pivot_columns(MODELLING)} FROM ({_BY_CONSTANT}) GROUP BY exam_id"

_MEN_RATE = "cards_rate * men_rate / nullif(women_rate, 0)"
_COMPLETE = format_each("{c} IS NOT NULL", ENRICHED, " AND ")

ALL_ROWS_ENRICHED = f"""
SELECT * FROM (
    SELECT exams.* EXCLUDE (smoke), table_rate AS smoke_source1,
           if(sex = 0, cards_rate, {_MEN_RATE}) AS smoke_source2
    FROM ({CLEAN_BY_MEDIAN}) exams JOIN ({SMOKING_RATES}) rates ON trunc(exams.age) = rates.age
) WHERE {_COMPLETE}
"""

_SMOKE_IMPUTED = f"""
SELECT exams.* EXCLUDE (smoke), coalesce(smoke, table_rate) AS smoke_source1,
       coalesce(smoke, CASE sex WHEN 0 THEN cards_rate WHEN 1 THEN {_MEN_RATE} END) AS smoke_source2
FROM ({CLEAN_BY_CONSTANT}) exams LEFT JOIN ({SMOKING_RATES}) rates ON trunc(exams.age) = rates.age
"""
MISSING_SMOKE_ENRICHED = f"SELECT * FROM ({_SMOKE_IMPUTED}) WHERE {_COMPLETE}"

MERGED_BRANCHES = f"""
SELECT exam_id, {format_each("x.{c} AS {c}_x", MODELLING)}, x.thalach * x.thalach AS thalach_squared,
       {format_each("y.{c} AS {c}_y", MODELLING)}, y.thaldur * y.thaldur AS thaldur_squared, z.* EXCLUDE (exam_id)
FROM ({CLEAN_BY_MEDIAN}) x
JOIN ({CLEAN_BY_CONSTANT}) y USING (exam_id)
JOIN ({_SMOKE_IMPUTED}) z USING (exam_id)
"""
