"""DuckDB SQL equivalents of the wine queries that have exact results."""

from functools import reduce

from tabmill.plans.sql_parts import (
    SUMMARY_AGGREGATES,
    cells,
    format_each,
    select_nan_as_null,
)

MEASURES = """
    alcohol malic_acid ash alcalinity magnesium phenols flavanoids nonflavanoids proanthocyanins
    color_intensity hue od_ratio proline
""".split()


def _filter_outliers(rows: str, measure: str) -> str:
    return f"""
    SELECT * FROM ({rows})
    QUALIFY min({measure}) OVER () = max({measure}) OVER ()
        OR abs({measure} - avg({measure}) OVER ()) < 3.01 * stddev_samp({measure}) OVER ()
    """


_COMPLETE_CASES = f"""
SELECT * FROM wines
WHERE cultivar IS NOT NULL AND cellar IS NOT NULL AND {format_each("NOT isnan({c}::DOUBLE)", MEASURES, " AND ")}
"""

CLEAN_WINES = f"""
SELECT *, (dense_rank() OVER (ORDER BY cellar) - 1)::INT AS cellar_encoded
FROM ({reduce(_filter_outliers, MEASURES, _COMPLETE_CASES)})
"""

CLEAN_SUMMARY = f"""
WITH clean AS ({CLEAN_WINES})
SELECT column_name, {SUMMARY_AGGREGATES}
FROM ({cells("clean", ["cultivar", *MEASURES, "cellar_encoded"])}) GROUP BY ALL
"""

_MINMAX_TEMPLATE = """
({c} - (SELECT min({c}) FROM train)) / (SELECT if(max({c}) = min({c}), 1, max({c}) - min({c})) FROM train)
    AS {c}"""
MINMAX_SCALED = f"""
WITH measured AS (SELECT * REPLACE ({select_nan_as_null(MEASURES)}) FROM wines),
     train AS (SELECT * FROM measured WHERE cultivar IS NOT NULL)
SELECT sample_id, {format_each(_MINMAX_TEMPLATE, MEASURES)} FROM measured
"""
