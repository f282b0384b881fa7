"""Schema and column groups for the exam data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.operators.cleaning import null_invalid
from tabmill.operators.columns import coerce_numeric, nan_to_null
from tabmill.sources.inputs import TableInput, add_hashed_row_id

KEY, LABEL = "exam_id", "target"

# Clinical columns in source order.
CLINICAL = """
    age sex painloc painexer relrest pncaden cp trestbps htn chol smoke cigs years fbs dm famhist restecg
    ekgmo ekgday ekgyr dig prop nitr pro diuretic proto thaldur thaltime met thalach thalrest tpeakbps
    tpeakbpd dummy trestbpd exang xhypo oldpeak slope rldv5 rldv5e ca restckm exerckm restef restwm exeref
    exerwm thal thalsev thalpul earlobe cmo cday cyr target
""".split()

# Numerically coded categorical columns. All others except the label are treated as continuous.
CATEGORICAL_COLUMNS = """
    sex painloc painexer relrest pncaden cp htn smoke fbs dm famhist restecg dig prop nitr pro diuretic proto
    dummy exang xhypo slope thal earlobe
""".split()
CONTINUOUS_COLUMNS = [
    name for name in CLINICAL if name not in (*CATEGORICAL_COLUMNS, LABEL)
]

# Age is entered manually, so it is read as a string.
_TYPE_OVERRIDES = {
    "age": "string",
    "thaldur": "double",
    "thaltime": "double",
    "oldpeak": "double",
}
_RAW_SCHEMA = {KEY: "bigint"} | {
    name: _TYPE_OVERRIDES.get(name, "int") for name in CLINICAL
}
RAW_EXAMS_INPUT = TableInput(_RAW_SCHEMA, KEY, numbering=add_hashed_row_id)


def typed_exams(raw_exams: DataFrame) -> DataFrame:
    """Replace NaN with null and parse age as a number, setting invalid or non-positive ages to null."""
    return null_invalid(
        coerce_numeric(nan_to_null(raw_exams), "age"), "age", F.col("age") <= 0
    )
