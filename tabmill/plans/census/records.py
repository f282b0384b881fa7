"""Parsing census lines and building features from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.records import split_csv_line
from tabmill.functions.text import parse_integer, parse_truncated_decimal
from tabmill.operators.columns import rename_columns, trim_strings
from tabmill.operators.features import pairwise_products
from tabmill.operators.filters import (
    drop_missing,
    filter_between,
    filter_equals,
    get_first_rows,
)
from tabmill.operators.joins import join_outer_dimension
from tabmill.operators.profiling import describe, group_mean

KEY, STATUS = "line_id", "marital_status"
MARITAL_STATS_SCHEMA = {
    "marital_status_statistics": "string",
    "male": "double",
    "female": "double",
}

# All fields in CSV column order, followed by the numeric subset.
FIELDS = """
    age workclass fnlwgt education education_num marital_status occupation relationship race sex capital_gain
    capital_loss hours_per_week native_country income
""".split()
NUMERIC_FIELDS = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)


def _parse_field(name: str) -> Column:
    text = F.nullif(F.get("fields", FIELDS.index(name)), F.lit(""))
    if name == "age":
        return parse_integer(text)
    return parse_truncated_decimal(text) if name in NUMERIC_FIELDS else text


def parse_records(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Parse each non-blank line into a typed record. Missing or empty fields and invalid numbers become null.

    Every comma is a delimiter unless ``quoted`` is set. In that case, a field that starts with a double quote
    extends to the closing quote, and a backslash escapes a quote or a backslash inside it.
    """
    line = F.col("raw_line")
    fields = (
        split_csv_line(line, backslashes=True)
        if quoted
        else F.split(line, ",", len(FIELDS) + 1)
    )
    record = F.struct(*[_parse_field(name).alias(name) for name in FIELDS])
    return (
        lines.filter(F.trim("raw_line") != "")
        .select(KEY, fields.alias("fields"))
        # inline() blocks pushdown of later filters, which would otherwise split the line once per field.
        .select(KEY, F.inline(F.array(record)))
        .transform(trim_strings)
    )


def build_features(records: DataFrame, marital_stats: DataFrame) -> DataFrame:
    """Add pairwise products of the numeric fields to complete records, and outer-join the marital statistics."""
    features = pairwise_products(
        drop_missing(records, FIELDS), NUMERIC_FIELDS, include_self=True
    )
    return join_outer_dimension(
        features, marital_stats, STATUS, "marital_status_statistics"
    )


def gain_by_status(records: DataFrame) -> DataFrame:
    """Compute the mean capital gain of complete records per marital status, as a check for bias."""
    means = group_mean(drop_missing(records, FIELDS), STATUS, "capital_gain")
    return rename_columns(means, {"mean": "average_capital_gain"})


def status_preview(records: DataFrame, status: str = "Divorced") -> DataFrame:
    """Return the first five complete records with the given marital status."""
    return get_first_rows(
        filter_equals(drop_missing(records, FIELDS), marital_status=status), [KEY]
    )


def age_band_summary(
    features: DataFrame, min_age: int = 30, max_age: int = 50
) -> DataFrame:
    """Compute summary statistics of all numeric features for people within an age band."""
    return describe(filter_between(features, "age", min_age, max_age).drop(KEY))
