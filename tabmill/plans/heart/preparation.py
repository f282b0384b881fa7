"""Preprocessing for the full exam table: imputation, outlier replacement, scaling and one-hot encoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import cols
from tabmill.operators.charts import box_stats, scatter_grid
from tabmill.operators.cleaning import Cleaner
from tabmill.operators.columns import cast_columns
from tabmill.operators.encoding import get_category_levels, one_hot
from tabmill.plans.heart.exams import (
    CLINICAL,
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    CONTINUOUS_COLUMNS,
)

MAIN_MEASURES = ("age", "trestbps", "chol", "thalach", "oldpeak")
_SCATTER_PAIRS = (("age", "thalach"), ("trestbps", "thalach"))


def impute_missing(cleaner: Cleaner) -> Cleaner:
    """Impute continuous columns with the median (robust to outliers) and categorical columns with the mode."""
    return cleaner.impute_median(CONTINUOUS_COLUMNS).impute_mode(CATEGORICAL_COLUMNS)


def impute_and_replace_outliers(cleaner: Cleaner) -> Cleaner:
    """Impute missing values, then replace values over three standard deviations from the mean with the median."""
    return impute_missing(cleaner).outliers_to_median(CLINICAL)


def one_hot_encode_categoricals(cleaner: Cleaner) -> DataFrame:
    """Replace each categorical column with one indicator column per level."""
    return one_hot(
        cleaner.rows, get_category_levels(cleaner.distribution, CATEGORICAL_COLUMNS)
    )


def collapse_flags(encoded_df: DataFrame) -> DataFrame:
    """Collapse the one-hot columns into a comma-separated string naming those set to 1.

    The number of one-hot columns depends on the data, so this keeps the output schema fixed.
    """
    flag_columns = sorted(
        name
        for name in encoded_df.columns
        if name not in (KEY, *CONTINUOUS_COLUMNS, LABEL)
    )
    active_flags = F.zip_with(
        F.array(*cols(flag_columns)),
        F.lit(flag_columns),
        lambda flag, name: F.when(flag == 1, name),
    )
    return encoded_df.select(
        KEY,
        *CONTINUOUS_COLUMNS,
        F.array_join(active_flags, ",").alias("flags_set"),
        LABEL
    )


def main_measure_box_stats(cleaner: Cleaner) -> DataFrame:
    """Compute box plot statistics for the five continuous features most relevant to diagnosis."""
    return box_stats(cleaner.distribution.only(MAIN_MEASURES))


def pulse_scatter(exams: DataFrame) -> DataFrame:
    """Bin maximum heart rate against age and against resting blood pressure, per diagnosis."""
    bin_counts = scatter_grid(
        cast_columns(exams, LABEL, "int"), _SCATTER_PAIRS, classes=LABEL
    )
    return bin_counts.select("x_column", "x_bin", "y_bin", LABEL, "n")
