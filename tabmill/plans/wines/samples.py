"""Sample cleaning, splitting and scaling. Columns are selected by type, so any similar table works."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabmill.operators.cleaning import drop_outliers
from tabmill.operators.columns import cast_columns, columns_of_type, select_columns
from tabmill.operators.encoding import label_encode
from tabmill.operators.filters import drop_missing, filter_equals
from tabmill.operators.scaling import minmax_parameters
from tabmill.operators.splitting import TRAIN, split_exact


@dataclass(frozen=True)
class Settings:
    """Run configuration: key and label columns, split ratios and tolerances."""

    key: str = "sample_id"
    label: str = "cultivar"
    outlier_z: float = 3.0
    outlier_tolerance: float = 0.01
    test_size: float = 0.2
    validation_size: float = 0.2
    champion_tolerance: float = 0.01
    noise_std: float = 1.2
    noise_trials: int = 50
    confidence_level: float = 0.95
    seed: int = 42


DEFAULTS = Settings()


def numeric_features(wines: DataFrame, settings: Settings = DEFAULTS) -> list[str]:
    """Return the numeric column names, excluding the key and label."""
    return columns_of_type(wines, "numeric", [settings.key, settings.label])


def clean(wines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop incomplete samples, remove outliers one feature at a time, and label-encode string columns."""
    numeric_cols = numeric_features(wines, settings)
    string_cols = columns_of_type(wines, "string", [settings.key, settings.label])
    filtered_df = drop_outliers(
        drop_missing(wines),
        numeric_cols,
        settings.outlier_z,
        settings.outlier_tolerance,
    )
    return cast_columns(
        label_encode(filtered_df, string_cols),
        [f"{name}_encoded" for name in string_cols],
        "int",
    )


def split(cleaned: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Hold out an exact test fraction and return the key, label, ``split`` and unscaled features."""
    split_df = split_exact(cleaned, settings.key, settings.test_size, settings.seed)
    feature_cols = numeric_features(cleaned, settings)
    return select_columns(
        split_df, [settings.key, settings.label, "split", *feature_cols]
    )


def scaling(marked: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit min-max parameters on the training rows from :func:`split`."""
    return minmax_parameters(
        filter_equals(marked, split=TRAIN), numeric_features(marked, settings)
    )
