"""Champion/challenger evaluation of the production feature set against two alternatives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.ml import metrics
from tabmill.ml.classifiers import logistic_regression
from tabmill.ml.predictor import Predictor, Task
from tabmill.ml.robustness import evaluate_noise_robustness
from tabmill.ml.selection import champion_challenger
from tabmill.operators.columns import rename_columns
from tabmill.operators.features import pairwise_max, pairwise_products
from tabmill.operators.filters import filter_equals
from tabmill.operators.scaling import minmax_scale
from tabmill.operators.splitting import TEST, TRAIN
from tabmill.plans.wines.samples import DEFAULTS, Settings, numeric_features

CHAMPION = "production"
CHALLENGERS = {"max": pairwise_max, "product": pairwise_products}


def add_derived_features(
    scaled_df: DataFrame, feature_set: str, feature_cols: list[str]
) -> DataFrame:
    """Add the columns that ``feature_set`` derives from the scaled ``feature_cols``."""
    return (
        scaled_df
        if feature_set == CHAMPION
        else CHALLENGERS[feature_set](scaled_df, feature_cols)
    )


def train_classifier(train_df: DataFrame, settings: Settings = DEFAULTS) -> Predictor:
    """Train a multinomial logistic regression model on all numeric features."""
    task = Task.on_columns(
        settings.key, settings.label, numeric_features(train_df, settings)
    )
    return Predictor.train(task, train_df, logistic_regression(family="multinomial"))


def evaluate_feature_set(
    features_df: DataFrame, feature_set: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the accuracy on the holdout set defined by the ``validation`` column."""
    train_df = filter_equals(features_df, validation=TRAIN)
    validation_df = filter_equals(features_df, validation=TEST)
    predictions = train_classifier(train_df, settings).predict(validation_df)
    return metrics.accuracy(predictions, settings.label).select(
        F.lit(feature_set).alias("feature_set"),
        F.lit(len(numeric_features(features_df, settings))).alias("n_features"),
        F.lit(train_df.count()).cast("bigint").alias("fit_rows"),
        F.col("n").alias("validation_rows"),
        F.col("accuracy").alias("validation_accuracy"),
    )


def select_winner(validated: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row whose ``decision`` column names the selected feature set."""
    scores = rename_columns(
        validated, {"feature_set": "model_name", "validation_accuracy": "accuracy"}
    )
    return champion_challenger(
        scores, CHAMPION, list(CHALLENGERS), tolerance=settings.champion_tolerance
    )


def stress_test(
    marked: DataFrame,
    scaling: DataFrame,
    feature_set: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the full training set and evaluate on the test set, with and without noise added before scaling."""
    feature_cols = numeric_features(marked, settings)

    def prepare_features(df: DataFrame) -> DataFrame:
        return add_derived_features(
            minmax_scale(df, scaling), feature_set, feature_cols
        )

    predictor = train_classifier(
        prepare_features(filter_equals(marked, split=TRAIN)), settings
    )
    return evaluate_noise_robustness(
        lambda df: predictor.predict(prepare_features(df)),
        filter_equals(marked, split=TEST),
        settings.key,
        settings.label,
        feature_cols,
        settings.noise_std,
        settings.noise_trials,
        settings.confidence_level,
    )


def summarize_selection(
    validated: DataFrame, test_count: int, winner: str, trials: DataFrame | None
) -> DataFrame:
    """Return one row per feature set, flagging the winner as ``chosen`` and adding its noise trial results, if any."""
    is_winner = F.col("feature_set") == winner
    test_metrics = (
        filter_equals(trials, trial=0).select("accuracy", "noisy_mean").first()
        if trials
        else None
    )
    baseline, noisy = (
        F.when(is_winner, F.lit(value).cast("double"))
        for value in test_metrics or (None, None)
    )
    return validated.select(
        *validated.drop("validation_accuracy").columns,
        F.lit(test_count).cast("bigint").alias("test_rows"),
        "validation_accuracy",
        is_winner.alias("chosen"),
        baseline.alias("test_accuracy"),
        noisy.alias("noisy_accuracy"),
    )
