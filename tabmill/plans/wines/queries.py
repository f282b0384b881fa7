"""Queries over the ``wines`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.operators.features import add_gaussian_noise
from tabmill.operators.filters import drop_missing, filter_equals
from tabmill.operators.profiling import describe
from tabmill.operators.scaling import minmax_parameters, minmax_scale
from tabmill.operators.splitting import TRAIN
from tabmill.plans.wines import contest, jobs, samples
from tabmill.plans.wines.samples import DEFAULTS, numeric_features
from tabmill.sources.inputs import read_table
from tabmill.sources.tables import FolderTables
from tabmill.workspace import materialize, scratch_folder, unique_name


def _read_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wines")


def _create_scratch_tables(spark: SparkSession) -> FolderTables:
    return FolderTables(spark, scratch_folder(spark, "wines"))


def _split_and_fit_scaling(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    split_df = samples.split(materialize(samples.clean(_read_wines(spark, data_dir))))
    return split_df, materialize(samples.scaling(split_df))


def wine_clean_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the complete samples, with outliers removed and ``cellar`` label-encoded."""
    tables = _create_scratch_tables(spark)
    jobs.load_raw(tables, _read_wines(spark, data_dir))
    return jobs.stage_clean(tables)


def wine_clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the cleaned samples."""
    return describe(samples.clean(_read_wines(spark, data_dir)).drop(DEFAULTS.key))


def wine_split_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned samples exactly 80/20 and apply min-max scaling fitted on the training set."""
    tables = _create_scratch_tables(spark)
    tables.replace(jobs.CLEAN, samples.clean(_read_wines(spark, data_dir)))
    return jobs.stage_split(tables)


def wine_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the maximum and product of each feature pair to the split and scaled samples."""
    return jobs.stage_pair_features(
        _create_scratch_tables(spark), wine_split_and_scale(spark, data_dir)
    )


def wine_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all samples with persisted min-max parameters fitted on the labelled samples."""
    wines = _read_wines(spark, data_dir)
    feature_cols = numeric_features(wines)
    params = minmax_parameters(drop_missing(wines, DEFAULTS.label), feature_cols)
    return minmax_scale(
        wines.select(DEFAULTS.key, *feature_cols),
        _create_scratch_tables(spark).replace(jobs.SCALING, params),
    )


def wine_gaussian_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features with independent Gaussian noise added to each value."""
    wines = _read_wines(spark, data_dir)
    feature_cols = numeric_features(wines)
    noisy_df = add_gaussian_noise(wines, DEFAULTS.key, feature_cols, DEFAULTS.noise_std)
    return noisy_df.select(DEFAULTS.key, DEFAULTS.label, *feature_cols)


def wine_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most probable cultivar for each cleaned sample."""
    scaled_df = minmax_scale(*_split_and_fit_scaling(spark, data_dir))
    predictions = contest.train_classifier(
        filter_equals(scaled_df, split=TRAIN)
    ).predict(scaled_df)
    probability = F.col("confidence").alias("probability")
    return predictions.select(
        DEFAULTS.key, DEFAULTS.label, "split", "prediction", probability
    )


def wine_noise_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production classifier's test accuracy without noise and in 50 noisy trials."""
    return contest.stress_test(
        *_split_and_fit_scaling(spark, data_dir), contest.CHAMPION
    )


def wine_daily_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's validation accuracy for the three feature sets, flagging the selected one."""
    output = scratch_folder(spark, "wines")
    database = unique_name("wines")
    return jobs.select_feature_set(
        spark, _read_wines(spark, data_dir), output, date.today().isoformat(), database
    )
