"""Queries over the ``passengers`` table."""

from pyspark.sql import DataFrame, SparkSession

from tabmill.operators.columns import columns_of_type
from tabmill.operators.encoding import frequency_index, impute_category
from tabmill.operators.profiling import value_counts
from tabmill.operators.scaling import column_means, impute_mean
from tabmill.operators.splitting import split_random
from tabmill.plans.passengers import jobs, survival
from tabmill.plans.passengers.survival import KEY, LABEL, NON_FEATURE_COLUMNS
from tabmill.sources.inputs import read_table
from tabmill.sources.tables import FolderTables, write_report
from tabmill.streaming.folders import replay_as_stream
from tabmill.workspace import scratch_folder


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def passengers_split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split all passengers, assigning about 20% to the test set."""
    split_df = split_random(
        _read_passengers(spark, data_dir), KEY, survival.TEST_SIZE, survival.SEED
    )
    tables = FolderTables(spark, scratch_folder(spark, "passengers"))
    write_report(tables, "class_counts", value_counts(split_df, ["split", LABEL]))
    return split_df.select(KEY, LABEL, "split")


def passengers_frequency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index string columns by descending frequency among labelled passengers."""
    df = _read_passengers(spark, data_dir)
    string_cols = columns_of_type(df, "string", NON_FEATURE_COLUMNS)
    return frequency_index(
        survival.filter_labelled(df), df.select(KEY, *string_cols), string_cols
    ).drop(*string_cols)


def passengers_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the mean (numeric columns) or mode (string columns) of labelled passengers."""
    df = _read_passengers(spark, data_dir)
    train_df = survival.filter_labelled(df)
    numeric_cols, string_cols = (
        columns_of_type(df, kind, NON_FEATURE_COLUMNS) for kind in ("numeric", "string")
    )
    imputed_df = impute_mean(
        df.select(KEY, *numeric_cols, *string_cols),
        column_means(train_df, numeric_cols),
    )
    return impute_category(train_df, imputed_df, string_cols).drop(
        *numeric_cols, *string_cols
    )


def passengers_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each passenger's feature vector using a saved and reloaded pipeline."""
    return jobs.build_features(
        spark, _read_passengers(spark, data_dir), scratch_folder(spark, "passengers")
    )


def survival_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all passengers, including unlabelled ones, with a random forest."""
    df = _read_passengers(spark, data_dir)
    return survival.score(
        survival.train_forest(df), survival.split_train_test(df), LABEL, "split"
    )


def survival_tuned_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC of 15 random forest configurations and the test AUC of the best."""
    return jobs.tune_forest(
        spark, _read_passengers(spark, data_dir), scratch_folder(spark, "passengers")
    )


def survival_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all passengers as a stream and return the predictions of a saved random forest."""
    df = _read_passengers(spark, data_dir)
    output = scratch_folder(spark, "passengers")
    survival.train_forest(df).save(spark, f"{output}/model")
    return jobs.stream_scores(
        spark, replay_as_stream(df, f"{output}/landing"), f"{output}/model", output
    )
