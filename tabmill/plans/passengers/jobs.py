"""Job entry points for the passengers dataset."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.ml.predictor import Predictor
from tabmill.ml.stages import FEATURES
from tabmill.operators.columns import literal_table, nan_to_null, select_columns
from tabmill.operators.filters import filter_equals
from tabmill.plans.passengers import survival
from tabmill.plans.passengers.survival import KEY, LABEL, PASSENGER_SCHEMA
from tabmill.sources.files import scan_csv
from tabmill.sources.inputs import Source, TableInput
from tabmill.sources.tables import FolderTables, write_report
from tabmill.streaming.folders import run_stream, read_folder_stream
from tabmill.streaming.tables import AppendTable

_PASSENGERS_INPUT = TableInput(
    PASSENGER_SCHEMA, KEY, aliases={"name": "passenger_name"}, multiline=True
)
_SCORING_SCHEMA = {
    name: data_type for name, data_type in PASSENGER_SCHEMA.items() if name != LABEL
}
_PREDICTION_SCHEMA = {KEY: "bigint", "probability": "double", "prediction": "int"}


def load_csv(
    spark: SparkSession, folder: str, output: str, as_text: bool = False
) -> DataFrame:
    """Read passenger CSV files with schema inference and report each column's inferred type.

    Known columns are then widened to their declared types. With ``as_text``, all columns are read as strings.
    """
    inferred_df = scan_csv(spark, folder, infer=not as_text, multiline=True)
    types_df = literal_table(
        spark, inferred_df.dtypes, {"column_name": "string", "found_type": "string"}
    )
    write_report(FolderTables(spark, output), "column_types", types_df)
    if as_text:
        return inferred_df
    widened_types = {
        name: PASSENGER_SCHEMA.get(name, data_type)
        for name, data_type in inferred_df.dtypes
    }
    return nan_to_null(
        scan_csv(spark, folder, infer=False, types=widened_types, multiline=True)
    )


def build_features(spark: SparkSession, passengers: Source, model: str) -> DataFrame:
    """Fit the feature pipeline on labelled passengers, save and reload it, and transform all passengers."""
    passengers_df = _PASSENGERS_INPUT.open(spark, passengers)
    survival.build_feature_pipeline(passengers_df).fit(
        survival.filter_labelled(passengers_df)
    ).save(model)
    features_df = PipelineModel.load(model).transform(passengers_df)
    return features_df.select(KEY, vector_to_array(F.col(FEATURES)).alias(FEATURES))


def tune_forest(spark: SparkSession, passengers: Source, output: str) -> DataFrame:
    """Tune depth and tree count by cross-validation and report the best model's test ROC AUC."""
    tables = FolderTables(spark, output)
    grid_df = tables.replace(
        "grid", survival.tune_pipeline(_PASSENGERS_INPUT.open(spark, passengers))
    )
    best_df = filter_equals(grid_df, chosen=True).select(
        "test_auc", "max_depth", "num_trees"
    )
    write_report(tables, "chosen_forest", best_df)
    return grid_df


def train_model(
    spark: SparkSession,
    passengers: Source,
    model: str,
    trees: int = 100,
    depth: int = 6,
) -> DataFrame:
    """Train a random forest and its feature pipeline, save both to a new folder, and score all passengers."""
    passengers_df = _PASSENGERS_INPUT.open(spark, passengers)
    predictor = survival.train_forest(passengers_df, trees, depth)
    predictor.save(spark, model)
    return survival.score(
        predictor, survival.split_train_test(passengers_df), LABEL, "split"
    )


def stream_scores(
    spark: SparkSession,
    passengers: Source,
    model: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Score a stream of passengers using a saved model, with exactly-once semantics.

    ``passengers`` is a streaming DataFrame or a landing folder of Parquet files.
    """
    stream = (
        read_folder_stream(spark, passengers, _SCORING_SCHEMA)
        if isinstance(passengers, str)
        else passengers
    )
    predictor = Predictor.load(spark, model)
    table = AppendTable(spark, f"{output}/predictions", _PREDICTION_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(survival.score(predictor, batch_df), batch_id)

    run_stream(
        select_columns(stream, _SCORING_SCHEMA),
        process_batch,
        output,
        "append",
        interval,
    )
    return table.read()
