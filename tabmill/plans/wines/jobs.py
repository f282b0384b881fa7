"""Job entry points for the wines dataset."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.expressions import cols
from tabmill.operators.columns import nan_to_null, select_columns
from tabmill.operators.filters import filter_equals
from tabmill.operators.joins import union_all
from tabmill.operators.profiling import describe
from tabmill.operators.scaling import minmax_scale
from tabmill.operators.splitting import TEST, TRAIN, split_exact
from tabmill.plans.runs import StagedRun
from tabmill.plans.wines import contest, samples
from tabmill.plans.wines.contest import CHALLENGERS, CHAMPION
from tabmill.plans.wines.samples import DEFAULTS, Settings
from tabmill.sources.inputs import Source, TableInput
from tabmill.sources.tables import CatalogTables, Tables, stage_tables
from tabmill.workspace import materialize

RAW = "raw_wines"
CLEAN = "clean_wines"
SUMMARY = "clean_summary"
SPLIT = "split_wines"
SCALING = "scaling"
SCALED_TABLES = {"training_wines": TRAIN, "test_wines": TEST}
VALIDATION_TABLES = {
    f"{feature_set}_validation": feature_set for feature_set in (CHAMPION, *CHALLENGERS)
}
DECISION = "decision"
TRIALS = "noise_trials"
OUTCOME = "feature_sets"
_RUN_TABLES = (
    RAW,
    CLEAN,
    SUMMARY,
    SPLIT,
    SCALING,
    *SCALED_TABLES,
    *VALIDATION_TABLES,
    DECISION,
    TRIALS,
    OUTCOME,
)


def _read_wines(spark: SparkSession, wines: Source, settings: Settings) -> DataFrame:
    return nan_to_null(TableInput(key=settings.key, infer=True).open(spark, wines))


def load_raw(
    tables: Tables, wines: Source, table: str = RAW, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite a table's data and schema with the raw samples, and return the stored table."""
    return tables.replace(table, _read_wines(tables.spark, wines, settings))


def stage_clean(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean the raw table and overwrite the clean table with the result."""
    return stage_tables(
        tables, lambda raw_df: {CLEAN: samples.clean(raw_df, settings)}, RAW
    )[CLEAN]


def stage_split(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Rebuild the training, test and scaling tables from the clean table, and return the training and test rows."""

    def split_and_scale(clean_df: DataFrame) -> dict[str, DataFrame]:
        split_df = samples.split(clean_df, settings)
        scaling = materialize(samples.scaling(split_df, settings))
        scaled_df = minmax_scale(split_df, scaling)
        return {SCALING: scaling} | {
            name: filter_equals(scaled_df, split=split)
            for name, split in SCALED_TABLES.items()
        }

    staged = stage_tables(tables, split_and_scale, CLEAN)
    return union_all([staged[name] for name in SCALED_TABLES])


def stage_pair_features(
    tables: Tables, scaled_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each challenger's training table, which has one column per feature pair.

    Return all rows of ``scaled_df`` with the scaled features and each challenger's features as array columns.
    """
    feature_cols = samples.numeric_features(scaled_df, settings)
    metadata_cols = [settings.key, settings.label]
    feature_groups = {"scaled_features": feature_cols}
    wide_df = scaled_df
    for feature_set in CHALLENGERS:
        offset = len(wide_df.columns)
        wide_df = contest.add_derived_features(wide_df, feature_set, feature_cols)
        feature_groups[f"{feature_set}_features"] = pair_cols = wide_df.columns[offset:]
        train_df = select_columns(
            filter_equals(wide_df, split=TRAIN), [*metadata_cols, *pair_cols]
        )
        tables.replace(f"{feature_set}_features", train_df)
    array_cols = [
        F.array(*cols(columns)).alias(name) for name, columns in feature_groups.items()
    ]
    return wide_df.select(*cols(metadata_cols), "split", *array_cols)


def _run_validation(
    tables: CatalogTables, train: DataFrame, feature_set: str, settings: Settings
) -> DataFrame:
    """Evaluate a feature set on a validation split. A challenger's wide feature table is dropped afterwards."""
    split_df = split_exact(
        train, settings.key, settings.validation_size, settings.seed, "validation"
    )
    if feature_set == CHAMPION:
        return contest.evaluate_feature_set(split_df, feature_set, settings)
    wide_df = contest.add_derived_features(
        split_df, feature_set, samples.numeric_features(train, settings)
    )
    with tables.temporary(f"{feature_set}_features", wide_df) as features_df:
        return materialize(
            contest.evaluate_feature_set(features_df, feature_set, settings)
        )


def select_feature_set(
    spark: SparkSession,
    wines: Source,
    output: str,
    run_id: str,
    database: str = "wines",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the daily job: validate three feature sets, select one, and stress-test it if it is a challenger.

    Each ``run_id``, usually the date, has its own folder, and only that run's tables are registered in ``database``.
    Rerunning with the same ``run_id`` resumes the run.
    """
    tables = CatalogTables(spark, f"{output}/{run_id}", database)
    for name in _RUN_TABLES:
        tables.drop(name)
    run = StagedRun(tables)

    raw_df = run.stage(RAW, partial(_read_wines, spark, wines, settings))
    clean_df = run.stage(CLEAN, partial(samples.clean, raw_df, settings))
    split_df, _ = run.stages(
        {
            SPLIT: partial(samples.split, clean_df, settings),
            SUMMARY: partial(describe, clean_df.drop(settings.key)),
        }
    )
    scaling = run.stage(SCALING, partial(samples.scaling, split_df, settings))
    splits = {
        name: filter_equals(split_df, split=split)
        for name, split in SCALED_TABLES.items()
    }
    train_df, test_df = run.stages(
        {name: partial(minmax_scale, df, scaling) for name, df in splits.items()}
    )

    validation_stages = {
        name: partial(_run_validation, tables, train_df, feature_set, settings)
        for name, feature_set in VALIDATION_TABLES.items()
    }
    scores = union_all(run.stages(validation_stages))
    winner = (
        run.stage(DECISION, partial(contest.select_winner, scores, settings))
        .first()
        .decision
    )
    trials = None
    if winner != CHAMPION:
        trials = run.stage(
            TRIALS, partial(contest.stress_test, split_df, scaling, winner, settings)
        )
    return run.stage(
        OUTCOME,
        lambda: contest.summarize_selection(scores, test_df.count(), winner, trials),
    )
