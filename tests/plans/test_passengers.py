import math

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tabmill.plans.passengers import jobs, queries
from tabmill.sources.inputs import read_table
from tabmill.sources.sinks import write_csv, write_parquet
from tabmill.sources.tables import FolderTables
from tabmill.streaming.tables import AppendTable
from tests import brute_force
from tests.support import assert_rows, assert_tables_equal, write_files


def test_load_csv_reports_inferred_types_and_widens_losslessly(spark, tmp_path):
    folder = write_files(
        tmp_path / "csv", {"a.csv": "passenger_id,ticket,fare\n1,007,\n"}
    )
    assert_rows(jobs.load_csv(spark, folder, str(tmp_path)), [(1, "007", None)])
    column_types_df = FolderTables(spark, str(tmp_path)).read("column_types")
    assert_rows(
        column_types_df,
        [("passenger_id", "int"), ("ticket", "int"), ("fare", "string")],
    )
    assert_rows(
        jobs.load_csv(spark, folder, str(tmp_path), as_text=True), [("1", "007", None)]
    )


def test_random_split_holds_out_about_20_percent_per_class(spark, medium_dir):
    split = queries.passengers_split_random(spark, medium_dir).toPandas()
    for _, group in split.groupby("survived", dropna=False):
        assert (group.split == "test").sum() == pytest.approx(
            len(group) / 5, abs=2 * math.sqrt(len(group))
        )


def test_random_forest_batch_and_streaming_scores_match(spark, medium_dir):
    scores = queries.survival_forest_scoring(spark, medium_dir).toArrow()
    scored = scores.to_pandas()
    test = scored[scored.split == "test"]
    assert len(scored) == len(pd.read_parquet(f"{medium_dir}/passengers.parquet"))
    assert (scored.survived.isna() == (scored.split == "unlabelled")).all()
    assert (
        scored.probability.between(0, 1).all()
        and (scored.prediction == (scored.probability > 0.5)).all()
    )
    assert (
        brute_force.roc_auc(test.survived.to_numpy(), test.probability.to_numpy()) > 0.7
    )
    assert_tables_equal(
        queries.survival_stream_scoring(spark, medium_dir),
        scores.drop(["survived", "split"]),
    )


def test_stream_restart_does_not_duplicate_scores(
    spark, rough_dir, tmp_path, fail_after
):
    passengers = read_table(spark, rough_dir, "passengers")
    csv_dir, landing_dir, model_dir, output_dir = (
        str(tmp_path / name) for name in ("csv", "in", "model", "out")
    )
    write_csv(passengers, csv_dir)
    batch_scores_df = jobs.train_model(
        spark, csv_dir, model_dir, trees=3, depth=3
    ).drop("survived", "split")
    write_parquet(passengers.where("passenger_id <= 50"), landing_dir)
    fail_after(AppendTable, "append", 1)
    with pytest.raises(StreamingQueryException):
        jobs.stream_scores(spark, landing_dir, model_dir, output_dir)
    write_parquet(passengers.where("passenger_id > 50"), landing_dir, "append")
    assert_tables_equal(
        jobs.stream_scores(spark, landing_dir, model_dir, output_dir), batch_scores_df
    )


def test_grid_search_evaluates_only_best_forest_on_test_set(spark, medium_dir):
    grid = (
        queries.survival_tuned_forest(spark, medium_dir)
        .toPandas()
        .sort_values(["max_depth", "num_trees"])
    )
    assert len(grid) == 15
    assert set(grid.usable_rows) == {
        pd.read_parquet(f"{medium_dir}/passengers.parquet").survived.count()
    }
    assert grid.index[grid.chosen].tolist() == [grid.cv_auc.idxmax()]
    assert (grid.test_auc.notna() == grid.chosen).all()
    assert grid.test_auc.max() > 0.7
