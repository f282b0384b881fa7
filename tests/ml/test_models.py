import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from tabmill.ml.stages import feature_pipeline
from tabmill.operators.splitting import assign_random_folds
from tests.support import NAN, assert_rows, table


@pytest.fixture(scope="module")
def points(spark):
    """Return 2D points labelled by ``side`` (linear boundary), ``ring`` (circular) and ``band`` (three classes)."""
    coordinates = np.random.default_rng(4).normal(size=(900, 2))
    x, y = F.col("x"), F.col("y")
    rows = [(i, *point) for i, point in enumerate(coordinates)]
    return table(spark, "id int, x double, y double", rows).withColumns(
        {
            "side": (x + y > 0).cast("int"),
            "ring": (x * x + y * y > 1.39).cast("int"),
            "band": F.when(x < -0.4, "left").when(x > 0.4, "right").otherwise("middle"),
        }
    )


def test_feature_pipeline_imputes_missing_values_after_save_and_load(spark, tmp_path):
    schema = "id int, `a.b` int, none double, `the.kind` string"
    train_df = table(
        spark, schema, [(1, 2, None, "y"), (2, 4, NAN, "y"), (3, None, None, "x")]
    )
    feature_pipeline(train_df, exclude="id").fit(train_df).save(str(tmp_path / "unit"))
    test_df = table(spark, schema, [(4, None, 5.0, "x"), (5, 1, None, "unseen")])
    loaded_model = PipelineModel.load(str(tmp_path / "unit"))
    features_df = loaded_model.transform(test_df).select(
        "id", vector_to_array("features")
    )
    assert_rows(features_df, [(4, [15, 9, 25, 3, 5, 1]), (5, [0, 1, 0, 1, 0, 0])])
