import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tabmill.session import local_session
from tabmill.settings import BROADCAST_BYTES, TASK_ROWS
from tests.support import session_settings

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    return local_session(
        settings={"spark.sql.shuffle.partitions": "4", **warehouse_conf}
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    """Return the path to a dataset large enough to train a classifier."""
    return str(data_root / "sf0.01")


@pytest.fixture(params=["direct", "distributed"])
def both_plans(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test with defaults, then with broadcasts disabled and every group treated as too large for one task."""
    limits = (
        {BROADCAST_BYTES: "-1", TASK_ROWS: "-1"}
        if request.param == "distributed"
        else {}
    )
    with session_settings(spark, limits):
        yield request.param
