import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tabmill import workspace
from tabmill.concurrency import run_concurrently


def fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_DIR: checkpoint_dir}
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = fake_session("yarn", "hdfs:///shared/")
    assert workspace.scratch_folder(session, "job").startswith("hdfs:///shared/job_")
    assert session.sparkContext.folder == "hdfs:///shared/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_checkpoint_dir(fake_session(master))


def test_local_mode_creates_and_reuses_temp_checkpoint_dir():
    session = fake_session("local[2]")
    assert Path(workspace.get_checkpoint_dir(session)).is_dir()
    assert workspace.get_checkpoint_dir(session) == session.sparkContext.folder


def test_materialize_uses_reliable_checkpoint(spark):
    materialized_df = workspace.materialize(spark.range(5).select(F.rand()))
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()


def test_tasks_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def make_task(result):
        return lambda: (barrier.wait(), result)[1]

    assert run_concurrently(spark, [make_task("a"), make_task("b")]) == ["a", "b"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
