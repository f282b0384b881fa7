import pytest

from tabmill.plans.runs import StagedRun
from tabmill.sources.tables import FolderTables


def test_failed_stage_is_retried_once(spark, tmp_path, fail_after):
    run = StagedRun(FolderTables(spark, str(tmp_path)))
    fail_after(FolderTables, "replace", 1, 3, 4)
    assert run.stage("first", lambda: spark.range(2)).count() == 2
    with pytest.raises(OSError):
        run.stage("second", lambda: spark.range(2))


def test_resume_reuses_only_completed_stages(spark, tmp_path):
    tables = FolderTables(spark, str(tmp_path))
    StagedRun(tables).stages(
        {"finished": lambda: spark.range(1), "cut_short": lambda: spark.range(1)}
    )
    (tmp_path / "cut_short" / "_SUCCESS").unlink()
    rerun_stages = {
        "finished": lambda: spark.range(2),
        "cut_short": lambda: spark.range(2),
    }
    assert [df.count() for df in StagedRun(tables).stages(rerun_stages)] == [1, 2]
    assert (
        StagedRun(tables, resume=False)
        .stage("finished", lambda: spark.range(3))
        .count()
        == 3
    )
