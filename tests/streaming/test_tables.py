import pytest

from tabmill.streaming.tables import AppendTable, UpsertTable
from tests.support import assert_rows, table

SCHEMA = {"k": "string", "v": "int"}


def test_append_table_overwrites_replayed_batch_and_ignores_uncommitted_batch(
    spark, tmp_path
):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows(append_table.read(), [])
    for batch_id, value in [(0, 1), (1, 2), (1, 3), (2, 4)]:
        append_table.append(table(spark, "k string, v int", [("a", value)]), batch_id)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert_rows(append_table.read(), [("a", 1), ("a", 3)])


def test_upsert_table_returns_latest_row_per_key_across_snapshots(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), SCHEMA, "k", snapshot_every=2)
    batches = [[("old", 0), (None, 0)], [("a", 1)], [(None, 2)], [], [("a", None)]]
    for batch_id, updates in enumerate(batches):
        upsert_table.upsert(table(spark, "k string, v int", updates), batch_id)
    assert_rows(upsert_table.read(), [("old", 0), (None, 2), ("a", None)])
    assert_rows(upsert_table.read(as_of=1), [("old", 0), (None, 0), ("a", 1)])
    assert {path.split("/")[-2] for path in upsert_table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_run_deletes_only_its_own_superseded_batches(spark, tmp_path):
    previous_run, current_run = (
        UpsertTable(spark, str(tmp_path), SCHEMA, "k", snapshot_every=2)
        for _ in range(2)
    )
    for batch_id, run in enumerate([previous_run, *[current_run] * 4]):
        run.upsert(
            table(spark, "k string, v int", [(str(batch_id), batch_id)]), batch_id
        )
        (tmp_path / "changes" / "notes.txt").touch()
    remaining_entries = {path.name for path in (tmp_path / "changes").iterdir()}
    assert remaining_entries == {
        "notes.txt",
        "batch=0",
        "batch=2",
        "batch=3",
        "batch=4",
    }
    assert_rows(
        current_run.read(), [(str(batch_id), batch_id) for batch_id in range(5)]
    )
    for batch_id in (5, 6):
        current_run.upsert(table(spark, "k string, v int", []), batch_id)
    with pytest.raises(LookupError, match="no longer kept"):
        current_run.read(as_of=2)
