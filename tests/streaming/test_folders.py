import os
import queue
from concurrent.futures import ThreadPoolExecutor

from tabmill.streaming import folders
from tests.support import write_files


def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path):
    batches = []
    stream = folders.replay_as_stream(
        spark.range(100, numPartitions=1), str(tmp_path / "landing")
    )
    folders.run_stream(
        stream,
        lambda batch_df, _: batches.append(batch_df.collect()),
        str(tmp_path),
        "append",
    )
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    landing_dir, lines = tmp_path / "landing", []
    original_conf = spark.conf.getAll

    def process_available_files():
        stream = folders.read_text_stream(spark, str(landing_dir))
        folders.run_stream(
            stream,
            lambda batch_df, _: lines.extend(batch_df.collect()),
            str(tmp_path),
            "append",
        )

    write_files(landing_dir, {"new.txt": "new"})
    process_available_files()
    write_files(landing_dir, {"old.txt": "old"})
    os.utime(landing_dir / "old.txt", (1e6, 1e6))
    process_available_files()
    assert [row.raw_line for row in lines] == ["new", "old"]
    assert spark.conf.getAll == original_conf


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    batches = queue.Queue()
    stream = folders.read_text_stream(
        spark, write_files(landing_dir, {"first.txt": "first"})
    )

    def collect_batch(batch_df, batch_id):
        batches.put([row.raw_line for row in batch_df.collect()])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            folders.run_stream,
            stream,
            collect_batch,
            str(tmp_path),
            "append",
            "200 milliseconds",
        )
        try:
            assert batches.get(timeout=60) == ["first"]
            write_files(tmp_path, {"later.txt": "later"})
            (tmp_path / "later.txt").rename(landing_dir / "later.txt")
            assert batches.get(timeout=60) == ["later"]
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result(timeout=60)
