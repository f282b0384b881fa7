import pytest
from pyspark.errors import StreamingQueryException

from tabmill.plans.words import jobs
from tabmill.streaming.tables import UpsertTable
from tests.support import assert_rows, write_files


def test_save_word_counts_writes_tuples_and_rejects_existing_output(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "texts", {"a.txt": "it's it's  rare\n\n", "b.txt": "it's \n"}
    )
    output_dir = tmp_path / "counts"
    jobs.save_word_counts(spark, input_dir, str(output_dir))
    lines = [
        line
        for path in output_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(lines) == [repr(("it's", 3)), repr(("", 3))]
    with pytest.raises(FileExistsError):
        jobs.save_word_counts(spark, input_dir, str(output_dir))


def test_word_counts_accumulate_across_batches_and_restarts(
    spark, tmp_path, fail_after
):
    input_dir = write_files(tmp_path / "texts", {"a.txt": "slow rare slow"})
    output_dir = str(tmp_path / "output")
    assert_rows(jobs.stream_word_counts(spark, input_dir, output_dir), [])
    write_files(tmp_path / "texts", {"b.txt": "slow rare"})
    fail_after(UpsertTable, "upsert", 1)
    with pytest.raises(StreamingQueryException):
        jobs.stream_word_counts(spark, input_dir, output_dir)
    assert_rows(jobs.stream_word_counts(spark, input_dir, output_dir), [("slow", 3)])
