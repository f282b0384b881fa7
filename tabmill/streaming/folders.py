"""Structured Streaming file sources and query execution."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabmill.operators.columns import Schema, to_ddl
from tabmill.sources.files import decode_binary_files
from tabmill.sources.sinks import write_parquet

FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# State never expires in these streams, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from files arriving in a folder, regardless of file age."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.load(folder, file_format, to_ddl(schema), **options)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream incoming text files as one ``raw_line`` row per line."""
    return read_folder_stream(
        spark, folder, {"raw_line": "string"}, "text", files_per_batch
    )


def read_whole_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream one row per incoming file, with ``file_name``, ``landed_at`` and ``body`` columns."""
    return decode_binary_files(
        read_folder_stream(
            spark, folder, _BINARY_FILE_SCHEMA, "binaryFile", files_per_batch
        )
    )


def replay_as_stream(
    history_df: DataFrame, folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a streaming job.

    The rows are written unchanged to the new ``folder``, which can then receive more files.
    """
    spark = history_df.sparkSession
    rows_per_file = -(
        -history_df.count() // (num_batches * spark.sparkContext.defaultParallelism)
    )
    written_df = write_parquet(history_df, folder, maxRecordsPerFile=rows_per_file)
    num_files = len(written_df.inputFiles())
    return read_folder_stream(
        spark,
        folder,
        dict(history_df.dtypes),
        files_per_batch=max(1, -(-num_files // num_batches)),
    )


def run_stream(
    stream: DataFrame,
    store: Callable[[DataFrame, int], None],
    output: str,
    mode: str,
    interval: str | None = None,
) -> None:
    """Call ``store`` with each micro-batch and its batch ID, checkpointing under ``output``.

    An unfinished batch is replayed after a restart, so ``store`` must overwrite its previous attempt.
    With a trigger ``interval`` such as ``1 minute``, this blocks until the query is stopped. Otherwise it
    processes all available data and returns.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.trigger(**trigger).foreachBatch(store).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults only while a query starts, which is when it copies the session config."""
    with _stream_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
